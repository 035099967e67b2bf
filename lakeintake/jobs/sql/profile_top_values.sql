WITH
-- include: cells
SELECT field_nid, row_number() OVER (PARTITION BY field_nid ORDER BY count(*) DESC, field_value)::INTEGER AS value_rank,
    field_value, count(*) AS value_count, count(*) / sum(count(*)) OVER (PARTITION BY field_nid) AS value_share
FROM cells WHERE field_value IS NOT NULL GROUP BY field_nid, field_value QUALIFY value_rank <= 10

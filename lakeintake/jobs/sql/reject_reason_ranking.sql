WITH
-- include: reject_lines
SELECT source_name, entity_name, reason, count(*) AS line_count, count(DISTINCT delivery_key) AS delivery_count,
    max(delivery_key) AS last_delivery_key, count(*) / sum(count(*)) OVER entity AS reason_share,
    rank() OVER (entity ORDER BY count(*) DESC)::INTEGER AS reason_rank
FROM reject_lines GROUP BY 1, 2, 3
WINDOW entity AS (PARTITION BY source_name, entity_name)

WITH
-- include: cells
SELECT field_nid, delivery_key, entity_nid, count(*) AS record_count, count(*) - count(field_value) AS null_count,
    count(DISTINCT field_value) AS distinct_count, min(field_value) AS min_text, max(field_value) AS max_text,
    min(length(field_value))::INTEGER AS min_length, max(length(field_value))::INTEGER AS max_length,
    min(number) AS min_number, max(number) AS max_number
FROM (SELECT *, if(fits AND data_type IN ('INTEGER', 'DECIMAL'), try_cast(field_value AS DECIMAL(20, 2)), NULL)
    AS number FROM cells)
GROUP BY ALL

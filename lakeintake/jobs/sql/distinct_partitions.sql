WITH
-- include: offer_keys
SELECT key_format,
    CASE key_format WHEN 'BigInt' THEN close_ms::VARCHAR WHEN 'Timestamp' THEN last_update_ts::VARCHAR
                    WHEN 'YYYYMM' THEN close_month ELSE close_day END AS raw_value,
    nullif(delivery_key, 'rejected') AS delivery_key, count(*) AS row_count
FROM offer_keys GROUP BY ALL

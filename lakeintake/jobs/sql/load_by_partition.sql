WITH
-- include: offer_keys
SELECT key_format, delivery_key, count(*) AS row_count, sum(amount)::DECIMAL(22, 2) AS amount_sum FROM offer_keys
GROUP BY ALL

WITH
-- include: offer_keys
SELECT key_format, solicitation_id, delivery_key, customer_id, amount FROM offer_keys
WHERE delivery_key = CASE key_format WHEN 'BigInt' THEN '20240628220000' WHEN 'Timestamp' THEN '20240310023000'
                                     WHEN 'YYYYMM' THEN '20240601000000' ELSE '20240628000000' END

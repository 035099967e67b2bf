WITH judged AS (
    SELECT *, regexp_full_match(close_month, '[0-9]{4}(0[1-9]|1[0-2])') AND close_month >= '0001' AS has_key
    FROM solicitations
)
SELECT solicitation_id,
    CASE WHEN has_key THEN 'good' ELSE 'quarantine' END AS lake_zone,
    CASE WHEN has_key THEN close_month || '01000000' ELSE 'rejected' END AS delivery_key,
    'csv' AS file_type, last_update_ts, amount, contact_name, note
FROM judged

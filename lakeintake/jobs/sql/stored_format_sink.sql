SELECT 'PARQUET' AS stored_format, solicitation_id, last_update_ts, amount, contact_name, note FROM solicitations
UNION ALL
SELECT unnest(['TEXT_TAB_DELIMITED', 'TEXT_CTRL_A']), solicitation_id, last_update_ts, amount, nullif(contact_name, ''),
    nullif(note, '')
FROM solicitations

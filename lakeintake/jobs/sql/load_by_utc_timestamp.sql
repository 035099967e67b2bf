SELECT delivery_key, 'crm.solicitations.' || delivery_key AS delivery_id,
    epoch_ms(date_trunc('second', min(last_update_ts))) AS load_time, count(*) AS row_count
FROM (
    SELECT *, strftime(last_update_ts AT TIME ZONE 'UTC' AT TIME ZONE 'America/New_York', '%Y%m%d%H%M%S')
        AS delivery_key
    FROM solicitations WHERE last_update_ts IS NOT NULL
)
GROUP BY ALL

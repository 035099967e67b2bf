-- New York is four hours behind UTC if its clocks then show the key, and otherwise five.
SELECT strftime(wall_clock, '%Y%m%d%H%M%S') AS delivery_key, 'crm.solicitations.' || delivery_key AS delivery_id,
    epoch_ms(wall_clock) + 3600000 * if(
        (wall_clock + INTERVAL 4 HOUR) AT TIME ZONE 'UTC' AT TIME ZONE 'America/New_York' = wall_clock, 4, 5)
            AS load_time,
    row_count
FROM (SELECT date_trunc('second', last_update_ts) AS wall_clock, count(*) AS row_count FROM solicitations GROUP BY ALL)
WHERE wall_clock IS NOT NULL

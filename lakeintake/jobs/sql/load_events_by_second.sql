SELECT event_id, if(ts IS NULL, 'quarantine', 'good') AS lake_zone,
    coalesce(strftime(ts, '%Y%m%d%H%M%S'), 'rejected') AS delivery_key, ts, event_type, props,
    CASE WHEN ts IS NOT NULL THEN count(*) OVER (PARTITION BY date_trunc('second', ts)) END AS good_count
FROM events

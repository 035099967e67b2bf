offer_keys AS (
    SELECT * EXCLUDE (candidate),
        CASE WHEN regexp_full_match(candidate, '[0-9]{14}') AND candidate >= '0001'
              AND try_strptime(candidate[:4] || '-' || candidate[5:6] || '-' || candidate[7:8], '%Y-%m-%d') IS NOT NULL
             THEN candidate ELSE 'rejected' END AS delivery_key
    FROM (
        SELECT *, unnest(['BigInt', 'Timestamp', 'YYYYMM', 'YYYYMMDD']) AS key_format,
            unnest([
                strftime(epoch_ms(if(close_ms BETWEEN -62135596800000 AND 253402300799999, close_ms, NULL)),
                    '%Y%m%d%H%M%S'),
                strftime(last_update_ts, '%Y%m%d%H%M%S'),
                close_month || '01000000',
                close_day || '000000']) AS candidate
        FROM solicitations
    )
)

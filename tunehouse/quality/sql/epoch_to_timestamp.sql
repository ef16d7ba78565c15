SELECT ts,
       epoch_ms(TRY_CAST(regexp_extract(ts, '^[0-9]{1,13}$') AS BIGINT) // 1000 * 1000) AS start_time,
       sum(weight)::BIGINT AS events
FROM (SELECT ts, 1 AS weight FROM staging_events UNION ALL SELECT '1541121934796', 0)
GROUP BY ts

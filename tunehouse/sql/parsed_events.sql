-- Every staged event with its time and its track's seconds, each null where the text is unreadable.
SELECT *,
       CASE WHEN regexp_full_match(ts, '[0-9]{1,13}') THEN TRY_CAST(ts AS BIGINT) END AS ms,
       epoch_ms(ms) AS event_time,
       CASE WHEN regexp_full_match(length, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *')
             AND isfinite(TRY_CAST(length AS DOUBLE))
            THEN TRY_CAST(length AS DOUBLE) END AS seconds
FROM staging_events

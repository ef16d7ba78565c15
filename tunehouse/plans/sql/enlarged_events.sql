-- uses: stage_events
-- The staged and the delivered events together, parsed like the staged ones.
SELECT *,
       CASE WHEN regexp_full_match(ts, '[0-9]{1,13}') THEN TRY_CAST(ts AS BIGINT) END AS ms,
       epoch_ms(ms) AS event_time,
       CASE WHEN regexp_full_match(length, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *')
             AND isfinite(TRY_CAST(length AS DOUBLE))
            THEN TRY_CAST(length AS DOUBLE) END AS seconds
FROM (
    SELECT *, false AS is_delivered FROM staging_events
    UNION ALL BY NAME
    SELECT *, true AS is_delivered FROM stage_events
)

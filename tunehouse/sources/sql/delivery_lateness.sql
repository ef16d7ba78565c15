-- uses: accepted_events
SELECT (last_modified::DATE - epoch_ms(ms)::DATE)::INT AS days_late, count(*) AS events,
       count(DISTINCT object_key) AS files
FROM (SELECT object_key, TRY_CAST(regexp_extract(ts, '^[0-9]{1,13}$') AS BIGINT) AS ms FROM accepted_events)
LEFT JOIN source_objects USING (object_key)
GROUP BY ALL

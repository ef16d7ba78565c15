-- uses: parsed_events
WITH listens AS (
    SELECT *,
           (SELECT count(*) FROM staging_songs WHERE artist_name = artist) AS artist_rows,
           (SELECT count(*) FROM staging_songs WHERE artist_name = artist AND title = song) AS title_rows,
           (SELECT count(*) FROM staging_songs
            WHERE artist_name = artist AND title = song AND duration = seconds) AS matches
    FROM parsed_events
    WHERE page = 'NextSong'
),
judged AS (
    SELECT event_time::DATE AS event_date, matches,
           CASE WHEN userid IS NULL THEN 'no_user'
                WHEN sessionid IS NULL THEN 'no_session'
                WHEN ms IS NULL THEN 'bad_ts'
                WHEN seconds IS NULL THEN 'bad_length'
                WHEN artist_rows = 0 THEN 'unknown_artist'
                WHEN title_rows = 0 THEN 'unknown_title'
                WHEN matches = 0 THEN 'other_duration'
                WHEN matches > 1 THEN 'ambiguous'
                ELSE 'matched' END AS outcome
    FROM listens
)
SELECT event_date, outcome, count(*) AS events,
       sum(IF(outcome IN ('ambiguous', 'matched'), matches, 0))::BIGINT AS fact_rows
FROM judged
GROUP BY ALL

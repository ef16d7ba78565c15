-- uses: parsed_events
WITH unmatched AS (
    SELECT artist, song, length, seconds, count(*) AS events
    FROM parsed_events
    WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL AND seconds IS NOT NULL
      AND NOT EXISTS (FROM staging_songs WHERE artist_name = artist AND title = song AND duration = seconds)
    GROUP BY ALL
),
candidates AS (
    SELECT artist, song, length, song_id, abs(duration - seconds) AS duration_gap,
           regexp_replace(trim(lower(song), ' '), ' +', ' ', 'g') AS a,
           regexp_replace(trim(lower(title), ' '), ' +', ' ', 'g') AS b
    FROM unmatched JOIN staging_songs
      ON regexp_replace(trim(lower(artist), ' '), ' +', ' ', 'g')
       = regexp_replace(trim(lower(artist_name), ' '), ' +', ' ', 'g')
    WHERE duration_gap <= 2
),
-- DuckDB's levenshtein counts bytes, so a single edit of a code point is spelled out.
best AS (
    SELECT artist, song, length, song_id, (a <> b)::INT AS title_edits, duration_gap
    FROM candidates
    WHERE list_bool_or([
        left(a, i) = left(b, i)
        AND (substr(a, i + 2) IN (substr(b, i + 1), substr(b, i + 2)) OR substr(a, i + 1) = substr(b, i + 2))
        FOR i IN range(len(a) + 1)
    ])
    QUALIFY row_number() OVER (PARTITION BY artist, song, length ORDER BY title_edits, duration_gap, song_id) = 1
)
SELECT artist, song, length, events, song_id, title_edits, duration_gap
FROM unmatched LEFT JOIN best USING (artist, song, length)

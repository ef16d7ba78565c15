-- uses: matched_pairs
SELECT ts, user_id, session_id, song_id, artist_id,
       concat_ws(',', IF(start_time IS NULL, 'start_time', NULL), IF(session_id IS NULL, 'session_id', NULL)) AS missing
FROM matched_pairs
WHERE missing <> ''

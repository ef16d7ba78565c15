-- uses: all_plays
SELECT artist_id, records AS artist_rows, records AS song_rows, records AS staged_rows,
       (SELECT count(*) FROM all_plays p WHERE p.artist_id = a.artist_id) AS plays,
       (SELECT count(*) FROM all_plays p WHERE p.artist_id = a.artist_id AND isodow(start_time) > 5) AS weekend_plays,
       (
           SELECT count(DISTINCT user_id) FROM all_plays p
           WHERE p.artist_id = a.artist_id AND user_id IN (SELECT userid FROM staging_events WHERE level = 'paid')
       ) AS paying_listeners,
       (
           SELECT count(*) FROM staging_events
           WHERE artist IN (SELECT artist_name FROM staging_songs s WHERE s.artist_id = a.artist_id)
       ) AS named_events
FROM (SELECT artist_id, count(*) AS records FROM staging_songs GROUP BY artist_id) a

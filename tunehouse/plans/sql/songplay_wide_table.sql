-- uses: all_plays, current_users
SELECT date_trunc('month', start_time)::DATE AS play_month, start_time, user_id, session_id, p.level, song_id, title,
       artist_id, artist_name, duration, nullif(year, 0) AS release_year, u.level AS current_level, first_name,
       last_name, gender
FROM all_plays p LEFT JOIN current_users u USING (user_id)

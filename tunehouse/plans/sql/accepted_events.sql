-- uses: checked_lines
SELECT object_key, line_no, v[1] AS artist, v[2] AS auth, v[3] AS firstname, v[4] AS gender, v[5] AS iteminsession,
       v[6] AS lastname, v[7] AS length, v[8] AS level, v[9] AS location, v[10] AS method, v[11] AS page,
       v[12] AS registration, v[13] AS sessionid, v[14] AS song, v[15] AS status, v[16] AS ts, v[17] AS useragent,
       v[18] AS userid
FROM checked_lines
WHERE target_table = 'staging_events' AND NOT is_rejected

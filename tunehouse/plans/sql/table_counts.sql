-- uses: all_plays
SELECT plays AS songplay, plays AS time, records AS artist_, user_rows AS users_, records AS song_
FROM (SELECT count(*) AS plays FROM all_plays)
POSITIONAL JOIN (SELECT count(*) AS records FROM staging_songs)
POSITIONAL JOIN (SELECT count(userid) AS user_rows FROM staging_events)

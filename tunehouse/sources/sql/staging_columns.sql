-- The columns of both staging tables, with the JSON key that feeds each and the shape of its numbers.
SELECT target_table, key_prefix, path_no, json_key, lower(json_key) AS colname,
       json_key IN ('ts', 'artist_id', 'song_id') AS is_required,
       CASE WHEN json_key IN ('artist_latitude', 'artist_longitude', 'duration') THEN 'double'
            WHEN json_key IN ('num_songs', 'year') THEN 'int'
            ELSE 'string' END AS type,
       CASE type WHEN 'double' THEN ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *'
                 WHEN 'int' THEN ' *[+-]?[0-9]+ *' END AS pattern
FROM (
    VALUES ('staging_events', 'log_data',
            ['artist', 'auth', 'firstName', 'gender', 'itemInSession', 'lastName', 'length', 'level', 'location',
             'method', 'page', 'registration', 'sessionId', 'song', 'status', 'ts', 'userAgent', 'userId']),
           ('staging_songs', 'song_data',
            ['artist_id', 'artist_latitude', 'artist_location', 'artist_longitude', 'artist_name', 'duration',
             'num_songs', 'song_id', 'title', 'year'])
) AS targets(target_table, key_prefix, json_keys), unnest(json_keys) WITH ORDINALITY AS keys(json_key, path_no)

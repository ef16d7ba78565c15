-- uses: user_events
WITH spans AS (
    SELECT userid, sessionid, min(ms) AS opens, max(ms) AS closes, min(nullif(location, '')) AS location
    FROM user_events
    WHERE sessionid IS NOT NULL
    GROUP BY ALL
),
per_session AS (
    SELECT a.userid,
           count(*) FILTER (a.sessionid < b.sessionid) AS pairs,
           count(*) FILTER (a.sessionid < b.sessionid AND a.location <> b.location) AS distant,
           count(*) FILTER (b.opens <= a.opens) AS open_at_start
    FROM spans a JOIN spans b ON a.userid = b.userid AND a.opens <= b.closes AND b.opens <= a.closes
    GROUP BY a.userid, a.sessionid
)
SELECT userid AS user_id, count(*) AS sessions, sum(pairs)::BIGINT AS overlapping_pairs,
       sum(distant)::BIGINT AS distant_pairs, max(open_at_start) AS max_concurrent
FROM per_session
GROUP BY userid
HAVING overlapping_pairs > 0

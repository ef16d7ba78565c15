-- uses: parsed_events
WITH calls AS (
    SELECT ms // 900000 AS slot, coalesce(userid, '') AS user_id, regexp_full_match(status, '5[0-9]{2}') IS TRUE AS failed
    FROM (SELECT DISTINCT * FROM parsed_events WHERE ms IS NOT NULL)
),
bad AS (
    SELECT slot, slot - row_number() OVER (ORDER BY slot) AS outage
    FROM calls
    GROUP BY slot
    HAVING 4 * count(*) FILTER (failed) >= count(*)
),
during AS (SELECT * FROM calls JOIN bad USING (slot))
SELECT * EXCLUDE (outage)
FROM (
    SELECT outage, epoch_ms(min(slot) * 900000) AS outage_start, epoch_ms((max(slot) + 1) * 900000) AS outage_end,
           count(*) AS requests, count(*) FILTER (failed) AS failures, failures / requests AS failure_rate,
           count(DISTINCT user_id) FILTER (failed AND user_id <> '') AS users_hit
    FROM during
    GROUP BY outage
)
JOIN (
    SELECT outage, user_id, count(*) AS user_requests, count(*) FILTER (failed) AS user_failures FROM during GROUP BY ALL
) USING (outage)
WHERE user_failures > 0

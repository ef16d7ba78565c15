-- uses: parsed_events
WITH typed AS (
    SELECT *,
           epoch_ms(TRY_CAST(regexp_extract(registration, '^[0-9]{1,13}$') AS BIGINT)) AS registered_at,
           TRY_CAST(regexp_extract(userid, '^[0-9]{1,18}$') AS BIGINT) AS user_id,
           TRY_CAST(regexp_extract(sessionid, '^[0-9]{1,18}$') AS BIGINT) AS session_id,
           TRY_CAST(regexp_extract(iteminsession, '^[0-9]{1,18}$') AS BIGINT) AS item_in_session,
           TRY_CAST(regexp_extract(status, '^[0-9]{1,18}$') AS BIGINT) AS status_code
    FROM parsed_events
)
SELECT event_time, registered_at, user_id, session_id, item_in_session, status_code AS status, seconds AS length, page,
       concat_ws(',',
                 IF(iteminsession <> '' AND item_in_session IS NULL, 'iteminsession', NULL),
                 IF(typed.length <> '' AND seconds IS NULL, 'length', NULL),
                 IF(registration <> '' AND registered_at IS NULL, 'registration', NULL),
                 IF(sessionid <> '' AND session_id IS NULL, 'sessionid', NULL),
                 IF(typed.status <> '' AND status_code IS NULL, 'status', NULL),
                 IF(ts <> '' AND event_time IS NULL, 'ts', NULL),
                 IF(userid <> '' AND user_id IS NULL, 'userid', NULL)) AS bad_columns
FROM typed

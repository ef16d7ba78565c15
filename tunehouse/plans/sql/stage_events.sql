-- uses: accepted_events
SELECT * EXCLUDE (object_key, line_no) FROM accepted_events

-- uses: matched_pairs
SELECT * FROM matched_pairs WHERE start_time IS NOT NULL AND session_id IS NOT NULL

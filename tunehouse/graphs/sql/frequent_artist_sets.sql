-- uses: all_plays
WITH RECURSIVE contents AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY user_id, session_id) AS basket, artist_id
    FROM all_plays
    WHERE user_id <> ''
),
total AS (SELECT max(basket) AS baskets, greatest(10, max(basket) / 10000) AS threshold FROM contents),
found AS (
    SELECT basket, [artist_id] AS ids
    FROM contents
    QUALIFY count(*) OVER (PARTITION BY artist_id) >= (SELECT threshold FROM total)
    UNION ALL
    SELECT basket, list_append(ids, artist_id)
    FROM found JOIN contents USING (basket)
    WHERE artist_id > ids[-1]
    QUALIFY count(*) OVER (PARTITION BY ids, artist_id) >= (SELECT threshold FROM total)
)
SELECT array_to_string(ids, ',') AS artist_ids, len(ids)::INT AS set_size, count(*) AS sessions,
       count(*) / (SELECT baskets FROM total) AS support
FROM found
WHERE len(ids) > 1
GROUP BY ids

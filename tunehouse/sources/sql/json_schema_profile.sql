-- uses: delivered_lines
WITH records AS (
    SELECT split_part(object_key, '/', 1) AS source, document, count(*) OVER (PARTITION BY source) AS record_count
    FROM delivered_lines
    WHERE document IS NOT NULL
),
entries AS (
    SELECT source, record_count, entry.key AS json_key,
           CASE WHEN entry.type = 'NULL' THEN NULL
                WHEN entry.type = 'VARCHAR' THEN 'string'
                WHEN entry.type IN ('ARRAY', 'BOOLEAN', 'OBJECT') THEN lower(entry.type)
                WHEN regexp_full_match(entry.value::VARCHAR, '-?[0-9]+') THEN 'integer'
                ELSE 'float' END AS value_type
    FROM records, json_each(document) entry
)
SELECT source,
       json_key,
       count(*) AS present,
       max(record_count) - count(*) AS missing,
       count(*) - count(value_type) AS null_values,
       coalesce(string_agg(DISTINCT value_type, ',' ORDER BY value_type), '') AS value_types,
       CASE WHEN count(DISTINCT value_type) = 1 THEN value_types
            WHEN value_types = 'float,integer' THEN 'float'
            ELSE 'string' END AS inferred_type
FROM entries
GROUP BY source, json_key

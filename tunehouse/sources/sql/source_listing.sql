SELECT object_key,
       bucket,
       regexp_extract(object_key, '^(log|song)_data') AS key_prefix,
       sign(size_bytes) * ((abs(size_bytes::HUGEINT) + 500) // 1000) / 1000 AS size_mb,
       size_bytes > 0 AND NOT ends_with(object_key, '/') AS has_data
FROM source_objects
WHERE key_prefix <> ''

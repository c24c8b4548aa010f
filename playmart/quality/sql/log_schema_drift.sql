SELECT
    json_key,
    CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number'
        WHEN 'DOUBLE' THEN 'number' ELSE lower(kind) END AS json_type,
    count(*) AS records,
    min(file_path) AS first_file,
    json_key IN (SELECT json_key FROM ${declared_fields} WHERE source = 'log') AS declared
FROM (
    SELECT file_path, unnest(json_keys(object)) AS json_key, unnest(json_type(object, '$.*')) AS kind
    FROM ${raw_records}
    WHERE source = 'log'
)
GROUP BY 1, 2

WITH records AS MATERIALIZED ${raw_records},
fields AS (
    SELECT *, object ->> json_key AS value, trim(object ->> json_key, ' ') AS number
    FROM records JOIN ${declared_fields} USING (source)
),
faults AS (
    SELECT source, file_path, line_no, 'malformed' AS reason, NULL AS column_name, body
    FROM records WHERE object IS NULL
    UNION ALL
    SELECT source, file_path, line_no, 'bad_number', column_name, body
    FROM fields
    WHERE kind != 'text' AND number != '' AND (
        NOT regexp_full_match(number, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        OR (kind != 'double' AND TRY_CAST(number AS DOUBLE) % 1 != 0)
        OR (kind = 'int' AND TRY_CAST(number AS INTEGER) IS NULL)
        OR (kind = 'bigint' AND TRY_CAST(number AS BIGINT) IS NULL)
    )
    UNION ALL
    SELECT source, file_path, line_no, 'too_long', column_name, body
    FROM fields WHERE source = 'log' AND kind = 'text' AND strlen(value) > 256
)
SELECT * FROM faults
QUALIFY row_number() OVER (PARTITION BY source, file_path, line_no ORDER BY reason, column_name) = 1

WITH cells AS (
    SELECT 'staging_events' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM staging_events) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'staging_songs', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM staging_songs) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
declared AS (
    SELECT 'staging_events' AS table_name, column_name, column_type = 'VARCHAR' AS is_text
    FROM (DESCRIBE staging_events)
    UNION ALL
    SELECT 'staging_songs', column_name, column_type = 'VARCHAR' FROM (DESCRIBE staging_songs)
)
SELECT
    table_name,
    column_name,
    count(cells.column_name) AS row_count,
    count(cells.column_name) - count(value) AS "nulls",
    count(DISTINCT CASE WHEN NOT is_text AND value = '-0.0' THEN '0.0' ELSE value END) AS distinct_values,
    CASE WHEN is_text THEN count(*) FILTER (value = '') END AS empties,
    CASE WHEN is_text THEN max(strlen(value))::INTEGER END AS max_bytes
FROM declared LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, is_text

WITH sizes AS (
    SELECT 'staging_events' AS table_name, count(*) AS size, NULL AS in_range FROM staging_events
    UNION ALL SELECT 'staging_songs', count(*), NULL FROM staging_songs
    UNION ALL SELECT 'users', count(*), NULL FROM ${users_dim}
    UNION ALL SELECT 'songs', count(*), count(*) FILTER (year BETWEEN 1990 AND 1999) FROM ${songs_dim}
    UNION ALL SELECT 'artists', count(*), NULL FROM ${artists_dim}
    UNION ALL SELECT 'time', count(*), NULL FROM ${time_dim}
    UNION ALL SELECT 'songplays', count(*), count(*) FILTER (start_time >= '2024-12-02' AND start_time < '2024-12-09')
    FROM ${fact_rows}
)
SELECT moment, table_name, size * is_filled::INTEGER AS row_count, in_range * is_filled::INTEGER AS rows_in_range
FROM (
    SELECT *, moment IN ('filled', 'reopened') OR (moment = 'staged' AND table_name LIKE 'staging%') AS is_filled
    FROM (SELECT *, unnest(['created', 'staged', 'filled', 'reopened', 'reset']) AS moment FROM sizes)
)

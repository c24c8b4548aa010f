SELECT table_name, key_value, count(*) AS row_count
FROM (
    SELECT 'users' AS table_name, user_id::VARCHAR AS key_value FROM ${users_dim}
    UNION ALL SELECT 'songs', song_id FROM ${songs_dim}
    UNION ALL SELECT 'artists', artist_id FROM ${artists_dim}
    UNION ALL SELECT 'time', start_time::VARCHAR FROM ${time_dim}
)
GROUP BY ALL
HAVING count(*) > 1

-- The size of each table after one load of the raw JSON.
WITH staging_events AS MATERIALIZED ${stage_log_json}, staging_songs AS MATERIALIZED ${stage_song_json}
SELECT 1 AS step_no, 'staging_events' AS table_name, count(*) AS size FROM staging_events
UNION ALL SELECT 2, 'staging_songs', count(*) FROM staging_songs
UNION ALL SELECT 3, 'users', count(*) FROM ${users_dim}
UNION ALL SELECT 4, 'songs', count(*) FROM ${songs_dim}
UNION ALL SELECT 5, 'artists', count(*) FROM ${artists_dim}
UNION ALL SELECT 6, 'time', count(*) FROM ${time_dim}
UNION ALL SELECT 7, 'songplays', count(*) FROM ${fact_rows}

WITH waiting AS MATERIALIZED (
    SELECT * FROM ${plays}
    WHERE (song IN (SELECT title FROM ${songs_dim}) AND artist IN (SELECT name FROM ${artists_dim})) IS NOT TRUE
),
extended AS MATERIALIZED (SELECT * FROM staging_songs UNION ALL BY NAME SELECT * FROM ${stage_song_json})
SELECT * FROM (
    WITH staging_events AS (SELECT * EXCLUDE (start_time) FROM waiting), staging_songs AS (SELECT * FROM extended)
    SELECT * FROM ${fact_rows}
)

-- The consolidated fact with its attributes, without `songplay_id`, whose new values are free.
WITH staging_events AS MATERIALIZED (FROM main.staging_events UNION ALL BY NAME FROM ${stage_log_json}),
catalog AS MATERIALIZED (FROM main.staging_songs UNION ALL BY NAME FROM ${stage_song_json}),
songs AS (WITH staging_songs AS (FROM catalog) SELECT song_id, title FROM ${songs_merge}),
artists AS (
    WITH staging_songs AS (
        SELECT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM catalog
        UNION ALL FROM past_artists
    )
    SELECT artist_id, name FROM ${artists_golden_record}
),
fact AS (
    SELECT * EXCLUDE (songplay_id) FROM past_songplays
    UNION ALL
    SELECT start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
    FROM (SELECT row_number() OVER () AS play_no, * FROM ${plays})
    LEFT JOIN (FROM catalog WHERE song_id IS NOT NULL AND artist_id IS NOT NULL)
        ON title = song AND artist_name = artist
    QUALIFY row_number() OVER (PARTITION BY play_no ORDER BY abs(duration - length) NULLS LAST, song_id, artist_id) = 1
)
SELECT fact.*, users.level AS current_level,
    CASE WHEN song_id IS NOT NULL THEN coalesce(title, 'Unknown') END AS title,
    CASE WHEN artist_id IS NOT NULL THEN coalesce(name, 'Unknown') END AS name
FROM fact
LEFT JOIN ${users_upsert} users USING (user_id)
LEFT JOIN songs USING (song_id)
LEFT JOIN artists USING (artist_id)

WITH offered_plays AS (
    SELECT start_time, user_id
    FROM ${timed_events} play
    JOIN ${songs_dim} titled ON titled.title = play.song
    JOIN ${artists_dim} named ON named.name = play.artist
    WHERE page = 'NextSong' AND user_id IS NOT NULL
),
checks(table_name, column_name, rows_offered, violations) AS (
    SELECT 'songs', 'title', count(*), count(*) - count(title) FROM ${offered_songs}
    UNION ALL SELECT 'songs', 'duration', count(*), count(*) - count(duration) FROM ${offered_songs}
    UNION ALL SELECT 'artists', 'name', count(*), count(*) - count(name) FROM ${offered_artists}
    UNION ALL SELECT 'songplays', 'start_time', count(*), count(*) - count(start_time) FROM offered_plays
    UNION ALL SELECT 'songplays', 'user_id', count(*), count(*) - count(user_id) FROM offered_plays
)
SELECT *, CASE WHEN max(violations) OVER (PARTITION BY table_name) > 0 THEN 0 ELSE rows_offered END AS rows_stored
FROM checks

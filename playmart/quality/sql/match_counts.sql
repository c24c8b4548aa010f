-- Every staged event with the number of songs rows and artists rows that it matches.
SELECT
    *,
    (SELECT count(*) FROM ${songs_dim} WHERE title = event.song) AS song_rows,
    (SELECT count(*) FROM ${artists_dim} WHERE name = event.artist) AS artist_rows,
    CASE WHEN page IS DISTINCT FROM 'NextSong' THEN 'other' WHEN user_id IS NULL OR ts IS NULL THEN 'incomplete'
        ELSE 'play' END AS kind
FROM ${timed_events} event

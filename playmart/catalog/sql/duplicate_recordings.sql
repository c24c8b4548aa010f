WITH listings AS (
    SELECT *, duration - lag(duration) OVER (PARTITION BY artist_id, title ORDER BY duration) > 2 AS after_gap
    FROM (SELECT DISTINCT artist_id, title, song_id, duration FROM staging_songs)
    WHERE COLUMNS(*) IS NOT NULL
),
chained AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY artist_id, title ORDER BY duration) AS chain_no
    FROM listings
)
SELECT
    artist_id, title, song_id, duration,
    min(song_id) OVER recording AS canonical_song_id,
    count(DISTINCT song_id) OVER recording AS group_songs
FROM chained
WINDOW recording AS (PARTITION BY artist_id, title, chain_no)
QUALIFY group_songs > 1

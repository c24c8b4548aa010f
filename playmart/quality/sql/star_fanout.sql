WITH matches AS (
    SELECT
        (SELECT count(*) FROM past_users d WHERE d.user_id = play.user_id) AS users,
        (SELECT count(*) FROM past_songs d WHERE d.song_id = play.song_id) AS songs,
        (SELECT count(*) FROM past_artists d WHERE d.artist_id = play.artist_id) AS artists
    FROM past_songplays play
),
multiplicities AS (
    SELECT
        unnest(['users', 'songs', 'artists', 'all']) AS dimension,
        unnest([users, songs, artists, users * songs * artists]) AS n
    FROM matches
)
SELECT
    dimension,
    count(n) AS fact_rows,
    coalesce(sum(n), 0)::BIGINT AS joined_rows,
    count(*) FILTER (n = 0) AS lost_rows,
    count(*) FILTER (n > 1) AS multiplied_rows
FROM (VALUES ('users'), ('songs'), ('artists'), ('all')) AS dimensions(dimension)
LEFT JOIN multiplicities USING (dimension)
GROUP BY dimension

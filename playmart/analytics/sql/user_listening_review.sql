SELECT
    user_id,
    count(*) AS plays,
    count(DISTINCT song_id) AS songs,
    count(DISTINCT artist_id) AS artists,
    coalesce(sum(duration / 60), 0) AS minutes,
    first(song_id ORDER BY song_plays DESC, song_id) AS top_song_id,
    first(artist_id ORDER BY artist_plays DESC, artist_id) AS top_artist_id,
    first(hour(start_time) ORDER BY hour_plays DESC, hour(start_time))::INTEGER AS top_hour
FROM (
    SELECT
        *,
        (SELECT max(duration) FROM past_songs WHERE song_id = play.song_id) AS duration,
        count(song_id) OVER (PARTITION BY user_id, song_id) AS song_plays,
        count(artist_id) OVER (PARTITION BY user_id, artist_id) AS artist_plays,
        count(*) OVER (PARTITION BY user_id, hour(start_time)) AS hour_plays
    FROM past_songplays play
)
GROUP BY user_id

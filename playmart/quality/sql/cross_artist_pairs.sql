SELECT
    song_id, titled.artist_id AS song_artist_id, named.artist_id AS fact_artist_id,
    count(*) AS fact_rows, count(DISTINCT user_id) AS listeners
FROM ${plays} play
JOIN ${songs_dim} titled ON titled.title = play.song
JOIN ${artists_dim} named ON named.name = play.artist
WHERE titled.artist_id != named.artist_id
GROUP BY ALL

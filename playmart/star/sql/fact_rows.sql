-- The fact without `songplay_id`, whose values are free.
SELECT start_time, user_id, level, titled.song_id, named.artist_id, session_id, play.location, user_agent
FROM ${plays} play
JOIN ${songs_dim} titled ON titled.title = play.song
JOIN ${artists_dim} named ON named.name = play.artist

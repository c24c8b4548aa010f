WITH seconds AS (FROM past_songplays),
one_user AS (
    FROM past_users QUALIFY row_number()
        OVER (PARTITION BY user_id ORDER BY level DESC, first_name DESC, last_name DESC, gender DESC) = 1
),
one_song AS (
    FROM past_songs QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY year DESC, duration DESC, title DESC) = 1
),
one_artist AS (
    FROM past_artists QUALIFY row_number()
        OVER (PARTITION BY artist_id ORDER BY latitude DESC, longitude DESC, location DESC, name DESC) = 1
)
SELECT play.*, first_name, last_name, gender, title, duration, one_song.year AS release_year, name AS artist_name,
    one_artist.location AS artist_location, latitude AS artist_latitude, longitude AS artist_longitude,
    units.* EXCLUDE (start_time)
FROM past_songplays play
LEFT JOIN one_user ON one_user.user_id = play.user_id
LEFT JOIN one_song ON one_song.song_id = play.song_id
LEFT JOIN one_artist ON one_artist.artist_id = play.artist_id
JOIN ${calendar_units} units ON units.start_time = play.start_time

-- Each play that counts, with the song of the next one in its session.
SELECT song_id, lead(song_id) OVER (PARTITION BY user_id, session_id ORDER BY start_time) AS next_song_id
FROM (
    SELECT user_id, session_id, start_time, min(song_id) AS song_id
    FROM past_songplays
    WHERE session_id IS NOT NULL AND song_id IS NOT NULL
    GROUP BY user_id, session_id, start_time
)

-- The set of artists of each session.
SELECT DISTINCT user_id, session_id, artist_id
FROM past_songplays WHERE session_id IS NOT NULL AND artist_id IS NOT NULL

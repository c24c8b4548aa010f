SELECT column_name, key_value, count(*) AS fact_rows, min(start_time) AS first_start, max(start_time) AS last_start
FROM (
    SELECT 'user_id' AS column_name, user_id::VARCHAR AS key_value, start_time
    FROM past_songplays ANTI JOIN past_users USING (user_id)
    UNION ALL SELECT 'song_id', song_id, start_time FROM past_songplays ANTI JOIN past_songs USING (song_id)
    UNION ALL SELECT 'artist_id', artist_id, start_time FROM past_songplays ANTI JOIN past_artists USING (artist_id)
)
WHERE key_value IS NOT NULL
GROUP BY ALL

SELECT * FROM past_songplays WHERE start_time >= TIMESTAMP '2024-08-01' AND start_time < TIMESTAMP '2024-08-15'

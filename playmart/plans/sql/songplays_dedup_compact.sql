SELECT min(songplay_id) AS songplay_id, * EXCLUDE (songplay_id), count(*) AS copies FROM past_songplays GROUP BY ALL

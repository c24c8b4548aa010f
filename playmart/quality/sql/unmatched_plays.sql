SELECT
    user_id, session_id, ts, song, artist,
    CASE WHEN song_rows + artist_rows = 0 THEN 'both' WHEN song_rows = 0 THEN 'song' ELSE 'artist' END AS missing
FROM ${match_counts}
WHERE kind = 'play' AND song_rows * artist_rows = 0

SELECT user_id, session_id, ts, song_id, artist_id
FROM (SELECT row_number() OVER () AS play_no, * FROM ${plays})
LEFT JOIN (SELECT * FROM staging_songs WHERE song_id IS NOT NULL AND artist_id IS NOT NULL)
    ON title = song AND artist_name = artist
QUALIFY row_number() OVER (PARTITION BY play_no ORDER BY abs(duration - length) NULLS LAST, song_id, artist_id) = 1

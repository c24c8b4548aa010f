-- The logged pairs of title and artist that no catalogue record holds.
SELECT song, artist, count(*) AS plays
FROM ${plays}
WHERE song IS NOT NULL AND artist IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM staging_songs WHERE song_id IS NOT NULL AND title = song AND artist_name = artist)
GROUP BY song, artist

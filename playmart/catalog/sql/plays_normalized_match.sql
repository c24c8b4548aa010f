SELECT song, artist, min(song_id) AS song_id, count(DISTINCT song_id) AS candidates, plays
FROM ${unmatched_credits}
JOIN staging_songs
    ON regexp_extract_all(lower(nfc_normalize(song)), '[^ ]+')
        = regexp_extract_all(lower(nfc_normalize(title)), '[^ ]+')
    AND regexp_extract_all(lower(nfc_normalize(artist)), '[^ ]+')
        = regexp_extract_all(lower(nfc_normalize(artist_name)), '[^ ]+')
WHERE song_id IS NOT NULL
GROUP BY song, artist, plays

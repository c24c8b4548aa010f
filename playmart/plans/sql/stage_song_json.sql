SELECT
    texts['artist_id'] AS artist_id,
    TRY_CAST(object ->> 'artist_latitude' AS DOUBLE) AS artist_latitude,
    texts['artist_location'] AS artist_location,
    TRY_CAST(object ->> 'artist_longitude' AS DOUBLE) AS artist_longitude,
    texts['artist_name'] AS artist_name,
    TRY_CAST(object ->> 'duration' AS DOUBLE) AS duration,
    TRY_CAST(object ->> 'num_songs' AS DOUBLE) AS num_songs,
    texts['song_id'] AS song_id,
    texts['title'] AS title,
    TRY_CAST(object ->> 'year' AS INTEGER) AS year
FROM ${good_records}
JOIN (
    SELECT file_path, map_from_entries(list((column_name, kept_value))) AS texts FROM ${song_texts} GROUP BY file_path
) USING (file_path)
WHERE source = 'song'

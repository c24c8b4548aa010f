-- DuckDB's levenshtein counts bytes, so the characters of each pair are first renamed to single bytes.
WITH pairs AS (
    SELECT
        song, artist, song_id, title, plays,
        array_to_string(list_distinct(regexp_extract_all(song || title, '(?s).')), '') AS alphabet,
        array_to_string(list_transform(range(1, 128), lambda code: chr(code::INTEGER)), '') AS bytes
    FROM ${unmatched_credits} JOIN staging_songs ON artist_name = artist
    WHERE song_id IS NOT NULL AND abs(length(song) - length(title)) <= 2
),
measured AS (
    SELECT *, levenshtein(translate(song, alphabet, bytes), translate(title, alphabet, bytes))::INTEGER AS distance
    FROM pairs
)
SELECT song, artist, song_id, title, distance, plays
FROM measured
WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY song, artist ORDER BY distance, song_id, title) = 1

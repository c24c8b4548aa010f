WITH homes AS (
    SELECT artist_id, artist_latitude AS latitude, artist_longitude AS longitude
    FROM staging_songs
    WHERE artist_id IS NOT NULL AND abs(artist_latitude) <= 90 AND abs(artist_longitude) <= 180
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY artist_latitude, artist_longitude) = 1
),
pairs AS (
    SELECT a.artist_id, b.artist_id AS neighbor_id, round(2 * 6371000 * asin(sqrt(least(1,
        pow(sin(radians(b.latitude - a.latitude) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
    ))))::BIGINT AS distance_m
    FROM homes a JOIN homes b ON b.latitude BETWEEN a.latitude - 0.5 AND a.latitude + 0.5 AND a.artist_id != b.artist_id
)
SELECT
    artist_id,
    (row_number() OVER (PARTITION BY artist_id ORDER BY distance_m, neighbor_id))::INTEGER AS rank,
    neighbor_id,
    distance_m
FROM pairs
WHERE distance_m <= 50000
QUALIFY rank <= 5

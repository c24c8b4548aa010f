WITH elected_names AS (
    SELECT artist_id, artist_name AS name FROM staging_songs WHERE artist_name IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY count(*) DESC, artist_name) = 1
),
elected_places AS (
    SELECT artist_id, artist_location AS location FROM staging_songs WHERE artist_location != '' GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY count(*) DESC, artist_location) = 1
),
elected_positions AS (
    SELECT artist_id, artist_latitude AS latitude, artist_longitude AS longitude
    FROM staging_songs
    WHERE abs(artist_latitude) <= 90 AND abs(artist_longitude) <= 180
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY count(*) DESC, artist_latitude, artist_longitude) = 1
)
SELECT artist_id, name, location, latitude, longitude, records
FROM (SELECT artist_id, count(*) AS records FROM staging_songs WHERE artist_id IS NOT NULL GROUP BY artist_id)
LEFT JOIN elected_names USING (artist_id)
LEFT JOIN elected_places USING (artist_id)
LEFT JOIN elected_positions USING (artist_id)

WITH RECURSIVE aliases AS (
    SELECT artist_id, artist_name AS name FROM staging_songs WHERE artist_id IS NOT NULL
    UNION
    SELECT artist_id, name FROM past_artists
),
reachable(artist_id, other_id) AS (
    SELECT artist_id, artist_id FROM aliases
    UNION
    SELECT reachable.artist_id, namesake.artist_id
    FROM reachable
    JOIN aliases known ON known.artist_id = reachable.other_id
    JOIN aliases namesake ON namesake.name = known.name AND namesake.name != ''
)
SELECT artist_id, min(other_id) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY artist_id

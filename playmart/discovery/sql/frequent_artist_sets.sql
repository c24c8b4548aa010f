WITH members AS ${session_artists},
total AS (SELECT count(DISTINCT (user_id, session_id)) AS n FROM members),
pairs AS (
    SELECT user_id, session_id, a.artist_id AS artist_a, b.artist_id AS artist_b
    FROM members a JOIN members b USING (user_id, session_id)
    WHERE a.artist_id < b.artist_id
),
held AS (
    SELECT artist_a, artist_b, NULL AS artist_c FROM pairs
    UNION ALL
    SELECT artist_a, artist_b, artist_id FROM pairs JOIN members USING (user_id, session_id) WHERE artist_b < artist_id
)
SELECT artist_a, artist_b, artist_c, count(*) AS sessions, count(*) / (SELECT n FROM total) AS support
FROM held
GROUP BY artist_a, artist_b, artist_c
HAVING count(*) >= 5 AND count(*) * 1000 >= (SELECT n FROM total)

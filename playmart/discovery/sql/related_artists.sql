WITH members AS (SELECT *, count(*) OVER (PARTITION BY artist_id) AS sessions FROM ${session_artists}),
pairs AS (
    SELECT
        a.artist_id, b.artist_id AS related_id,
        count(*) AS shared_sessions, count(*) / (a.sessions + b.sessions - count(*)) AS jaccard
    FROM members a JOIN members b USING (user_id, session_id)
    WHERE a.artist_id != b.artist_id
    GROUP BY a.artist_id, b.artist_id, a.sessions, b.sessions
    HAVING count(*) >= 3
)
SELECT
    artist_id,
    (row_number() OVER (PARTITION BY artist_id ORDER BY jaccard DESC, related_id))::INTEGER AS rank,
    related_id, shared_sessions, jaccard
FROM pairs
QUALIFY rank <= 10

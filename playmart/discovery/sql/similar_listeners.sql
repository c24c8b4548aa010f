WITH repertoires AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS size
    FROM (SELECT DISTINCT user_id, song_id FROM past_songplays WHERE song_id IS NOT NULL)
    QUALIFY size >= 10
)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_songs,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM repertoires a JOIN repertoires b USING (song_id)
WHERE a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.size, b.size
HAVING 5 * count(*) >= 3 * (a.size + b.size - count(*))

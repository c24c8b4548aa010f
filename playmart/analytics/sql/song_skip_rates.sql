WITH followed AS (
    SELECT
        *,
        min(ts) OVER (
            PARTITION BY user_id, session_id ORDER BY ts RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
        ) - ts AS gap
    FROM (SELECT DISTINCT user_id, session_id, ts, song, artist, length FROM ${session_events} WHERE page = 'NextSong')
)
SELECT song, artist, count(*) AS judged, count(*) FILTER (gap < length * 500) AS skipped, skipped / judged AS skip_rate
FROM followed
WHERE gap IS NOT NULL AND length > 0 AND song IS NOT NULL AND artist IS NOT NULL
GROUP BY song, artist

WITH running AS (
    SELECT unnest(range(ts // 1000, ts // 1000 + ceil(length)::BIGINT)) AS second
    FROM (
        SELECT DISTINCT user_id, session_id, ts, length FROM ${timed_events}
        WHERE page = 'NextSong' AND ts IS NOT NULL AND length > 0 AND length <= 86400
    )
),
counted AS (SELECT epoch_ms(second * 1000) AS moment, count(*) AS playing FROM running GROUP BY second)
SELECT moment::DATE AS day, max(playing) AS peak_plays, first(moment ORDER BY playing DESC, moment) AS peak_at
FROM counted
GROUP BY 1

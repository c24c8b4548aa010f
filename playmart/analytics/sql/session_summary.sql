SELECT
    user_id,
    session_id,
    epoch_ms(min(ts)) AS started_at,
    epoch_ms(max(ts)) AS ended_at,
    count(*) AS events,
    count(*) FILTER (page = 'NextSong') AS plays,
    first(page ORDER BY ts, item_in_session NULLS FIRST, page NULLS FIRST) AS entry_page,
    last(page ORDER BY ts, item_in_session NULLS FIRST, page NULLS FIRST) AS exit_page
FROM (SELECT DISTINCT * FROM staging_events)
WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND ts BETWEEN -62135596800000 AND 253402300799999
GROUP BY user_id, session_id

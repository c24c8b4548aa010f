WITH moments AS (
    SELECT user_id, ts, max(level) AS level FROM ${timed_events}
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL
    GROUP BY user_id, ts
),
changes AS (SELECT * FROM moments QUALIFY lag(level) OVER (PARTITION BY user_id ORDER BY ts) IS DISTINCT FROM level)
SELECT
    user_id,
    (row_number() OVER in_order)::INTEGER AS version,
    level,
    epoch_ms(ts) AS valid_from,
    epoch_ms(lead(ts) OVER in_order) AS valid_to,
    lead(ts) OVER in_order IS NULL AS is_current
FROM changes
WINDOW in_order AS (PARTITION BY user_id ORDER BY ts)

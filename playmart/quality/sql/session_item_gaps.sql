SELECT user_id, session_id, (previous + 1)::INTEGER AS first_missing, (item - 1)::INTEGER AS last_missing
FROM (
    SELECT *, lag(item) OVER (PARTITION BY user_id, session_id ORDER BY item) AS previous
    FROM (SELECT user_id, session_id, item_in_session::BIGINT AS item FROM staging_events)
    WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND item IS NOT NULL
)
WHERE item - previous > 1

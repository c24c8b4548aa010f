WITH visits AS (
    SELECT user_id, location, min(ts) AS opened, max(ts) AS closed
    FROM ${session_events}
    WHERE location != ''
    GROUP BY user_id, session_id, location
),
judged AS (
    SELECT *, EXISTS (
        SELECT 1 FROM visits other
        WHERE other.user_id = visit.user_id AND other.location != visit.location
            AND other.opened <= visit.closed AND other.closed >= visit.opened
    ) AS clashes
    FROM visits visit
)
SELECT
    user_id,
    count(*) AS visits,
    count(*) FILTER (clashes) AS clashing_visits,
    count(DISTINCT location) FILTER (clashes) AS locations
FROM judged
GROUP BY user_id
HAVING bool_or(clashes)

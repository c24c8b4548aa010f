WITH dated AS (
    SELECT *, coalesce(ts < min(registration) OVER (PARTITION BY user_id), false) AS is_misdated
    FROM ${timed_events} WHERE user_id IS NOT NULL AND ts IS NOT NULL
),
periods AS (
    WITH staging_events AS (SELECT * EXCLUDE (start_time) FROM dated WHERE NOT is_misdated)
    SELECT *, date_trunc('month', valid_from)::DATE AS month,
        lag(level) OVER (PARTITION BY user_id ORDER BY version) AS was
    FROM ${user_level_history}
),
months AS (
    SELECT
        month,
        count(*) FILTER (level = 'paid' AND was IS NULL) AS first_seen_paid,
        count(*) FILTER (level = 'paid' AND was IS NOT NULL) AS upgrades,
        count(*) FILTER (was = 'paid') AS downgrades
    FROM periods
    GROUP BY month
)
SELECT *, (
    SELECT count(*) FROM periods
    WHERE level = 'paid' AND periods.month <= months.month
        AND (valid_to IS NULL OR date_trunc('month', valid_to) > months.month)
) AS paid_users, 0 AS misdated_events
FROM months
UNION ALL
SELECT NULL, 0, 0, 0, 0, count(*) FROM dated WHERE is_misdated HAVING count(*) > 0

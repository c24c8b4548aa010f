WITH events AS (SELECT * FROM ${timed_events} WHERE user_id IS NOT NULL),
cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_users
    FROM (
        SELECT user_id, date_trunc('month', epoch_ms(floor(min(registration))::BIGINT))::DATE AS cohort_month
        FROM events
        GROUP BY user_id
    )
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, epoch_ms(ts)::DATE)::INTEGER AS months_since,
    count(DISTINCT user_id) AS active_users,
    cohort_users,
    count(DISTINCT user_id) / cohort_users AS retention
FROM events JOIN cohorts USING (user_id)
WHERE months_since >= 0
GROUP BY cohort_month, months_since, cohort_users

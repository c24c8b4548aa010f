WITH active AS (SELECT DISTINCT user_id, start_time::DATE AS active_on FROM past_songplays),
calendar AS (SELECT unnest(generate_series(min(active_on), max(active_on), INTERVAL 1 DAY))::DATE AS day FROM active)
SELECT
    day,
    count(DISTINCT user_id) FILTER (active_on = day) AS daily_users,
    count(DISTINCT user_id) FILTER (active_on >= day - 6) AS weekly_users,
    count(DISTINCT user_id) AS monthly_users
FROM calendar LEFT JOIN active ON active_on BETWEEN day - 27 AND day
GROUP BY day

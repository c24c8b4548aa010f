WITH active AS (SELECT DISTINCT user_id, start_time::DATE AS day FROM past_songplays),
marked AS (SELECT *, day - lag(day) OVER (PARTITION BY user_id ORDER BY day) > 1 AS after_pause FROM active),
numbered AS (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY day) AS streak FROM marked),
runs AS (SELECT user_id, count(*) AS run_days, min(day) AS first_day FROM numbered GROUP BY user_id, streak)
SELECT
    user_id,
    sum(run_days)::BIGINT AS active_days,
    count(*) AS streaks,
    max(run_days) AS longest_days,
    first(first_day ORDER BY run_days DESC, first_day) AS longest_start
FROM runs
GROUP BY user_id

WITH marked AS (
    SELECT user_id, ts, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > 1800000 AS after_quiet FROM ${plays}
),
numbered AS (SELECT *, count(*) FILTER (after_quiet) OVER (PARTITION BY user_id ORDER BY ts) AS spell FROM marked)
SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS plays FROM numbered GROUP BY user_id, spell

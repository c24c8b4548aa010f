SELECT date_trunc('hour', epoch_ms(ts)) AS hour_start, level, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM ${plays}
GROUP BY 1, 2

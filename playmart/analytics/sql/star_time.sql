SELECT weekday, hour, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM ${fact_rows} JOIN ${time_dim} USING (start_time)
GROUP BY weekday, hour

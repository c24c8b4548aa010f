-- The time rows for the `start_time` values in `seconds`.
SELECT DISTINCT
    start_time,
    hour(start_time)::INTEGER AS hour,
    day(start_time)::INTEGER AS day,
    week(start_time)::INTEGER AS week,
    month(start_time)::INTEGER AS month,
    year(start_time)::INTEGER AS year,
    dayofweek(start_time)::INTEGER AS weekday
FROM seconds
WHERE start_time IS NOT NULL

WITH hourly AS (
    SELECT date_trunc('hour', epoch_ms(ts)) AS hour_start, count(*) AS requests,
        count(*) FILTER (status >= 400) AS errors
    FROM ${timed_events}
    WHERE ts IS NOT NULL AND status IS NOT NULL
    GROUP BY 1
)
SELECT
    *,
    sum(errors) OVER week_before / sum(requests) OVER week_before AS baseline_rate,
    coalesce(
        errors >= 5 AND errors * sum(requests) OVER week_before > 3 * sum(errors) OVER week_before * requests, false
    ) AS is_spike
FROM hourly
WINDOW week_before AS (ORDER BY hour_start RANGE BETWEEN INTERVAL 168 HOURS PRECEDING AND INTERVAL 1 HOUR PRECEDING)

SELECT
    month, artist_id, count(*) AS plays,
    count(*) / any_value(pool_plays) AS pooled_share,
    sum(1 / payer_plays) / any_value(payers) AS per_listener_share
FROM (
    SELECT
        *,
        count(*) OVER (PARTITION BY month) AS pool_plays,
        count(DISTINCT user_id) OVER (PARTITION BY month) AS payers,
        count(*) OVER (PARTITION BY month, user_id) AS payer_plays
    FROM (SELECT *, date_trunc('month', start_time)::DATE AS month FROM past_songplays)
    WHERE level = 'paid' AND artist_id IS NOT NULL
)
GROUP BY month, artist_id

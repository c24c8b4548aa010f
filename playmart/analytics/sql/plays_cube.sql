SELECT
    grouping(month, level, gender, is_mobile)::INTEGER AS rolled_up, month, level, gender, is_mobile,
    count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM (
    SELECT
        user_id,
        date_trunc('month', start_time)::DATE AS month,
        level,
        (SELECT min(gender) FROM past_users WHERE user_id = play.user_id) AS gender,
        coalesce(contains(translate(user_agent, 'MOBILE', 'mobile'), 'mobile'), false) AS is_mobile
    FROM past_songplays play
)
GROUP BY CUBE (month, level, gender, is_mobile)
HAVING count(*) > 0

WITH entered AS (
    SELECT *, min(ts) FILTER (page = 'Advert') OVER (PARTITION BY user_id, session_id) AS advert_ts
    FROM ${session_events}
),
opened AS (
    SELECT *, min(ts) FILTER (page = 'Upgrade' AND ts >= advert_ts)
        OVER (PARTITION BY user_id, session_id) AS upgrade_ts
    FROM entered
),
sessions AS (
    SELECT advert_ts, upgrade_ts, bool_or(page = 'ConfirmUpgrade' AND ts >= upgrade_ts) AS completed
    FROM opened
    WHERE advert_ts IS NOT NULL
    GROUP BY user_id, session_id, advert_ts, upgrade_ts
)
SELECT
    date_trunc('week', epoch_ms(advert_ts))::DATE AS week_start,
    count(*) AS saw_advert,
    count(upgrade_ts) AS opened_upgrade,
    count(*) FILTER (completed) AS confirmed
FROM sessions
GROUP BY 1

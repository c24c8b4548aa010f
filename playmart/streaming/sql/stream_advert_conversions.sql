WITH events AS ${timed_events}
SELECT DISTINCT user_id, advert.ts AS advert_ts, upgrade.ts AS upgrade_ts, upgrade.ts - advert.ts AS delay_ms
FROM events advert JOIN events upgrade USING (user_id)
WHERE advert.page = 'Advert' AND upgrade.page = 'ConfirmUpgrade' AND upgrade.ts - advert.ts BETWEEN 0 AND 1800000

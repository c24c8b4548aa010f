WITH held AS (
    SELECT 'staging_events' AS table_name, user_id FROM staging_events
    UNION ALL SELECT 'past_users', user_id FROM past_users
    UNION ALL SELECT 'past_songplays', user_id FROM past_songplays
),
closed AS (SELECT DISTINCT user_id FROM staging_events WHERE page = 'CloseAccount')
SELECT
    tables.table_name,
    count(held.table_name) AS rows_before,
    count(held.table_name) - count(closed.user_id) AS rows_after,
    count(DISTINCT closed.user_id) AS users_erased
FROM (VALUES ('staging_events'), ('past_users'), ('past_songplays')) AS tables(table_name)
LEFT JOIN held USING (table_name)
LEFT JOIN closed ON closed.user_id = held.user_id
GROUP BY 1

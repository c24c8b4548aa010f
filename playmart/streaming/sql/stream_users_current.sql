SELECT user_id, first_name, last_name, gender, level, ts AS last_ts FROM ${latest_user_events} WHERE ts IS NOT NULL

-- Each user's greatest event. Descending order puts nulls last.
SELECT * FROM ${timed_events}
WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id
    ORDER BY ts DESC, item_in_session DESC, level DESC, first_name DESC, last_name DESC, gender DESC
) = 1

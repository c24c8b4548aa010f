WITH stored AS (
    SELECT user_id, struct_pack(first_name, last_name, gender, level) AS before FROM past_users
    QUALIFY row_number()
        OVER (PARTITION BY user_id ORDER BY level DESC, first_name DESC, last_name DESC, gender DESC) = 1
),
logged AS (
    SELECT user_id, struct_pack(first_name, last_name, gender, level) AS after FROM ${latest_user_events}
)
SELECT
    user_id,
    unnest(coalesce(after, before)),
    CASE WHEN before IS NULL THEN 'inserted' WHEN after IS NULL OR after IS NOT DISTINCT FROM before THEN 'unchanged'
        ELSE 'updated' END AS action
FROM stored FULL JOIN logged USING (user_id)

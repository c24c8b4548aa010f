SELECT count(DISTINCT user_id) AS male_users FROM ${users_dim} WHERE gender = 'M'

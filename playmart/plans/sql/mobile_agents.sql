SELECT DISTINCT user_agent FROM ${fact_rows} WHERE contains(translate(user_agent, 'MOBILE', 'mobile'), 'mobile')

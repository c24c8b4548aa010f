WITH seconds AS (SELECT start_time FROM past_songplays EXCEPT SELECT start_time FROM ${timed_events})
SELECT * FROM ${calendar_units}

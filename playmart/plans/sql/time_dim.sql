WITH seconds AS ${timed_events}
SELECT * FROM ${calendar_units}

-- The events that have a user, a session and a time.
SELECT * FROM ${timed_events} WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND ts IS NOT NULL

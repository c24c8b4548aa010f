-- The plays that have a user and a time.
SELECT * FROM ${timed_events} WHERE page = 'NextSong' AND user_id IS NOT NULL AND ts IS NOT NULL

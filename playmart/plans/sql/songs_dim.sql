SELECT * FROM ${offered_songs} WHERE title IS NOT NULL AND duration IS NOT NULL

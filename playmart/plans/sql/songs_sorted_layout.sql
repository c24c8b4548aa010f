SELECT * FROM past_songs WHERE year BETWEEN 1990 AND 1999

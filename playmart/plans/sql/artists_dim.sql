SELECT * FROM ${offered_artists} WHERE name IS NOT NULL

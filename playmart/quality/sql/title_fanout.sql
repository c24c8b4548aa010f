SELECT title, song_rows, song_ids, count(*) AS plays, count(*) * song_rows AS joined_rows
FROM (SELECT title, count(*) AS song_rows, count(DISTINCT song_id) AS song_ids FROM ${songs_dim} GROUP BY title)
JOIN ${plays} ON song = title
WHERE song_rows > 1
GROUP BY title, song_rows, song_ids

SELECT
    song_id,
    (row_number() OVER (PARTITION BY song_id ORDER BY count(*) DESC, next_song_id))::INTEGER AS rank,
    next_song_id,
    count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY song_id) AS probability
FROM ${song_steps}
WHERE song_id != next_song_id
GROUP BY song_id, next_song_id
QUALIFY rank <= 3

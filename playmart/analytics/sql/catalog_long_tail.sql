SELECT
    song_id,
    plays,
    row_number() OVER chart AS rank,
    sum(plays) OVER chart / nullif(sum(plays) OVER (), 0) AS cumulative_share
FROM (
    SELECT song_id, count(songplay_id) AS plays
    FROM (SELECT DISTINCT song_id FROM past_songs) LEFT JOIN past_songplays USING (song_id)
    GROUP BY song_id
)
WINDOW chart AS (ORDER BY plays DESC, song_id)

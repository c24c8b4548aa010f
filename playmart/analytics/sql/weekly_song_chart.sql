WITH weekly AS (
    SELECT date_trunc('week', start_time)::DATE AS week_start, song_id,
        count(*) AS plays, count(DISTINCT user_id) AS listeners
    FROM past_songplays
    WHERE song_id IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, song_id))::INTEGER AS rank FROM weekly
)
SELECT
    entry.week_start, entry.rank, entry.song_id,
    (SELECT min(title) FROM past_songs WHERE song_id = entry.song_id) AS title,
    entry.plays, entry.listeners, earlier.rank AS previous_rank
FROM ranked entry
LEFT JOIN ranked earlier ON earlier.song_id = entry.song_id AND earlier.week_start = entry.week_start - 7
WHERE entry.rank <= 40

SELECT
    (SELECT coalesce(max(songplay_id), -1) FROM past_songplays) + row_number() OVER (
        ORDER BY start_time, user_id, level NULLS FIRST, song_id, artist_id, session_id NULLS FIRST,
            location NULLS FIRST, user_agent NULLS FIRST
    ) AS songplay_id,
    *
FROM ${fact_rows}

-- The fact that the raw JSON gives, without `songplay_id`.
WITH staging_events AS MATERIALIZED ${stage_log_json}, staging_songs AS MATERIALIZED ${stage_song_json}
SELECT * FROM ${fact_rows}

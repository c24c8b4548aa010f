WITH staging_events AS MATERIALIZED ${stage_log_json},
staging_songs AS MATERIALIZED ${stage_song_json},
users AS MATERIALIZED ${users_dim},
songs AS MATERIALIZED ${songs_dim},
artists AS MATERIALIZED ${artists_dim},
time AS MATERIALIZED ${time_dim},
songplays AS MATERIALIZED (SELECT row_number() OVER () AS songplay_id, * FROM ${fact_rows})
SELECT * FROM (VALUES
    ('songs', 'not_null', 'title', (SELECT count(*) FROM songs WHERE title IS NULL)),
    ('songs', 'not_null', 'duration', (SELECT count(*) FROM songs WHERE duration IS NULL)),
    ('artists', 'not_null', 'name', (SELECT count(*) FROM artists WHERE name IS NULL)),
    ('songplays', 'not_null', 'start_time', (SELECT count(*) FROM songplays WHERE start_time IS NULL)),
    ('songplays', 'not_null', 'user_id', (SELECT count(*) FROM songplays WHERE user_id IS NULL)),
    ('users', 'primary_key', 'user_id',
        (SELECT count(*) FROM (FROM users QUALIFY count(*) OVER (PARTITION BY user_id) > 1))),
    ('songs', 'primary_key', 'song_id',
        (SELECT count(*) FROM (FROM songs QUALIFY count(*) OVER (PARTITION BY song_id) > 1))),
    ('artists', 'primary_key', 'artist_id',
        (SELECT count(*) FROM (FROM artists QUALIFY count(*) OVER (PARTITION BY artist_id) > 1))),
    ('time', 'primary_key', 'start_time',
        (SELECT count(*) FROM (FROM time QUALIFY count(*) OVER (PARTITION BY start_time) > 1))),
    ('songplays', 'primary_key', 'songplay_id',
        (SELECT count(*) FROM (FROM songplays QUALIFY count(*) OVER (PARTITION BY songplay_id) > 1))),
    ('songplays', 'foreign_key', 'start_time', (SELECT count(*) FROM songplays ANTI JOIN time USING (start_time))),
    ('songplays', 'foreign_key', 'user_id', (SELECT count(*) FROM songplays ANTI JOIN users USING (user_id))),
    ('songplays', 'foreign_key', 'song_id', (SELECT count(*) FROM songplays ANTI JOIN songs USING (song_id))),
    ('songplays', 'foreign_key', 'artist_id', (SELECT count(*) FROM songplays ANTI JOIN artists USING (artist_id)))
) AS report(table_name, "constraint", column_names, violating_rows)

WITH tables(table_name, rows_before, column_names) AS (VALUES
    ('staging_events', (SELECT count(*) FROM staging_events),
        (SELECT list(column_name) FROM (DESCRIBE staging_events))),
    ('staging_songs', (SELECT count(*) FROM staging_songs), (SELECT list(column_name) FROM (DESCRIBE staging_songs))),
    ('users', (SELECT count(*) FROM past_users), (SELECT list(column_name) FROM (DESCRIBE past_users))),
    ('songs', (SELECT count(*) FROM past_songs), (SELECT list(column_name) FROM (DESCRIBE past_songs))),
    ('artists', (SELECT count(*) FROM past_artists), (SELECT list(column_name) FROM (DESCRIBE past_artists))),
    ('time', NULL, ['start_time', 'hour', 'day', 'week', 'month', 'year', 'weekday']),
    ('songplays', (SELECT count(*) FROM past_songplays), (SELECT list(column_name) FROM (DESCRIBE past_songplays)))
)
SELECT table_name, rows_before, 0::BIGINT AS rows_after, array_to_string(column_names, ',') AS column_names FROM tables

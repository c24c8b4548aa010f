-- The JSON key that fills each staging column, and the column's type.
SELECT source, json_key, lower(regexp_replace(json_key, '([A-Z])', '_\1', 'g')) AS column_name, kind
FROM (
    SELECT source, kind, unnest(json_keys) AS json_key
    FROM (VALUES
        ('log', 'text', ['artist', 'auth', 'firstName', 'gender', 'lastName', 'level', 'location', 'method', 'page',
                         'song', 'userAgent']),
        ('log', 'int', ['itemInSession', 'status']),
        ('log', 'bigint', ['sessionId', 'ts', 'userId']),
        ('log', 'double', ['length', 'registration']),
        ('song', 'text', ['artist_id', 'artist_location', 'artist_name', 'song_id', 'title']),
        ('song', 'int', ['year']),
        ('song', 'double', ['artist_latitude', 'artist_longitude', 'duration', 'num_songs'])
    ) AS fields(source, kind, json_keys)
)

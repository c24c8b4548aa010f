"""Table definitions: two staging tables, the star schema and two quarantine tables."""

from playmart.warehouse import TableSpec

# Maximum width of every text column, in UTF-8 bytes.
TEXT_BYTES = 256

# Activity log schema: one row per app request. Timestamps are epoch milliseconds.
# Rows record their source file and are partitioned by its month folder, so a single folder can be reloaded.
STAGING_EVENTS = TableSpec(
    "staging_events",
    {
        "artist": "string",
        "auth": "string",
        "first_name": "string",
        "gender": "string",
        "item_in_session": "int",
        "last_name": "string",
        "length": "double",
        "level": "string",
        "location": "string",
        "method": "string",
        "page": "string",
        "registration": "double",
        "session_id": "bigint",
        "song": "string",
        "status": "int",
        "ts": "bigint",
        "user_agent": "string",
        "user_id": "bigint",
    },
    origin={"file_path": "string", "line_no": "bigint"},
    partition_by="nullif(replace(regexp_extract(file_path, '([12][0-9]{3}/[01][0-9])/'), '/', '-'), '')",
)

# Song file schema: one row per file. A year of 0 means unknown.
STAGING_SONGS = TableSpec(
    "staging_songs",
    {
        "artist_id": "string",
        "artist_latitude": "double",
        "artist_location": "string",
        "artist_longitude": "double",
        "artist_name": "string",
        "duration": "double",
        "num_songs": "double",
        "song_id": "string",
        "title": "string",
        "year": "int",
    },
)

# The four dimension tables; see `playmart.star.dimensions`.
USERS = TableSpec(
    "users",
    {
        "user_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "gender": "string",
        "level": "string",
    },
    primary_key=("user_id",),
)

SONGS = TableSpec(
    "songs",
    {
        "song_id": "string",
        "title": "string",
        "artist_id": "string",
        "year": "int",
        "duration": "double",
    },
    required=("title", "duration"),
    primary_key=("song_id",),
    sort_by="year",
)

ARTISTS = TableSpec(
    "artists",
    {
        "artist_id": "string",
        "name": "string",
        "location": "string",
        "latitude": "double",
        "longitude": "double",
    },
    required=("name",),
    primary_key=("artist_id",),
)

TIME = TableSpec(
    "time",
    {
        "start_time": "timestamp_ntz",
        "hour": "int",
        "day": "int",
        "week": "int",
        "month": "int",
        "year": "int",
        "weekday": "int",
    },
    primary_key=("start_time",),
)

# The fact table; see `playmart.star.fact`.
SONGPLAYS = TableSpec(
    "songplays",
    {
        "songplay_id": "bigint",
        "start_time": "timestamp_ntz",
        "user_id": "bigint",
        "level": "string",
        "song_id": "string",
        "artist_id": "string",
        "session_id": "bigint",
        "location": "string",
        "user_agent": "string",
    },
    required=("start_time", "user_id"),
    primary_key=("songplay_id",),
    foreign_keys={
        "start_time": "time",
        "user_id": "users",
        "song_id": "songs",
        "artist_id": "artists",
    },
    identity="songplay_id",
    sort_by="start_time",
)

# Listed in load order.
CORE_TABLES = (STAGING_EVENTS, STAGING_SONGS, USERS, SONGS, ARTISTS, TIME, SONGPLAYS)

# Raw records that could not be loaded.
LOAD_ERRORS = TableSpec(
    "load_errors",
    {
        "source": "string",
        "file_path": "string",
        "line_no": "bigint",
        "reason": "string",
        "column_name": "string",
        "body": "string",
    },
)

# Rows rejected for a null in a required column, serialized as JSON.
REJECTED_ROWS = TableSpec(
    "rejected_rows",
    {"table_name": "string", "column_name": "string", "row_json": "string"},
)

"""Warehouse table definitions: two staging tables, one fact table, four dimensions and two error tables."""

from tunehouse.storage import TableSpec

# Maximum length of a staging string value, in UTF-8 bytes.
MAX_TEXT_BYTES = 256

# Lineage columns record each derived row's source files, so a file loaded by mistake can be rolled back.
EVENT_LINEAGE_COLUMNS = {"event_file": "string"}
SONG_LINEAGE_COLUMNS = {"song_file": "string"}

# The event's UTC date as days since the epoch, or -1 if its timestamp cannot be parsed.
_EVENT_DAY = (
    r"int(IF(ts RLIKE '\\A[0-9]{1,13}\\z', try_cast(ts AS bigint) div 86400000, -1))"
)

# Events are staged as strings so that cast errors cannot fail a load; downstream transforms cast as needed.
STAGING_EVENTS = TableSpec(
    "staging_events",
    {
        "artist": "string",
        "auth": "string",
        "firstname": "string",
        "gender": "string",
        "iteminsession": "string",
        "lastname": "string",
        "length": "string",
        "level": "string",
        "location": "string",
        "method": "string",
        "page": "string",
        "registration": "string",
        "sessionid": "string",
        "song": "string",
        "status": "string",
        "ts": "string",
        "useragent": "string",
        "userid": "string",
    },
    required=("ts",),
    sort_key="ts",
    sort_per_file=True,
    distribution_key="ts",
    # Weekly partitions keep a delivery's late events in few files; sorted pages still allow data skipping by day.
    partition_by="event_week",
    hidden={
        "object_key": "string",
        "line_no": "bigint",
        "event_date": "date",
        "event_week": "date",
    },
    computed={
        "event_date": f"date_from_unix_date({_EVENT_DAY})",
        "event_week": f"trunc(date_from_unix_date({_EVENT_DAY}), 'week')",
    },
)

STAGING_SONGS = TableSpec(
    "staging_songs",
    {
        "artist_id": "string",
        "artist_latitude": "double",
        "artist_location": "string",
        "artist_longitude": "double",
        "artist_name": "string",
        "duration": "double",
        "num_songs": "int",
        "song_id": "string",
        "title": "string",
        "year": "int",
    },
    required=("artist_id", "song_id"),
    sort_key="artist_id",
    sort_per_file=True,
    distribution_key="artist_id",
    hidden={"object_key": "string", "line_no": "bigint"},
)

SONGPLAY = TableSpec(
    "songplay",
    {
        "songplay_id": "bigint",
        "start_time": "timestamp_ntz",
        "user_id": "string",
        "level": "string",
        "song_id": "string",
        "artist_id": "string",
        "session_id": "string",
        "location": "string",
        "user_agent": "string",
    },
    required=("start_time", "user_id", "song_id", "artist_id", "session_id"),
    sort_key="songplay_id",
    identity="songplay_id",
    hidden=EVENT_LINEAGE_COLUMNS | SONG_LINEAGE_COLUMNS,
)

USERS = TableSpec(
    "users",
    {
        "user_id": "string",
        "first_name": "string",
        "last_name": "string",
        "gender": "string",
        "level": "string",
    },
    required=("user_id",),
    sort_key="user_id",
    hidden=EVENT_LINEAGE_COLUMNS,
)

SONG = TableSpec(
    "song",
    {
        "song_id": "string",
        "title": "string",
        "artist_id": "string",
        "year": "int",
        "duration": "double",
    },
    required=("song_id", "artist_id"),
    sort_key="song_id",
    hidden=SONG_LINEAGE_COLUMNS,
)

ARTIST = TableSpec(
    "artist",
    {
        "artist_id": "string",
        "name": "string",
        "location": "string",
        "latitude": "double",
        "longitude": "double",
    },
    required=("artist_id",),
    sort_key="artist_id",
    hidden=SONG_LINEAGE_COLUMNS,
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
    required=("start_time", "hour", "day", "week", "month", "year", "weekday"),
    sort_key="start_time",
)

LOAD_ERRORS = TableSpec(
    "load_errors",
    {
        "load_id": "string",
        "starttime": "timestamp_ntz",
        "target_table": "string",
        "filename": "string",
        "line_number": "bigint",
        "colname": "string",
        "type": "string",
        "position": "int",
        "raw_line": "string",
        "raw_field_value": "string",
        "err_code": "string",
        "err_reason": "string",
    },
    # The raw value extracted for each column, so the line can be repaired without its original path map.
    hidden={"texts": "array<string>"},
)

SONGPLAY_REJECTS = TableSpec(
    "songplay_rejects",
    {
        "ts": "string",
        "user_id": "string",
        "session_id": "string",
        "song_id": "string",
        "artist_id": "string",
        "missing": "string",
    },
    hidden=EVENT_LINEAGE_COLUMNS | SONG_LINEAGE_COLUMNS,
)

# Start times of plays deleted from the fact table, used to propagate deletes to the time dimension.
REMOVED_PLAYS = TableSpec(
    "removed_plays", {"start_time": "timestamp_ntz", "plays": "bigint"}
)

# Streaming versions of songplay, time and removed_plays, for plays matched on arrival. These plays have no IDs.
LIVE_SONGPLAY = TableSpec(
    "live_songplay",
    {name: SONGPLAY.columns[name] for name in SONGPLAY.content},
    required=SONGPLAY.required,
)
LIVE_TIME = TableSpec(
    "live_time",
    TIME.columns,
    required=TIME.required,
    sort_key=TIME.sort_key,
    sort_per_file=True,
)
LIVE_REMOVED_PLAYS = TableSpec("live_removed_plays", REMOVED_PLAYS.columns)

STAGING_TABLES = (STAGING_EVENTS, STAGING_SONGS)
DIMENSIONS = (USERS, SONG, ARTIST, TIME)
STAR_TABLES = (SONGPLAY, *DIMENSIONS)

# Listed in the order they are committed during a load.
WAREHOUSE_TABLES = (*STAGING_TABLES, *STAR_TABLES)

ALL_TABLES = (*WAREHOUSE_TABLES, LOAD_ERRORS, SONGPLAY_REJECTS)

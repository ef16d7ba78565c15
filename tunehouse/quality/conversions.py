"""Cast the string columns of staged events to their target types."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit, when

from tunehouse.events import with_warehouse_names
from tunehouse.functions.epoch import parse_epoch_ms, to_start_time, to_timestamp
from tunehouse.functions.text import digits_to_bigint, is_non_empty, to_finite_double
from tunehouse.storage import TableSpec

# Reference timestamp that must convert to 2018-11-02 01:25:34.
KNOWN_EPOCH_MS = "1541121934796"

# Maximum number of digits guaranteed to fit in a signed 64-bit integer.
_ID_DIGITS = 18

TYPED_COLUMNS = {
    "event_time": "timestamp_ntz",
    "registered_at": "timestamp_ntz",
    "user_id": "bigint",
    "session_id": "bigint",
    "item_in_session": "bigint",
    "status": "bigint",
    "length": "double",
    "page": "string",
    "bad_columns": "string",
}
_TEXT_COLUMNS = "artist auth first_name gender last_name level location method song user_agent".split()

TYPED_EVENTS = TableSpec(
    "typed_events", {**TYPED_COLUMNS, **dict.fromkeys(_TEXT_COLUMNS, "string")}
)


def cast_events(events: DataFrame) -> DataFrame:
    """Return one typed row per event. Failed casts become null and their columns are listed in ``bad_columns``."""
    conversions = {
        "iteminsession": (
            "item_in_session",
            digits_to_bigint("iteminsession", _ID_DIGITS),
        ),
        "length": ("length", to_finite_double("length")),
        "registration": ("registered_at", to_timestamp(parse_epoch_ms("registration"))),
        "sessionid": ("session_id", digits_to_bigint("sessionid", _ID_DIGITS)),
        "status": ("status", digits_to_bigint("status", _ID_DIGITS)),
        "ts": ("event_time", to_timestamp(parse_epoch_ms("ts"))),
        "userid": ("user_id", digits_to_bigint("userid", _ID_DIGITS)),
    }
    cast_errors = [
        when(value.isNull() & is_non_empty(source), source)
        for source, (_, value) in conversions.items()
    ]
    typed_events = events.select(
        *[value.alias(name) for name, value in conversions.values()],
        concat_ws(",", *cast_errors).alias("bad_columns"),
        *[name for name in events.columns if name not in conversions],
    )
    return with_warehouse_names(typed_events)


def audit_epoch_conversions(events: DataFrame) -> DataFrame:
    """Return the parsed start time and event count for each distinct ``ts`` string and the reference timestamp."""
    ref_df = events.sparkSession.range(0, 1, 1, 1).select(
        lit(KNOWN_EPOCH_MS).alias("ts"), lit(0).alias("weight")
    )
    raw_timestamps = events.select("ts", lit(1).alias("weight")).unionByName(ref_df)
    return raw_timestamps.groupBy("ts").agg(
        to_start_time(parse_epoch_ms("ts")).alias("start_time"),
        F.sum("weight").alias("events"),
    )

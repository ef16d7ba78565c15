"""Build the fact table and the four dimension tables from staging.

Rows are not deduplicated: ``users`` has one row per event, ``song`` and ``artist`` one per catalog
record, and ``time`` one per play. Joining the fact table to a dimension therefore causes fan-out.
The jobs in :mod:`tunehouse.maintenance` maintain dimensions with one row per key.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    dayofmonth,
    expr,
    hour,
    month,
    weekofyear,
    when,
    year,
)

from tunehouse.events import is_listen, with_warehouse_names
from tunehouse.functions.epoch import parse_epoch_ms, to_start_time, weekday_from_sunday
from tunehouse.operators.numbering import number_for_write
from tunehouse.plays import match_tracks, filter_valid_listens
from tunehouse.schema import SONG, SONGPLAY, SONGPLAY_REJECTS, STAR_TABLES, USERS
from tunehouse.session import run_concurrently, small_tasks, compute_task_count
from tunehouse.storage import Draft, Table, Warehouse
from tunehouse.storage.scratch import Workspace

PLAY_COLUMNS = tuple(SONGPLAY.content)

_MAX_COPIES_PER_ROW = 100_000
# Range partitioning balances by chunk count, so small chunks spread a very active user across several tasks.
_USER_ROWS_PER_CHUNK = 32
_USER_ROWS_PER_TASK = 1_000_000


class PlaysRejected(RuntimeError):
    """Raised in strict mode when matched plays are missing a value required by the fact table."""


def songplay_rows(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Build the fact rows without assigning ids."""
    plays = match_tracks(filter_valid_listens(events), songs)
    return plays.withColumn("start_time", to_start_time("ms")).select(*PLAY_COLUMNS)


def match_events_to_songs(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Join listens to the catalog, returning both valid fact rows and rejected matches.

    ``missing`` lists the required columns that are null, and is empty for valid rows. Only rejected
    rows keep the raw ``ts``. As with all derived rows, source file lineage is included if staging has it.
    """
    # Staging guarantees the song and artist ids, so the remaining columns can be validated before the join.
    missing_columns = concat_ws(
        ",", *[when(col(name).isNull(), name) for name in ("start_time", "session_id")]
    )
    listens = (
        with_warehouse_names(events.withColumnRenamed("object_key", "event_file"))
        .filter(is_listen() & col("user_id").isNotNull())
        .withColumn("start_time", to_start_time(parse_epoch_ms("ts")))
        .withColumn("missing", missing_columns)
        .withColumn("ts", expr("IF(missing = '', NULL, ts)"))
    )
    matches = match_tracks(listens, songs.withColumnRenamed("object_key", "song_file"))
    return matches.select(
        *PLAY_COLUMNS, "ts", "missing", *_get_lineage_columns(matches)
    )


def get_rejected_pairs(matches: DataFrame) -> DataFrame:
    """Return the matches that are missing a required value, in the quarantine table's schema."""
    return matches.filter("missing <> ''").select(
        *SONGPLAY_REJECTS.columns, *_get_lineage_columns(matches)
    )


def users_rows(events: DataFrame) -> DataFrame:
    """Build one ``users`` row per event with a non-null user id. Empty-string ids are kept."""
    events = with_warehouse_names(events.withColumnRenamed("object_key", "event_file"))
    return events.filter(col("user_id").isNotNull()).select(
        *USERS.columns, *_get_lineage_columns(events)
    )


def song_rows(songs: DataFrame) -> DataFrame:
    """Build one ``song`` row per catalog record."""
    songs = songs.withColumnRenamed("object_key", "song_file")
    return songs.select(*SONG.columns, *_get_lineage_columns(songs))


def artist_rows(songs: DataFrame) -> DataFrame:
    """Build one ``artist`` row per catalog record, without deduplicating artists."""
    songs = songs.withColumnRenamed("object_key", "song_file")
    attribute_exprs = [
        f"artist_{name} AS {name}"
        for name in ("name", "location", "latitude", "longitude")
    ]
    return songs.selectExpr("artist_id", *attribute_exprs, *_get_lineage_columns(songs))


def time_rows(songplay: DataFrame) -> DataFrame:
    """Extract the date and time parts of each play's start time, using ISO weeks and calendar years."""
    return songplay.select(
        "start_time",
        hour("start_time").alias("hour"),
        dayofmonth("start_time").alias("day"),
        weekofyear("start_time").alias("week"),
        month("start_time").alias("month"),
        year("start_time").alias("year"),
        weekday_from_sunday("start_time").alias("weekday"),
    )


@dataclass(frozen=True)
class Star:
    """The five star schema tables used by reports."""

    songplay: DataFrame
    users: DataFrame
    song: DataFrame
    artist: DataFrame
    time: DataFrame

    @classmethod
    def stored(cls, warehouse: Warehouse) -> "Star":
        """Read the tables from a warehouse."""
        return cls(**{spec.name: warehouse.read(spec) for spec in STAR_TABLES})

    @classmethod
    def derived(cls, events: DataFrame, songs: DataFrame) -> "Star":
        """Build the tables as views over staging. Plays have no ids until they are stored."""
        songplay = songplay_rows(events, songs)
        return cls(
            songplay,
            users_rows(events),
            song_rows(songs),
            artist_rows(songs),
            time_rows(songplay),
        )


def next_id(songplay: Table) -> int:
    """Return the fact table's next available id. Ids of deleted plays are not reused."""
    return songplay.notes.get("next_id", 0)


def write_plays(
    songplay: Table, quarantine: Table, matches: DataFrame, first_id: int = 0
) -> tuple[Draft, Draft]:
    """Write the output of :func:`match_events_to_songs` as fact rows with sequential ids and rejected rows.

    The join runs once and the fact rows are written once. Each file holds a contiguous range of ids.
    """
    matches = matches.persist()
    try:
        plays, count = number_for_write(
            matches.filter("missing = ''").drop("ts", "missing"),
            SONGPLAY.identity,
            first_id,
        )
        jobs = [
            lambda: songplay.write(plays, arranged=True),
            lambda: quarantine.write(get_rejected_pairs(matches)),
        ]
        facts, rejects = run_concurrently(songplay.spark, jobs)
    finally:
        matches.unpersist()
    return replace(facts, notes={"next_id": first_id + count}), rejects


def write_users(users: Table, events: DataFrame) -> Draft:
    """Write :func:`users_rows` in sorted order, scanning the events once.

    Most rows are duplicates, so they are aggregated to counts for the shuffle and sort, then expanded on write.
    """
    df = users_rows(events)
    with Workspace(users.spark) as workspace, small_tasks(users.spark):
        counts, metrics = workspace.store_measured(
            df.groupBy(*df.columns).count(), total=F.sum("count")
        )
        chunks = counts.selectExpr(
            *df.columns,
            f"explode(sequence(count, 1, -{_USER_ROWS_PER_CHUNK})) AS remaining",
        )
        num_tasks = compute_task_count(
            users.spark, metrics["total"] or 0, _USER_ROWS_PER_TASK
        )
        tiebreakers = [name for name in chunks.columns if name != USERS.sort_key]
        ordered = chunks.repartitionByRange(
            num_tasks, USERS.sort_key, *tiebreakers
        ).sortWithinPartitions(USERS.sort_key)
        expanded = ordered.selectExpr(
            "*", f"explode(sequence(1, least(remaining, {_USER_ROWS_PER_CHUNK})))"
        )
        return users.write(expanded.select(*df.columns), arranged=True)


def write_time(time: Table, plays: DataFrame) -> Draft:
    """Write :func:`time_rows` in sorted order. Only per-second counts are shuffled; they are expanded on write."""
    chunks = (
        plays.groupBy("start_time")
        .count()
        .selectExpr(
            "start_time",
            f"explode(sequence(count, 1, -{_MAX_COPIES_PER_ROW})) AS remaining",
        )
        .orderBy("start_time", "remaining")
    )
    expanded = chunks.selectExpr(
        "start_time", f"explode(sequence(1, least(remaining, {_MAX_COPIES_PER_ROW})))"
    )
    return time.write(time_rows(expanded), arranged=True)


def draft_songplay(
    warehouse: Warehouse,
    events: DataFrame,
    songs: DataFrame,
    first_id: int = 0,
    strict: bool = False,
    **metadata,
) -> Draft:
    """Write uncommitted fact rows for all of staging, and overwrite the quarantine with the rejects and ``metadata``.

    Raises:
        PlaysRejected: ``strict`` is set and at least one row was rejected.
    """
    quarantine = warehouse.table(SONGPLAY_REJECTS)
    facts, rejects = write_plays(
        warehouse.table(SONGPLAY),
        quarantine,
        match_events_to_songs(events, songs),
        first_id,
    )
    quarantine.replace(rejects, **metadata)
    if strict and (reasons := quarantine.read().groupBy("missing").count().collect()):
        details = "; ".join(
            f"{count} lack {columns}" for columns, count in sorted(reasons)
        )
        raise PlaysRejected(
            f"plays cannot be inserted: {details}; see {SONGPLAY_REJECTS.name}"
        )
    return facts


def build_songplay(
    warehouse: Warehouse, events: DataFrame, songs: DataFrame, strict: bool = False
) -> DataFrame:
    """Overwrite the fact table and read it back from storage."""
    songplay = warehouse.table(SONGPLAY)
    songplay.replace(draft_songplay(warehouse, events, songs, strict=strict))
    return songplay.read()


def _get_lineage_columns(df: DataFrame) -> list[str]:
    return [name for name in SONGPLAY.hidden if name in df.columns]

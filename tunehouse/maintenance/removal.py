"""Row-level deletes for user erasure requests and for rolling back files loaded by mistake.

Only files containing matching rows are rewritten, and remaining plays keep their ids. Each table changes
in one commit, staging first, so an interrupted job leaves everything readable and completes when rerun.
The replaced files still contain the deleted rows, so both jobs return the paths that must be purged.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    col,
    count,
    explode,
    expr,
    format_string,
    lit,
    regexp_extract,
    regexp_extract_all,
    substr,
    substring_index,
    when,
)

from tunehouse.functions.text import is_non_empty
from tunehouse.maintenance.incremental import catch_up
from tunehouse.operators.joins import salted_join, skew_join
from tunehouse.plans.star import time_rows
from tunehouse.schema import (
    ALL_TABLES,
    ARTIST,
    LIVE_REMOVED_PLAYS,
    LIVE_SONGPLAY,
    LIVE_TIME,
    LOAD_ERRORS,
    REMOVED_PLAYS,
    SONG,
    SONGPLAY,
    SONGPLAY_REJECTS,
    STAGING_EVENTS,
    STAGING_TABLES,
    TIME,
    USERS,
)
from tunehouse.sources.inputs import LOAD_ERROR_LOG
from tunehouse.storage import Table, TableSpec, Warehouse
from tunehouse.storage.scratch import materialize

RowMarker = Callable[[DataFrame], DataFrame]
"""Adds the delete flag ``_goes`` to rows from :meth:`Table.read_placed`; it is true for rows to delete."""


class PlayTables(NamedTuple):
    """A songplay fact table, its time dimension (one row per play), and its log of deleted plays."""

    songplay: TableSpec
    time: TableSpec
    removed: TableSpec


LOADED_PLAYS = PlayTables(SONGPLAY, TIME, REMOVED_PLAYS)
LIVE_PLAYS = PlayTables(LIVE_SONGPLAY, LIVE_TIME, LIVE_REMOVED_PLAYS)

_RAW_LINE_TABLES = (LOAD_ERRORS, LOAD_ERROR_LOG)
_USER_ID_VALUE_PATTERN = r'(?s)"userId(?=" *+: *+(.*))'


def erase_users(warehouse: Warehouse, requests: DataFrame) -> list[str]:
    """Delete the users listed in ``requests.userid`` from staging and from every table with a ``user_id``.

    This includes model and streaming tables. Streams must be stopped during the erasure and then resume
    where they left off. Totals, sketches and digests contain no user ids and are left unchanged.

    Ids are matched exactly; null and empty ids are ignored. Lines in the error tables may be malformed
    JSON, so a line is deleted if a requested id follows the key ``"userId"``.
    """
    user_ids = materialize(
        requests.filter(is_non_empty("userid")).select("userid").distinct()
    )

    def make_user_marker(column: str) -> RowMarker:
        delete_flags = user_ids.selectExpr("userid AS _user", "true AS _goes")
        join_key = col(column).cast("string")
        return lambda df: salted_join(
            df.withColumn("_user", join_key), delete_flags, ["_user"], "left"
        ).drop("_user")

    play_specs = {spec.name: spec for spec in (*LOADED_PLAYS, *LIVE_PLAYS)}
    other_specs = [
        spec
        for spec in warehouse.declarations()
        if "user_id" in spec.columns and spec.name not in play_specs
    ]
    remove_rows(warehouse.table(STAGING_EVENTS), make_user_marker("userid"))
    for tables in (LOADED_PLAYS, LIVE_PLAYS):
        remove_plays(warehouse, make_user_marker("user_id"), tables)
    for spec in other_specs:
        remove_rows(warehouse.table(spec), make_user_marker("user_id"))
    for spec in _RAW_LINE_TABLES:
        remove_rows(
            warehouse.table(spec), lambda df: _mark_lines_with_user_ids(df, user_ids)
        )
    return _list_paths_to_purge(
        warehouse,
        (STAGING_EVENTS, *play_specs.values(), *other_specs, *_RAW_LINE_TABLES),
    )


def roll_back_files(warehouse: Warehouse, key_prefixes: Sequence[str]) -> list[str]:
    """Delete rows loaded from files whose keys start with any of the prefixes, and all rows derived from them.

    Every loaded or derived row records its source files, so identical rows from other files are kept.
    A row that a merge skipped as a duplicate is attributed only to the first file that contained it.
    """

    def make_file_marker(*columns: str) -> RowMarker:
        matches = [
            col(column).startswith(prefix)
            for column in columns
            for prefix in key_prefixes
        ]
        return lambda df: df.withColumn(
            "_goes", array_contains(array(lit(False), *matches), True)
        )

    for spec in STAGING_TABLES:
        remove_rows(warehouse.table(spec), make_file_marker("object_key"))
    remove_plays(warehouse, make_file_marker(*SONGPLAY.hidden))
    for spec in (USERS, SONG, ARTIST, SONGPLAY_REJECTS):
        remove_rows(warehouse.table(spec), make_file_marker(*spec.hidden))
    remove_rows(warehouse.table(LOAD_ERRORS), make_file_marker("filename"))
    return _list_paths_to_purge(warehouse, ALL_TABLES)


def remove_rows(
    table: Table, mark_rows: RowMarker, files: Mapping[str, int] | None = None, **notes
) -> None:
    """Delete marked rows by rewriting the files that contain them. If no row is marked, nothing is committed.

    Pass the affected ``files`` and their row counts, if known, to skip the scan that finds them.
    """
    if not table.exists:
        return
    if files is None:
        files = _get_affected_files(
            mark_rows(table.read_placed()).selectExpr("_file", "_goes", "1 AS rows")
        )
    if files:
        remaining = (
            mark_rows(table.read_for_rewrite(files))
            .filter("_goes IS NOT TRUE")
            .drop("_goes")
        )
        table.swap(files, table.rewrite(remaining, files), **notes)


def remove_plays(
    warehouse: Warehouse, mark_rows: RowMarker, tables: PlayTables = LOADED_PLAYS
) -> None:
    """Delete marked plays and one time dimension row for each.

    The plays' start times are committed with the delete, so the time table can catch up after an interruption.
    """
    songplay = warehouse.table(tables.songplay)
    time = warehouse.table(tables.time)
    version_key = tables.removed.name
    if not songplay.exists:
        return
    if time.exists:
        catch_up(time, songplay, time_rows)
    delete_log = warehouse.companion(songplay, tables.removed)
    start_time = when(col("_goes"), col("start_time")).alias("start_time")
    counts = materialize(
        mark_rows(songplay.read_placed())
        .groupBy("_file", "_goes", start_time)
        .agg(count("*").alias("rows"))
    )
    delete_log.append(
        counts.filter("_goes").groupBy("start_time").agg(F.sum("rows").alias("plays"))
    )
    remove_rows(
        songplay,
        mark_rows,
        _get_affected_files(counts),
        **{version_key: delete_log.version}
    )

    applied_version, committed_version = (
        table.notes.get(version_key, 0) for table in (time, songplay)
    )
    if time.exists and applied_version < committed_version:
        _, pending_deletes = delete_log.split_at(applied_version)
        remove_rows(
            time,
            *_plan_time_row_removal(time, pending_deletes),
            **{version_key: committed_version}
        )


def _get_affected_files(counts: DataFrame) -> dict[str, int]:
    """Map each file with rows to delete to its total row count, given ``rows`` counts by ``_file`` and ``_goes``."""
    files = counts.groupBy("_file").agg(
        F.sum("rows").alias("rows"), bool_or("_goes").alias("is_touched")
    )
    return dict(
        zip(
            *files.filter("is_touched")
            .select("_file", "rows")
            .toArrow()
            .to_pydict()
            .values()
        )
    )


def _plan_time_row_removal(
    time: Table, deleted_plays: DataFrame
) -> tuple[RowMarker, dict[str, int]]:
    """Return a marker for the time rows to delete, and the affected files.

    Rows with the same timestamp are contiguous within a file, so a cutoff row index is enough to identify them.
    """
    delete_counts = deleted_plays.groupBy("start_time").agg(
        F.sum("plays").alias("owed")
    )
    row_ranges = (
        time.read_placed()
        .groupBy("start_time", "_file")
        .agg(count("*").alias("rows"), F.min("_row").alias("first"))
    )
    # Timestamps with no deletes only contribute to their file's total row count.
    affected_timestamp = when(col("owed").isNotNull(), col("start_time")).alias(
        "start_time"
    )
    counts = (
        row_ranges.join(delete_counts, "start_time", "left")
        .groupBy(affected_timestamp, "_file", "owed")
        .agg(F.sum("rows").alias("rows"), F.min("first").alias("first"))
    )
    preceding_rows = F.sum("rows").over(
        Window.partitionBy("start_time").orderBy("_file")
    ) - col("rows")
    end_row = (col("first") + col("owed") - preceding_rows).alias("until")
    counts = materialize(
        counts.select("*", end_row).withColumn("_goes", col("first") < col("until"))
    )
    cutoffs = counts.filter("_goes").select("start_time", "_file", "until")

    def mark_rows(df: DataFrame) -> DataFrame:
        with_cutoffs = skew_join(df, cutoffs, ["start_time", "_file"], "left")
        return with_cutoffs.withColumn("_goes", expr("_row < until")).drop("until")

    return mark_rows, _get_affected_files(counts)


def _mark_lines_with_user_ids(errors: DataFrame, user_ids: DataFrame) -> DataFrame:
    """Mark lines where one of ``user_ids`` follows the ``"userId"`` key, quoted or as a complete digit sequence."""

    def before_quote(text: Column) -> Column:
        return substring_index(text, '"', 1)

    after_key = explode(
        regexp_extract_all("raw_line", lit(_USER_ID_VALUE_PATTERN), 1)
    ).alias("rest")
    digits = regexp_extract("rest", r"\A[0-9]*", 0)
    join_key = when(
        col("rest").startswith('"'), before_quote(substr("rest", lit(2)))
    ).otherwise(digits)
    occurrences = errors.select("_file", "_row", after_key).withColumn("stem", join_key)
    candidates = skew_join(
        occurrences, user_ids.withColumn("stem", before_quote(col("userid"))), "stem"
    )
    matches = candidates.filter(
        (digits == col("userid"))
        | col("rest").startswith(format_string('"%s"', "userid"))
    )
    return errors.join(
        matches.selectExpr("_file", "_row", "true AS _goes").distinct(),
        ["_file", "_row"],
        "left",
    )


def _list_paths_to_purge(warehouse: Warehouse, specs: Iterable[TableSpec]) -> list[str]:
    return [path for spec in specs for path in warehouse.table(spec).unused_paths()]

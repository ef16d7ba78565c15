"""Load feeds into staging tables atomically and log all load errors."""

import datetime
import math
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from tunehouse.operators.joins import union_all
from tunehouse.schema import LOAD_ERRORS, STAGING_EVENTS, STAGING_SONGS
from tunehouse.session import run_concurrently
from tunehouse.sources.delivery import Feed
from tunehouse.sources.files import list_objects
from tunehouse.sources.json_lines import ERROR_CONTEXT_COLUMNS, line_faults
from tunehouse.sources.path_maps import PathMap
from tunehouse.storage import Draft, Table, TableSpec, Warehouse
from tunehouse.storage.scratch import materialize, materialize_with_metrics


class LoadFailed(RuntimeError):
    """Raised when a load exceeds its limit of rejected lines. No rows are committed."""


@dataclass(frozen=True)
class LoadMetadata:
    """The load id and UTC start time attached to a load's error records."""

    load_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    starttime: str = field(
        default_factory=lambda: f"{datetime.datetime.now(datetime.UTC):%Y-%m-%d %H:%M:%S.%f}"
    )


@dataclass(frozen=True)
class ValidatedFeed:
    """A parsed feed, split into valid rows (written but not committed) and rejected lines."""

    feed: Feed
    table: Table
    draft: Draft
    rejected: DataFrame

    def lines_accepted(self) -> int:
        """Return the number of rows that a commit would add."""
        return self.table.preview(self.draft).count()

    def lines_rejected(self) -> int:
        """Return the number of lines with at least one error."""
        return self.rejected.count()

    def faults(self) -> DataFrame:
        """Return the validation errors for the rejected lines."""
        return line_faults(self.rejected, self.feed.target)

    def check_allowance(self, max_errors: int | None) -> None:
        """Raise :class:`LoadFailed` if more than ``max_errors`` lines were rejected. ``None`` disables the limit."""
        if (
            max_errors is not None
            and (num_rejected := self.lines_rejected()) > max_errors
        ):
            raise LoadFailed(
                f"{self.table.spec.name}: {num_rejected} lines rejected, {max_errors} allowed; see {LOAD_ERRORS.name}"
            )


def screen_feed(warehouse: Warehouse, table: Table, feed: Feed) -> ValidatedFeed:
    """Parse and validate a feed in one pass, writing its valid rows for ``table`` without committing them."""
    draft, rejected = table.write_screened(feed.screened(), "rejected")
    return ValidatedFeed(
        feed,
        table,
        replace(draft, notes=record_loaded_files(warehouse, feed)),
        rejected,
    )


def record_loaded_files(warehouse: Warehouse, feed: Feed) -> dict:
    """Record the feed's files as loaded. This takes effect once its table commits with the returned metadata."""
    if feed.files is None:
        return {}
    loaded_files = _get_loaded_files_table(warehouse, feed.target)
    loaded_files.append(
        feed.files.filter("size_bytes > 0").select(*loaded_files.spec.columns)
    )
    return {loaded_files.spec.name: loaded_files.version}


def commit_feed(
    warehouse: Warehouse, validated_feed: ValidatedFeed, max_errors: int | None = 0
) -> None:
    """Log the feed's errors, then commit its valid rows atomically unless too many lines were rejected."""
    record_load_errors(warehouse, validated_feed.faults(), LoadMetadata())
    validated_feed.check_allowance(max_errors)
    validated_feed.table.append(validated_feed.draft)


def load_staging(
    warehouse: Warehouse, feed: Feed, max_errors: int | None = 0
) -> DataFrame:
    """Append a feed to its staging table, creating the table if needed, and return the table.

    Raises:
        LoadFailed: More than ``max_errors`` lines were rejected. The table is left unchanged, and
            the errors are logged to the load error table.
    """
    table = warehouse.ensure(feed.target)
    commit_feed(warehouse, screen_feed(warehouse, table, feed), max_errors)
    return table.read()


def load_new_files(
    warehouse: Warehouse,
    root: str,
    path_map: PathMap,
    target: TableSpec,
    bytes_per_load: int = 100 << 30,
) -> None:
    """Load the files under the path map's prefix, skipping those loaded since the staging table was created.

    Files are loaded in batches of about ``bytes_per_load``. Each batch is committed with its file list,
    so an interrupted run neither loses nor duplicates data. Invalid lines are quarantined.
    """
    warehouse.ensure(target)
    loaded = _get_loaded_files_table(warehouse, target).read()
    listed = list_objects(warehouse.spark, root, path_map.key_prefix)
    new_files, metrics = materialize_with_metrics(
        listed.join(loaded, loaded.columns, "anti"), size=F.sum("size_bytes")
    )
    num_batches = math.ceil((metrics["size"] or 0) / bytes_per_load)
    for batch_index in range(num_batches):
        batch_files = new_files.filter(
            pmod(xxhash64("object_key"), num_batches) == batch_index
        )
        load_staging(
            warehouse,
            Feed.from_files(batch_files, root, path_map, target),
            max_errors=None,
        )


def extract_valid_rows(warehouse: Warehouse, *feeds: Feed) -> list[DataFrame]:
    """Log the feeds' errors and return each feed's valid rows, for jobs that load only a subset of them.

    The parsed lines are materialized to avoid reparsing. Each row includes its ``object_key`` and ``line_no``.
    """
    jobs = [partial(materialize, feed.screened()) for feed in feeds]
    validated_dfs = run_concurrently(warehouse.spark, jobs)
    error_dfs = [
        line_faults(df.filter("rejected"), feed.target)
        for feed, df in zip(feeds, validated_dfs)
    ]
    record_load_errors(warehouse, union_all(error_dfs), LoadMetadata())
    return [
        df.filter("NOT rejected").drop("rejected", *ERROR_CONTEXT_COLUMNS)
        for df in validated_dfs
    ]


def record_load_errors(
    warehouse: Warehouse,
    errors: DataFrame,
    metadata: LoadMetadata,
    writer: str = "load",
) -> None:
    """Append errors to the load error table, unless the last write by ``writer`` had the same load id."""
    error_table = warehouse.ensure(LOAD_ERRORS)
    last_load_key = f"last_of_{writer}"
    if error_table.notes.get(last_load_key) != metadata.load_id:
        audit_columns = {
            "load_id": lit(metadata.load_id),
            "starttime": lit(metadata.starttime),
        }
        error_table.append(
            errors.withColumns(audit_columns), **{last_load_key: metadata.load_id}
        )


def overwrite_staging(
    warehouse: Warehouse, events: DataFrame, songs: DataFrame
) -> None:
    """Overwrite both staging tables with rows that were loaded elsewhere."""
    run_concurrently(
        warehouse.spark,
        [
            lambda: warehouse.table(STAGING_EVENTS).replace(events),
            lambda: warehouse.table(STAGING_SONGS).replace(songs),
        ],
    )


def event_date() -> Column:
    """Return the expression for the staging table's computed ``event_date`` column."""
    return expr(STAGING_EVENTS.computed["event_date"])


def get_week_partitions(days: Iterable[datetime.date]) -> set[datetime.date]:
    """Return the weekly partitions of the event staging table that contain the given days."""
    return {day - datetime.timedelta(days=day.weekday()) for day in days}


def read_staged_days(events: Table, days: Sequence[datetime.date]) -> DataFrame:
    """Read the staged events for the given days, using partition pruning by week and data skipping by day."""
    return (
        events.read(get_week_partitions(days), hidden=True)
        .filter(col("event_date").isin(days))
        .select(*STAGING_EVENTS.columns)
    )


def _get_loaded_files_table(warehouse: Warehouse, target: TableSpec) -> Table:
    spec = TableSpec(
        f"{target.name}_files", {"bucket": "string", "object_key": "string"}
    )
    return warehouse.companion(warehouse.table(target), spec)

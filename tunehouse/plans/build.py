"""Warehouse-level jobs: reset, build, append, resume, and rebuild the star schema from staging.

Tables are committed sequentially in ``WAREHOUSE_TABLES`` order; independent tables are written
concurrently. Each commit records its load id, so the remaining work of an interrupted load can be
determined from storage alone.
"""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame

from tunehouse.operators.joins import union_all
from tunehouse.plans import star
from tunehouse.plans.staging import LoadMetadata, record_load_errors, screen_feed
from tunehouse.schema import (
    ARTIST,
    REMOVED_PLAYS,
    SONG,
    SONGPLAY,
    STAGING_TABLES,
    STAR_TABLES,
    TIME,
    USERS,
    WAREHOUSE_TABLES,
)
from tunehouse.session import run_concurrently
from tunehouse.sources.delivery import Delivery
from tunehouse.storage import Draft, Table, TableSpec, Warehouse

# Commit log with one entry per load attempt, whether new or resumed.
JOURNAL = "_loads"


class AuditFailed(RuntimeError):
    """Raised when a table fails its audit, aborting the load before that table is committed."""


@dataclass(frozen=True)
class LoadChecks:
    """Data quality checks that can abort a load. By default, invalid records are quarantined and the load continues.

    Attributes:
        max_errors: Maximum number of rejected lines per staging load, or ``None`` for no limit.
        strict: Fail on any rejected line and on any play that lacks a required value.
        audit: Write-audit-publish hook, called with each table's name and new rows before the commit.
            Returning false aborts the load, which can be resumed with :func:`resume_load`.
    """

    max_errors: int | None = None
    strict: bool = False
    audit: Callable[[str, DataFrame], bool] | None = None


def reset_warehouse(
    warehouse: Warehouse,
    specs: Iterable[TableSpec] = WAREHOUSE_TABLES,
    load_metadata: LoadMetadata | None = None,
) -> None:
    """Drop the tables if they exist and recreate them empty, timestamped with the load's start or the current time."""
    for table in map(warehouse.table, specs):
        table.drop()
        table.create(created_at=(load_metadata or LoadMetadata()).starttime)


def build_warehouse(
    warehouse: Warehouse, delivery: Delivery, checks: LoadChecks = LoadChecks()
) -> None:
    """Recreate all seven tables, load the delivery into staging and build the star schema from it."""
    warehouse.log(JOURNAL).commit(
        {"stamp": asdict(LoadMetadata()), "run": 1, "from_empty": True}
    )
    _finish_load(warehouse, delivery, checks)


def append_delivery(
    warehouse: Warehouse, delivery: Delivery, checks: LoadChecks = LoadChecks()
) -> None:
    """Append the delivery to existing staging tables, then append all rows derived from staging to the star schema.

    Previously staged rows are reprocessed and therefore duplicated in the star schema. For an
    incremental load, use :func:`tunehouse.maintenance.incremental.merge_delivery`.
    """
    warehouse.log(JOURNAL).commit(
        {"stamp": asdict(LoadMetadata()), "run": 1, "from_empty": False}
    )
    _finish_load(warehouse, delivery, checks)


def resume_load(
    warehouse: Warehouse, delivery: Delivery, checks: LoadChecks = LoadChecks()
) -> None:
    """Resume the last build or append, given the same delivery. Does nothing if it already completed.

    Committed tables are kept. Uncommitted folders of the remaining tables are recorded in the
    journal as discarded; no table will reference them, so a retention job can delete them.
    """
    journal = warehouse.log(JOURNAL)
    if not journal.latest:
        build_warehouse(warehouse, delivery, checks)
    elif pending_specs := _get_pending_tables(warehouse, journal.latest):
        orphaned_paths = [
            path
            for spec in pending_specs
            for path in warehouse.table(spec).unused_paths()
        ]
        journal.commit(
            {
                **journal.latest,
                "run": journal.latest["run"] + 1,
                "discarded": orphaned_paths,
            }
        )
        _finish_load(warehouse, delivery, checks)


def rebuild_star(warehouse: Warehouse, checks: LoadChecks = LoadChecks()) -> None:
    """Rebuild the five star schema tables from staging. Each stays readable until it is replaced."""

    def commit(table: Table, draft: Draft, **commit_metadata) -> None:
        _audit(table, draft, checks)
        table.replace(draft, **commit_metadata)

    _derive_star(
        warehouse,
        {spec.name: warehouse.table(spec) for spec in STAR_TABLES},
        commit,
        0,
        checks.strict,
    )


def _get_pending_tables(warehouse: Warehouse, journal_entry: dict) -> list[TableSpec]:
    load_id = journal_entry["stamp"]["load_id"]
    return [
        spec
        for spec in WAREHOUSE_TABLES
        if warehouse.table(spec).notes.get("load_id") != load_id
    ]


def _audit(table: Table, draft: Draft, checks: LoadChecks) -> None:
    if checks.audit and not checks.audit(table.spec.name, table.preview(draft)):
        raise AuditFailed(f"the audit refused the new rows of {table.spec.name}")


def _finish_load(warehouse: Warehouse, delivery: Delivery, checks: LoadChecks) -> None:
    journal_entry = warehouse.log(JOURNAL).latest
    load_metadata = LoadMetadata(**journal_entry["stamp"])
    pending_specs = _get_pending_tables(warehouse, journal_entry)
    if journal_entry["from_empty"]:
        reset_warehouse(warehouse, pending_specs, load_metadata)
    pending_tables = {spec.name: warehouse.existing(spec) for spec in pending_specs}

    def commit(table: Table, draft: Draft, **commit_metadata) -> None:
        _audit(table, draft, checks)
        table.append(
            draft,
            load_id=load_metadata.load_id,
            run=journal_entry["run"],
            **commit_metadata,
        )

    feeds = [
        feed
        for feed in (delivery.events, delivery.songs)
        if feed.target.name in pending_tables
    ]
    if feeds:
        jobs = [
            partial(screen_feed, warehouse, pending_tables[feed.target.name], feed)
            for feed in feeds
        ]
        validation_results = run_concurrently(warehouse.spark, jobs)
        record_load_errors(
            warehouse,
            union_all(result.faults() for result in validation_results),
            load_metadata,
            "build",
        )
        for result in validation_results:
            result.check_allowance(0 if checks.strict else checks.max_errors)
        for result in validation_results:
            commit(result.table, result.draft)

    _derive_star(
        warehouse,
        pending_tables,
        commit,
        star.next_id(warehouse.table(SONGPLAY)),
        checks.strict,
    )


def _derive_star(
    warehouse: Warehouse,
    pending_tables: Mapping[str, Table],
    commit: Callable[..., None],
    first_id: int,
    strict: bool,
) -> None:
    """Write and commit the pending star schema tables."""
    staging_tables = [warehouse.table(spec) for spec in STAGING_TABLES]
    events, songs = (table.read(hidden=True) for table in staging_tables)
    versions = {table.spec.name: table.version for table in staging_tables}
    writers = {
        SONGPLAY.name: lambda: star.draft_songplay(
            warehouse, events, songs, first_id, strict, derived_from=versions
        ),
        USERS.name: lambda: star.write_users(pending_tables[USERS.name], events),
        SONG.name: lambda: pending_tables[SONG.name].write(star.song_rows(songs)),
        ARTIST.name: lambda: pending_tables[ARTIST.name].write(star.artist_rows(songs)),
    }
    table_names = [name for name in writers if name in pending_tables]
    for name, draft in zip(
        table_names,
        run_concurrently(warehouse.spark, [writers[name] for name in table_names]),
    ):
        commit(pending_tables[name], draft, derived_from=versions)

    if TIME.name in pending_tables:
        songplay = warehouse.table(SONGPLAY)
        time = pending_tables[TIME.name]
        removal_metadata = {
            REMOVED_PLAYS.name: songplay.notes.get(REMOVED_PLAYS.name, 0)
        }
        commit(
            time,
            star.write_time(time, songplay.read()),
            derived_from={SONGPLAY.name: songplay.version},
            **removal_metadata,
        )

"""Command-line interface with one subcommand per warehouse job, plus ``query`` for the predefined queries."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tunehouse.catalog import discover_queries
from tunehouse.maintenance import compaction, removal, repairs
from tunehouse.maintenance.incremental import (
    catch_up_dimensions,
    catch_up_songplay,
    merge_delivery,
)
from tunehouse.plans import build, diff, reports, views
from tunehouse.plans.export import export_csv
from tunehouse.plans.staging import LoadFailed, load_new_files
from tunehouse.plans.star import PlaysRejected
from tunehouse.quality.error_log import get_recent_errors
from tunehouse.schema import ALL_TABLES, LOAD_ERRORS, SONGPLAY, STAGING_EVENTS
from tunehouse.session import start_session
from tunehouse.sources import files
from tunehouse.sources.delivery import Delivery
from tunehouse.sources.inspection import build_file_inventory
from tunehouse.sources.path_maps import (
    EVENT_MAP,
    SONG_MAP,
    PathMap,
    read_jsonpaths_file,
)
from tunehouse.storage import CommitConflict, TableMissing, TableSpec, Warehouse

Job = Callable[[SparkSession, argparse.Namespace], None]

_TABLES = {spec.name: spec for spec in ALL_TABLES}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code: 0 on success, 1 on a data or warehouse error."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tunehouse").setLevel(logging.INFO)
    try:
        args.job(start_session(f"tunehouse {args.command}"), args)
    except (
        LoadFailed,
        PlaysRejected,
        TableMissing,
        CommitConflict,
        FileNotFoundError,
    ) as error:
        print(f"tunehouse {args.command}: {error}", file=sys.stderr)
        return 1
    return 0


def _reset(spark: SparkSession, args: argparse.Namespace) -> None:
    """Drop the seven warehouse tables and recreate them empty."""
    build.reset_warehouse(Warehouse(spark, args.warehouse))


def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recreate the warehouse from a delivery's JSON files."""
    build.build_warehouse(
        Warehouse(spark, args.warehouse),
        _read_delivery(spark, args),
        _build_load_checks(args),
    )


def _append(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append a delivery to staging, then append all staged rows to the star schema, including duplicates."""
    build.append_delivery(
        Warehouse(spark, args.warehouse),
        _read_delivery(spark, args),
        _build_load_checks(args),
    )


def _resume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Resume an interrupted build or append."""
    build.resume_load(
        Warehouse(spark, args.warehouse),
        _read_delivery(spark, args),
        _build_load_checks(args),
    )


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge only the new records from a delivery (idempotent)."""
    merge_delivery(Warehouse(spark, args.warehouse), _read_delivery(spark, args)).show(
        truncate=False
    )


def _load_incremental(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load new event files into staging and incrementally update the star schema."""
    warehouse = Warehouse(spark, args.warehouse)
    event_map = _build_path_map(spark, EVENT_MAP, args.event_prefix, args.event_paths)
    load_new_files(warehouse, args.source, event_map, STAGING_EVENTS)
    catch_up_songplay(warehouse)
    catch_up_dimensions(warehouse)


def _rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the fact and dimension tables from the existing staging tables."""
    build.rebuild_star(
        Warehouse(spark, args.warehouse), build.LoadChecks(strict=args.strict)
    )


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show play counts per song, table row counts and individual plays."""
    for name, df in reports.run_reports(Warehouse(spark, args.warehouse)).items():
        _write_or_show(name, df, args)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a SQL query against the warehouse tables."""
    _write_or_show(
        "answer", views.run_sql(Warehouse(spark, args.warehouse), args.text), args
    )


def _diff(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compare the star schema tables of two warehouses by key."""
    _write_or_show(
        "diff",
        diff.compare_warehouses(
            Warehouse(spark, args.warehouse), Warehouse(spark, args.other)
        ),
        args,
    )


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replay repairable quarantined lines into staging and incrementally update the star schema."""
    warehouse = Warehouse(spark, args.warehouse)
    _write_or_show("faults", repairs.replay_quarantine(warehouse), args)
    catch_up_songplay(warehouse)
    catch_up_dimensions(warehouse)


def _roll_back_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Roll back incorrectly loaded files and print the paths that can be purged."""
    print(
        *removal.roll_back_files(Warehouse(spark, args.warehouse), args.prefixes),
        sep="\n",
    )


def _erase_users(spark: SparkSession, args: argparse.Namespace) -> None:
    """Delete users and print the paths that must be purged to complete the erasure."""
    print(
        *removal.erase_users(
            Warehouse(spark, args.warehouse), spark.read.parquet(args.requests)
        ),
        sep="\n",
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the small files of any stored table and print the paths that can be purged."""
    warehouse = Warehouse(spark, args.warehouse)
    print(
        *compaction.compact(
            warehouse, warehouse.named(args.table).spec, args.target_mib << 20
        ),
        sep="\n",
    )


def _show_errors(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the most recent load errors."""
    error_log = Warehouse(spark, args.warehouse).read(LOAD_ERRORS)
    get_recent_errors(error_log, args.rows, args.brief).show(
        args.rows, truncate=False, vertical=not args.brief
    )


def _preview(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show a few rows of a table."""
    df = Warehouse(spark, args.warehouse).read(_TABLES[args.table])
    reports.preview(df, args.rows).show(args.rows, truncate=False)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export a table as CSV files and print the output directory."""
    print(
        export_csv(
            Warehouse(spark, args.warehouse).read(_TABLES[args.table]), args.location
        )
    )


def _list_orphan_paths(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print orphan paths that no table references. A retention job may delete them while no load is running."""
    warehouse = Warehouse(spark, args.warehouse)
    for name in warehouse.folder_names():
        for path in warehouse.table(TableSpec(name, {})).unused_paths():
            print(path)


def _inspect(spark: SparkSession, args: argparse.Namespace) -> None:
    """Inspect the sizes, raw lines or parsed records of source files before loading them."""
    if args.view == "sizes":
        df = build_file_inventory(spark, args.source, [args.prefix])
    elif args.view == "lines":
        df = files.read_lines(spark, args.source, args.prefix)
    else:
        df = files.read_json_records(spark, args.source, args.prefix)
        df.printSchema()
    _write_or_show(args.view, df, args)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on a directory of input tables."""
    _write_or_show(args.name, discover_queries()[args.name](spark, args.data_dir), args)


def _build_path_map(
    spark: SparkSession, default_map: PathMap, prefix: str, jsonpaths_file: str | None
) -> PathMap:
    paths = (
        read_jsonpaths_file(spark, jsonpaths_file)
        if jsonpaths_file
        else default_map.jsonpaths
    )
    return replace(default_map, key_prefix=prefix, jsonpaths=paths)


def _read_delivery(spark: SparkSession, args: argparse.Namespace) -> Delivery:
    event_map = _build_path_map(spark, EVENT_MAP, args.event_prefix, args.event_paths)
    song_map = _build_path_map(spark, SONG_MAP, args.song_prefix, args.song_paths)
    return Delivery.from_files(spark, args.source, event_map, song_map)


def _build_load_checks(args: argparse.Namespace) -> build.LoadChecks:
    return build.LoadChecks(max_errors=args.max_errors, strict=args.strict)


def _write_or_show(name: str, df: DataFrame, args: argparse.Namespace) -> None:
    print(name)
    if args.output:
        df.write.parquet(f"{args.output}/{name}")
    else:
        df.show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    warehouse_opts, event_opts, song_opts, error_opts, strict_opts, output_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    warehouse_opts.add_argument("warehouse", help="the folder that holds the tables")
    event_opts.add_argument(
        "source", help="the folder or bucket that the key prefixes are relative to"
    )
    for options, feed, path_map in (
        (event_opts, "event", EVENT_MAP),
        (song_opts, "song", SONG_MAP),
    ):
        options.add_argument(
            f"--{feed}-prefix", default=path_map.key_prefix, help="default: %(default)s"
        )
        options.add_argument(
            f"--{feed}-paths",
            metavar="FILE",
            help="a JSON file with one path per column",
        )
    error_opts.add_argument(
        "--max-errors",
        type=int,
        help="fail if a staging load rejects more lines than this",
    )
    strict_opts.add_argument(
        "--strict", action="store_true", help="fail on any rejected line or play"
    )
    output_opts.add_argument(
        "--rows",
        type=int,
        default=100,
        help="how many rows to show (default: %(default)s)",
    )
    output_opts.add_argument(
        "--output",
        metavar="FOLDER",
        help="write the whole result here as Parquet instead",
    )

    parser = argparse.ArgumentParser(
        prog="tunehouse", description="A music-listening warehouse on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, job: Job, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        return subparser

    add_command("reset", _reset, warehouse_opts)
    add_command(
        "build", _build, warehouse_opts, event_opts, song_opts, error_opts, strict_opts
    )
    add_command(
        "append",
        _append,
        warehouse_opts,
        event_opts,
        song_opts,
        error_opts,
        strict_opts,
    )
    add_command(
        "resume",
        _resume,
        warehouse_opts,
        event_opts,
        song_opts,
        error_opts,
        strict_opts,
    )
    add_command("merge", _merge, warehouse_opts, event_opts, song_opts)
    add_command("follow", _load_incremental, warehouse_opts, event_opts)
    add_command("rebuild", _rebuild, warehouse_opts, strict_opts)
    add_command("report", _report, warehouse_opts, output_opts)
    add_command("unused", _list_orphan_paths, warehouse_opts)
    add_command("repair", _repair, warehouse_opts, output_opts)
    add_command("sql", _sql, warehouse_opts, output_opts).add_argument(
        "text", help="the query"
    )
    add_command("diff", _diff, warehouse_opts, output_opts).add_argument(
        "other", help="the folder of the newer warehouse"
    )
    add_command("withdraw", _roll_back_files, warehouse_opts).add_argument(
        "prefixes", nargs="+", help="the starts of the files' keys"
    )
    add_command("erase", _erase_users, warehouse_opts).add_argument(
        "requests", help="a Parquet table with the column userid"
    )

    compact_parser = add_command("compact", _compact, warehouse_opts)
    compact_parser.add_argument("table")
    compact_parser.add_argument(
        "--target-mib", type=int, default=compaction.TARGET_FILE_BYTES >> 20
    )

    errors_parser = add_command("errors", _show_errors, warehouse_opts)
    errors_parser.add_argument("--rows", type=int, default=4)
    errors_parser.add_argument(
        "--brief",
        action="store_true",
        help="only the column, its type, the value and the reason",
    )

    preview_parser = add_command("preview", _preview, warehouse_opts)
    preview_parser.add_argument("table", choices=_TABLES)
    preview_parser.add_argument("--rows", type=int, default=5)

    export_parser = add_command("export", _export, warehouse_opts)
    export_parser.add_argument("location", help="the folder that holds the exports")
    export_parser.add_argument("--table", choices=_TABLES, default=SONGPLAY.name)

    inspect_parser = add_command("inspect", _inspect, output_opts)
    inspect_parser.add_argument("view", choices=("sizes", "lines", "records"))
    inspect_parser.add_argument(
        "source", help="the folder or bucket that the key prefix is relative to"
    )
    inspect_parser.add_argument(
        "prefix", help="the start of the keys to read, or one whole key"
    )

    query_parser = add_command("query", _query, output_opts)
    query_parser.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    query_parser.add_argument("data_dir", help="the folder that holds the input tables")
    return parser

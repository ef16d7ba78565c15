"""Entry points that run warehouse jobs on a data directory. Jobs that write tables use a fresh warehouse."""

from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tunehouse.operators.joins import skew_join, union_all
from tunehouse.operators.numbering import number_rows
from tunehouse.plans import (
    build,
    diff,
    export,
    layout,
    reports,
    staging,
    star,
    views,
    wide_table,
)
from tunehouse.plays import count_plays
from tunehouse.schema import (
    ARTIST,
    LOAD_ERRORS,
    SONG,
    SONGPLAY,
    SONGPLAY_REJECTS,
    STAGING_TABLES,
    STAR_TABLES,
    TIME,
    USERS,
    WAREHOUSE_TABLES,
)
from tunehouse.session import run_concurrently
from tunehouse.sources.delivery import Delivery, Feed
from tunehouse.sources.inputs import Inputs
from tunehouse.storage import TableSpec, Warehouse
from tunehouse.storage.scratch import generate_scratch_path


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full warehouse from the raw delivery and summarize its seven tables."""
    warehouse = Warehouse.fresh(spark)
    build.build_warehouse(warehouse, Delivery.from_tables(spark, data_dir))
    return reports.summarize_tables(warehouse)


def warehouse_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset a warehouse containing only staging tables and describe the seven empty tables."""
    warehouse = _create_staged_warehouse(spark, data_dir)
    build.reset_warehouse(warehouse)
    return reports.describe_tables(warehouse)


def warehouse_append_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the delivery to a populated warehouse and report each table's growth."""
    warehouse = _create_staged_warehouse(spark, data_dir)
    build.rebuild_star(warehouse)
    snapshots = [warehouse.table(spec) for spec in WAREHOUSE_TABLES]
    build.append_delivery(warehouse, Delivery.from_tables(spark, data_dir))
    return union_all(
        reports.growth_since(warehouse.table(table.spec), table.version)
        for table in snapshots
    )


def warehouse_build_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a build failure before ``users`` is committed, resume, and report which run wrote each table."""
    warehouse = Warehouse.fresh(spark)
    delivery = Delivery.from_tables(spark, data_dir)
    with suppress(build.AuditFailed):
        build.build_warehouse(
            warehouse,
            delivery,
            build.LoadChecks(audit=lambda name, df: name != USERS.name),
        )
    build.resume_load(warehouse, delivery)
    return reports.summarize_load_progress(warehouse)


def star_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from staging, rebuild it in place, and summarize its five tables."""
    warehouse = _create_staged_warehouse(spark, data_dir)
    for _ in range(2):
        build.rebuild_star(warehouse)
    return reports.summarize_tables(warehouse, STAR_TABLES)


def stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw event log into the event staging table, quarantining invalid lines."""
    return staging.load_staging(
        Warehouse.fresh(spark),
        Delivery.from_tables(spark, data_dir).events,
        max_errors=None,
    )


def stage_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw catalogue into the typed song staging table, quarantining invalid lines."""
    return staging.load_staging(
        Warehouse.fresh(spark),
        Delivery.from_tables(spark, data_dir).songs,
        max_errors=None,
    )


def load_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the delivery without loading it, then record and return all line-level and field-level errors."""
    warehouse = Warehouse.fresh(spark)
    delivery = Delivery.from_tables(spark, data_dir)
    errors = delivery.events.faults().unionByName(delivery.songs.faults())
    staging.record_load_errors(warehouse, errors, staging.LoadMetadata())
    return (
        warehouse.read(LOAD_ERRORS)
        .drop("load_id", "starttime")
        .withColumnRenamed("line_number", "line_no")
    )


def load_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both staging loads with a zero and a high error threshold, and report what each commits."""
    delivery = Delivery.from_tables(spark, data_dir)

    def attempt_load(feed: Feed, max_errors: int) -> DataFrame:
        warehouse = Warehouse.fresh(spark)
        validation_result = staging.screen_feed(
            warehouse, warehouse.ensure(feed.target), feed
        )
        try:
            staging.commit_feed(warehouse, validation_result, max_errors)
            status = "loaded"
        except staging.LoadFailed:
            status = "failed"
        num_rejected = validation_result.lines_rejected()
        return warehouse.read(feed.target).agg(
            lit(feed.target.name).alias("target_table"),
            lit(max_errors).cast("bigint").alias("max_errors"),
            lit(validation_result.lines_accepted() + num_rejected)
            .cast("bigint")
            .alias("lines_read"),
            lit(num_rejected).cast("bigint").alias("lines_rejected"),
            lit(status).alias("status"),
            count("*").alias("rows_committed"),
        )

    jobs = [
        partial(attempt_load, feed, limit)
        for feed in (delivery.events, delivery.songs)
        for limit in (0, 100_000)
    ]
    return union_all(run_concurrently(spark, jobs))


def songplay_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the fact table: play events joined to the catalogue on title, artist name and duration."""
    return star.build_songplay(Warehouse.fresh(spark), *Inputs(spark, data_dir).staged)


def songplay_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the quarantine table: matched plays missing a value required by the fact table."""
    rejects = star.get_rejected_pairs(
        star.match_events_to_songs(*Inputs(spark, data_dir).staged)
    )
    return Warehouse.fresh(spark).publish(SONGPLAY_REJECTS, rejects)


def users_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the users dimension, with one row per event that has a user id."""
    return Warehouse.fresh(spark).publish(
        USERS, star.users_rows(Inputs(spark, data_dir).events)
    )


def song_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the song dimension, with one row per catalogue record."""
    return Warehouse.fresh(spark).publish(
        SONG, star.song_rows(Inputs(spark, data_dir).songs)
    )


def artist_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the artist dimension, with one row per catalogue record."""
    return Warehouse.fresh(spark).publish(
        ARTIST, star.artist_rows(Inputs(spark, data_dir).songs)
    )


def time_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the time dimension, with the calendar attributes of each play's start time."""
    time_table = Warehouse.fresh(spark).table(TIME)
    time_table.replace(
        star.write_time(time_table, star.songplay_rows(*Inputs(spark, data_dir).staged))
    )
    return time_table.read()


def times_played(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main report: joined play counts per song, artist name and title (top 100 by descending song id)."""
    events, songs = Inputs(spark, data_dir).staged
    return reports.count_joined_plays(
        count_plays(events, songs), star.artist_rows(songs), star.song_rows(songs), 100
    )


def delivery_times_played(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end: build a warehouse from the raw JSON delivery and return the main report."""
    warehouse = Warehouse.fresh(spark)
    build.build_warehouse(warehouse, Delivery.from_tables(spark, data_dir))
    return reports.run_reports(warehouse)["times_played"]


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts of the fact table and the four dimensions, side by side."""
    return reports.table_counts(star.Star.derived(*Inputs(spark, data_dir).staged))


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five rows of the staged catalogue."""
    return reports.preview(Inputs(spark, data_dir).songs, 5)


def users_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return four rows of the users dimension."""
    return reports.preview(star.users_rows(Inputs(spark, data_dir).events), 4)


def songplay_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full fact table to CSV and read it back as a consumer would."""
    plays = number_rows(
        star.songplay_rows(*Inputs(spark, data_dir).staged), SONGPLAY.identity
    )
    location = generate_scratch_path(spark, "export")
    export.export_csv(plays.select(*SONGPLAY.columns), location)
    return export.read_export(spark, location, SONGPLAY)


def songplay_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return plays denormalized with song, artist and current user attributes, partitioned by month."""
    plays = wide_table.build_wide_plays(*Inputs(spark, data_dir).staged)
    return Warehouse.fresh(spark).publish(wide_table.SONGPLAY_WIDE, plays)


def staging_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both staging tables in the strict layout, distributed and sorted by key, and verify the files."""

    def write_and_verify(spec: TableSpec) -> DataFrame:
        scan_df = layout.write_distributed(
            Inputs(spark, data_dir).read(spec),
            spec,
            generate_scratch_path(spark, spec.name),
        )
        return layout.verify_layout(scan_df, spec)

    return union_all(
        run_concurrently(
            spark, [partial(write_and_verify, spec) for spec in STAGING_TABLES]
        )
    )


def warehouse_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the artist overview SQL query on a warehouse that also contains superseded and uncommitted files."""
    warehouse = _create_staged_warehouse(spark, data_dir)
    for _ in range(2):
        build.rebuild_star(warehouse)
    warehouse.table(SONGPLAY).write(warehouse.read(SONGPLAY))
    return views.run_sql(warehouse, views.ARTIST_OVERVIEW_SQL)


def warehouse_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the per-key star schema changes from appending the delivery's events and upserting its songs."""
    old = _create_staged_warehouse(spark, data_dir)
    new = Warehouse.fresh(spark)
    (events, songs), delivery = Inputs(spark, data_dir).staged, Delivery.from_tables(
        spark, data_dir
    )
    new_events, new_songs = staging.extract_valid_rows(
        new, delivery.events, delivery.songs
    )
    unchanged_songs = skew_join(
        songs, new_songs.select("song_id").distinct(), "song_id", "anti"
    )
    staging.overwrite_staging(
        new, union_all([events, new_events]), union_all([unchanged_songs, new_songs])
    )
    run_concurrently(
        spark, [partial(build.rebuild_star, warehouse) for warehouse in (old, new)]
    )
    return diff.compare_warehouses(old, new)


def _create_staged_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.fresh(spark)
    staging.overwrite_staging(warehouse, *Inputs(spark, data_dir).staged)
    return warehouse

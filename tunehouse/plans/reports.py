"""Standard warehouse reports."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    lit,
)

from tunehouse.functions.columns import fingerprint
from tunehouse.operators.joins import skew_join, union_all
from tunehouse.plans.star import Star
from tunehouse.schema import STAGING_SONGS, WAREHOUSE_TABLES
from tunehouse.session import run_concurrently, small_tasks
from tunehouse.storage import Table, TableSpec, Warehouse
from tunehouse.storage.scratch import materialize


def run_reports(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the post-load reports by name: play counts, table row counts and the full fact table."""
    star = Star.stored(warehouse)
    return {
        "times_played": times_played(star),
        "table_counts": table_counts(star),
        "songplay": star.songplay,
    }


def times_played(star: Star, limit: int = 100) -> DataFrame:
    """Count the rows of ``songplay`` joined to ``artist`` and ``song``, by song id, artist name and title.

    Duplicate dimension rows inflate the counts: one play by an artist with three catalog records
    counts as 3. For actual play counts, see :func:`tunehouse.analytics.songs.count_song_plays`.
    Results are sorted by song id in descending order.
    """
    return count_joined_plays(
        star.songplay.withColumn("plays", lit(1)), star.artist, star.song, limit
    )


def count_joined_plays(
    plays: DataFrame, artist: DataFrame, song: DataFrame, limit: int
) -> DataFrame:
    """Compute :func:`times_played` from ``song_id`` and ``artist_id`` rows weighted by a ``plays`` column.

    To avoid join fan-out, each side is pre-aggregated and the counts are multiplied. Every song
    produces at least one row, so only the ``limit`` highest ids are joined to names and titles.
    """
    counts = plays.groupBy("song_id", "artist_id").agg(F.sum("plays").alias("plays"))
    counts = materialize(
        skew_join(
            counts, artist.select("artist_id").distinct(), "artist_id", "left_semi"
        )
    )
    highest_ids = (
        counts.select("song_id").distinct().orderBy(desc("song_id")).take(limit)
    )
    # The song table is sorted by id, so this predicate skips nearly all of its files.
    is_reported = col("song_id") >= (
        highest_ids[-1]["song_id"] if highest_ids else None
    )

    names = artist.groupBy("artist_id", col("name").alias("artist_name")).agg(
        count("*").alias("artist_rows")
    )
    titles = (
        song.filter(is_reported)
        .groupBy("song_id", col("title").alias("song_name"))
        .agg(count("*").alias("song_rows"))
    )
    counts_with_names = skew_join(counts.filter(is_reported), names, "artist_id")
    return (
        skew_join(counts_with_names, titles, "song_id", "left")
        .groupBy("song_id", "artist_name", "song_name")
        .agg(expr("sum(plays * artist_rows * coalesce(song_rows, 1)) AS times_played"))
        .orderBy(
            desc("song_id"), asc_nulls_last("artist_name"), asc_nulls_last("song_name")
        )
        .limit(limit)
    )


def table_counts(star: Star) -> DataFrame:
    """Return a single row with the row counts of the five star schema tables."""
    tables = {
        "songplay": star.songplay,
        "time": star.time,
        "artist_": star.artist,
        "users_": star.users,
        "song_": star.song,
    }
    counts = union_all(df.agg(count("*").alias(name)) for name, df in tables.items())
    return counts.agg(*[F.sum(name).alias(name) for name in tables])


def preview(df: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows. Spark stops scanning once it reaches the limit."""
    return df.limit(num_rows)


def describe_tables(
    warehouse: Warehouse, specs: Iterable[TableSpec] = WAREHOUSE_TABLES
) -> DataFrame:
    """Return the stored schema metadata and row count of each table."""

    def describe_table(table: Table) -> DataFrame:
        spec = table.stored_spec
        return table.read().agg(
            lit(spec.name).alias("table_name"),
            lit(len(spec.columns)).alias("column_count"),
            lit(len(spec.required)).alias("required_count"),
            lit(spec.sort_key).cast("string").alias("sort_key"),
            count("*").alias("row_count"),
        )

    return union_all(describe_table(warehouse.table(spec)) for spec in specs)


def summarize_tables(
    warehouse: Warehouse, specs: Iterable[TableSpec] = WAREHOUSE_TABLES
) -> DataFrame:
    """Count the rows, null cells and distinct keys in each table."""

    def build_row_metrics(spec: TableSpec) -> DataFrame:
        key = "song_id" if spec is STAGING_SONGS else spec.sort_key
        df = warehouse.read(spec).selectExpr(
            f"string(`{key}`) AS key", "1 AS rows", f"{_null_count_expr(spec)} AS nulls"
        )
        # Add a zero-count row so that empty tables still appear in the result.
        placeholder = warehouse.spark.sql(
            "SELECT string(NULL) AS key, 0 AS rows, 0 AS nulls"
        )
        return df.unionByName(placeholder).withColumn("table_name", lit(spec.name))

    return (
        union_all(map(build_row_metrics, specs))
        .groupBy("table_name")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("nulls").alias("null_cells"),
            count_distinct("key").alias("distinct_keys"),
        )
    )


def summarize_load_progress(warehouse: Warehouse) -> DataFrame:
    """Return each table's load step, the run that last committed it, and its row count."""

    def get_table_progress(step: int, table: Table) -> DataFrame:
        return table.read().agg(
            lit(table.spec.name).alias("table_name"),
            lit(step).alias("step"),
            lit(table.notes.get("run")).cast("int").alias("written_in_run"),
            count("*").alias("row_count"),
        )

    return union_all(
        get_table_progress(step, warehouse.table(spec))
        for step, spec in enumerate(WAREHOUSE_TABLES, 1)
    )


def growth_since(table: Table, version: int) -> DataFrame:
    """Return a single row with the row counts at ``version`` and now, and the distinct row count ignoring ids."""
    before, added = table.split_at(version)
    df = before.withColumn("_is_old", lit(True)).unionByName(
        added.withColumn("_is_old", lit(False))
    )
    content_hash = fingerprint(table.spec.content)
    counts_by_hash = df.groupBy(content_hash).agg(
        count_if("_is_old").alias("_old"), count("*").alias("_all")
    )
    return counts_by_hash.selectExpr(
        f"'{table.spec.name}' AS table_name",
        "coalesce(sum(_old), 0) AS rows_before",
        "coalesce(sum(_all), 0) AS rows_after",
        "count(*) AS distinct_rows",
    )


def changes_since(warehouse: Warehouse, snapshots: Iterable[Table]) -> DataFrame:
    """Compare earlier snapshots with the current tables, counting rows before, after, ``lost`` and ``gained``.

    ``distinct_rows`` (ignoring ids) and ``null_cells`` describe the current table. Rows are matched
    by fingerprint. If the checksums show that a table is unchanged, one version is used for both sides.
    """
    current_tables = {table: warehouse.table(table.spec) for table in snapshots}
    row_counts = _count_table_rows([*current_tables, *current_tables.values()])

    def fingerprint_rows(table: Table, before: int, after: int) -> DataFrame:
        spec = table.spec
        match_by_id = bool(spec.identity) and before != after
        return table.read().select(
            lit(spec.name).alias("table_name"),
            fingerprint(spec.content).alias("content"),
            expr(spec.identity if match_by_id else "0L").alias("id"),
            lit(match_by_id).alias("by_id"),
            lit(before).alias("before"),
            lit(after).alias("after"),
            expr(_null_count_expr(spec) if after else "0").alias("nulls"),
        )

    def build_diff_input(old: Table) -> tuple[DataFrame, int]:
        new = current_tables[old]
        sides = (
            {new: (1, 1)}
            if _have_same_rows(old, new, row_counts)
            else {old: (1, 0), new: (0, 1)}
        )
        # Add a zero-count row so that empty tables still appear in the result.
        placeholder = warehouse.spark.sql(
            f"SELECT '{old.spec.name}' AS table_name, 0 AS before, 0 AS after, 0 AS nulls"
        )
        fingerprint_dfs = [
            fingerprint_rows(side, *weights) for side, weights in sides.items()
        ]
        return union_all([*fingerprint_dfs, placeholder]), sum(
            row_counts[side] for side in sides
        )

    count_exprs = (
        "sum(before) AS before",
        "sum(after) AS after",
        "sum(nulls) AS nulls",
    )
    metric_exprs = (
        "sum(before) AS rows_before",
        "sum(after) AS rows_after",
        # Only rows grouped by id need a second aggregation to deduplicate their content.
        "count_if(after > 0 AND NOT by_id) + count(DISTINCT IF(after > 0 AND by_id, content, NULL)) AS distinct_rows",
        "sum(nulls) AS null_cells",
        "sum(greatest(before - after, 0)) AS lost",
        "sum(greatest(after - before, 0)) AS gained",
    )
    dfs, sizes = zip(
        *run_concurrently(
            warehouse.spark,
            [partial(build_diff_input, table) for table in current_tables],
        )
    )
    counts = (
        union_all(dfs)
        .groupBy("table_name", "content", "id", "by_id")
        .agg(*map(expr, count_exprs))
    )
    with small_tasks(warehouse.spark, sum(sizes)):
        return materialize(counts.groupBy("table_name").agg(*map(expr, metric_exprs)))


def _count_table_rows(tables: Sequence[Table]) -> dict[Table, int]:
    """Count the rows of each table in a single job. Tables with the same paths are counted only once."""
    unique_tables = {frozenset(table.paths): table for table in tables}
    labels = union_all(
        table.read().select(lit(i).alias("label"))
        for i, table in enumerate(unique_tables.values())
    )
    counts_by_label = dict(labels.groupBy("label").count().collect())
    counts_by_paths = {
        paths: counts_by_label.get(i, 0) for i, paths in enumerate(unique_tables)
    }
    return {table: counts_by_paths[frozenset(table.paths)] for table in tables}


def _have_same_rows(left: Table, right: Table, row_counts: Mapping[Table, int]) -> bool:
    def checksum(table: Table) -> Row:
        hashes = table.read().select(
            fingerprint(list(table.spec.columns)).alias("mark")
        )
        return hashes.select(
            *[F.sum(col("mark")[half].cast("decimal(20)")) for half in ("high", "low")]
        ).first()

    return left.paths == right.paths or (
        row_counts[left] == row_counts[right] and checksum(left) == checksum(right)
    )


def _null_count_expr(spec: TableSpec) -> str:
    return " + ".join(f"int(`{name}` IS NULL)" for name in spec.columns)

"""Test the physical plan properties that determine whether a job scales."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, spark_partition_id

from tests.support.rows import (
    MONDAY,
    event,
    event_line,
    events,
    song,
    songs,
    write_files,
)
from tests.support.sessions import settings
from tunehouse.operators.joins import salted_join, skew_join
from tunehouse.operators.numbering import top_per_group
from tunehouse.plans import queries, staging, star
from tunehouse.schema import STAGING_EVENTS
from tunehouse.sources.delivery import Delivery
from tunehouse.sources.inputs import Inputs

LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}


def get_final_plan(df, capsys):
    df.collect()
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
        df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def test_skew_join_splits_hot_key_when_joined_to_own_aggregate(spark, capsys):
    skewed_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id % 500) AS key"
    )
    with settings(spark, LARGE_DATA_CONF):
        joined_df = skew_join(skewed_df, skewed_df.groupBy("key").count(), "key")
        assert "skew=true" in get_final_plan(
            joined_df.groupBy("key").agg(F.sum("id"), F.max("count")), capsys
        )


def test_catalogue_shuffle_join_spreads_duplicate_listens_across_partitions(spark):
    columns = {name: lit(value).cast("string") for name, value in event().items()}
    columns["song"] = expr("IF(id % 3 = 0, 'March', string(id % 1000))")
    listens_df = spark.range(0, 300_000, 1, 10).withColumns(columns)
    songs_df = songs(
        spark, song(), *[song(song_id="S2", title=str(i)) for i in range(1000)]
    )
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "64",
    }
    with settings(spark, shuffle_join_conf):
        counts = (
            star.songplay_rows(listens_df, songs_df)
            .groupBy("song_id", spark_partition_id())
            .count()
            .collect()
        )
    hot_key_counts = [row["count"] for row in counts if row.song_id == "S1"]
    assert sum(row["count"] for row in counts) == 300_000
    assert sum(hot_key_counts) == 100_000 and max(hot_key_counts) <= 50_000


@pytest.mark.parametrize("how", ["left", "anti"])
def test_salting_preserves_left_and_anti_join_results(spark, capsys, how):
    left_df = spark.range(0, 300_000, 1, 10).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN -1 ELSE nullif(id % 50, 7) END AS key"
    )
    right_df = spark.range(40).selectExpr("id div 2 AS key", "id AS partner")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        salted_df = salted_join(left_df, right_df, ["key"], how)
        unsalted_df = left_df.join(right_df, "key", how)
        assert "_salt" in get_final_plan(salted_df.groupBy().count(), capsys)
        assert set(salted_df.groupBy(*unsalted_df.columns).count().collect()) == set(
            unsalted_df.groupBy(*unsalted_df.columns).count().collect()
        )


def test_top_per_group_applies_partial_limit_before_shuffle(spark, capsys):
    top_df = top_per_group(
        spark.range(100).selectExpr("id", "id % 2 AS key"), ["key"], ["id"], 3, "rank"
    )
    assert re.search(
        r"Exchange.*WindowGroupLimit.*Partial",
        get_final_plan(top_df, capsys),
        re.DOTALL,
    )


def test_songplay_join_pushes_down_filter_prunes_columns_and_casts_length_once(
    spark, data_dirs, capsys
):
    plan = get_final_plan(
        star.songplay_rows(*Inputs(spark, data_dirs["small"]).staged), capsys
    )
    assert "EqualTo(page,NextSong)" in plan
    assert "firstname" not in plan and "artist_latitude" not in plan
    assert plan.count("try_cast(length") == 1


@pytest.mark.parametrize("data", ["small", "large"])
def test_load_parses_each_line_once_without_shuffle_or_python_udfs(
    spark, data_dirs, capsys, data
):
    plan = get_final_plan(
        Delivery.from_tables(spark, data_dirs[data])
        .events.rows()
        .filter("page = 'Home'"),
        capsys,
    )
    assert "StringStartsWith(object_key,log_data)" in plan
    assert plan.count("from_json") == 1
    assert "Exchange" not in plan and "Python" not in plan


def test_lines_from_files_are_not_materialized_or_shuffled(spark, tmp_path, capsys):
    root = write_files(tmp_path, {"log_data/a.json": event_line(event())})
    with settings(spark, LARGE_DATA_CONF):
        downstream_plan, _, _ = get_final_plan(
            Delivery.from_files(spark, root).events.rows(), capsys
        ).partition("MapInArrow lines")
    assert "from_json" in downstream_plan and not re.search(
        "Exchange|Join|FileScan", downstream_plan
    )


def test_read_staged_days_pushes_down_date_filter(spark, warehouse, capsys):
    warehouse.publish(STAGING_EVENTS, events(spark, event()))
    monday_df = staging.read_staged_days(
        warehouse.table(STAGING_EVENTS), [MONDAY.date()]
    )
    assert "EqualTo(event_date,2025-01-06)" in get_final_plan(monday_df, capsys)


def test_table_counts_runs_songplay_join_once(spark, data_dirs, capsys):
    assert (
        get_final_plan(queries.table_counts(spark, data_dirs["small"]), capsys).count(
            "Join"
        )
        == 1
    )

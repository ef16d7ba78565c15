"""Each user's subscription levels as consecutive validity periods (SCD Type 2).

A late-arriving event can split a stored period, and only the surrounding events show when the previous
level resumes. Every level observation is therefore stored alongside the history, partitioned by week.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, struct

from tunehouse.events import user_events
from tunehouse.functions.epoch import to_epoch_hours, to_timestamp, to_week_start
from tunehouse.functions.text import is_non_empty
from tunehouse.operators.joins import skew_join, union_all
from tunehouse.operators.sequences import value_runs
from tunehouse.storage import TableSpec, Warehouse
from tunehouse.storage.scratch import materialize_with_metrics

_OBSERVATION_COLUMNS = {
    "user_id": "string",
    "seen_at": "timestamp_ntz",
    "level": "string",
    "week": "date",
}

LEVEL_OBSERVATIONS = TableSpec(
    "level_sightings", _OBSERVATION_COLUMNS, partition_by="week"
)
# Each user's first observation per week, which is where a level resumes after a late event in an earlier week.
WEEK_START_LEVELS = TableSpec(
    "level_week_openings", _OBSERVATION_COLUMNS, partition_by="week"
)

LEVEL_HISTORY = TableSpec(
    "user_level_history",
    {
        "user_id": "string",
        "version": "int",
        "level": "string",
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
        "is_current": "boolean",
    },
)

LEVEL_TABLES = (LEVEL_OBSERVATIONS, WEEK_START_LEVELS, LEVEL_HISTORY)


def merge_level_history(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Merge events into the history table, creating it if needed, and return the updated history.

    Users without new events are unchanged. Only week partitions with new observations are read;
    other weeks are represented by the stored period starts and each week's first observation.
    """
    observations, week_start_levels, history = map(warehouse.ensure, LEVEL_TABLES)
    level_events = user_events(events).filter(is_non_empty("level"))
    observations.append(
        level_events.select(
            "user_id",
            to_timestamp("ms").alias("seen_at"),
            "level",
            to_week_start("ms").alias("week"),
        )
    )

    _, unmerged = observations.split_at(history.notes.get("sightings_version", 0))
    affected, metrics = materialize_with_metrics(
        unmerged.select("user_id", "week").distinct(), weeks=collect_set("week")
    )
    week_observations = observations.read(metrics["weeks"])
    users = affected.select("user_id").distinct()
    earliest = F.max(
        struct(to_timestamp(lit(0)) - col("seen_at"), "level", "seen_at")
    ).alias("first")
    week_start_levels.replace_partitions(
        week_observations.groupBy("user_id", "week")
        .agg(earliest)
        .select("user_id", "first.seen_at", "first.level", "week")
    )

    later_week_starts = week_start_levels.read().filter(
        col("week") > min(metrics["weeks"], default=None)
    )
    period_starts = history.read().selectExpr(
        "user_id", "valid_from AS seen_at", "level"
    )
    rebuilt = _build_validity_periods(
        skew_join(
            union_all([week_observations, later_week_starts, period_starts]),
            users,
            "user_id",
            "semi",
        )
    )
    history.replace(
        skew_join(history.read(), users, "user_id", "anti").unionByName(rebuilt),
        sightings_version=observations.version,
    )
    return history.read()


def _build_validity_periods(observations: DataFrame) -> DataFrame:
    levels = observations.groupBy("user_id", "seen_at").agg(
        F.max("level").alias("level")
    )
    return value_runs(
        levels, ["user_id"], "seen_at", to_epoch_hours("seen_at"), "level"
    ).selectExpr(
        "user_id",
        "int(run) AS version",
        "level",
        "run_start AS valid_from",
        "run_end AS valid_to",
        "run_end IS NULL AS is_current",
    )

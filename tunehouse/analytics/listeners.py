"""Listener reports: active users, listening profiles, retention and paid conversion.

Events are pre-aggregated to one row per user and day or week, so per-user windows and arrays
are bounded by the date range regardless of the user's event volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    datediff,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from tunehouse.events import (
    FREE_LEVEL,
    SUBMIT_UPGRADE_PAGE,
    UPGRADE_PAGE,
    is_listen,
    is_paid,
    user_events,
)
from tunehouse.functions.epoch import (
    DAY_MS,
    HOUR_MS,
    period_index,
    to_date,
    to_week_start,
)
from tunehouse.functions.text import is_non_empty
from tunehouse.operators.joins import skew_join
from tunehouse.operators.sequences import exact_median
from tunehouse.plays import build_weighted_plays
from tunehouse.storage.scratch import materialize


def count_rolling_active_users(events: DataFrame) -> DataFrame:
    """Return exact daily, 7-day and 30-day active user counts for every day with activity.

    Each visit covers the days until the user's next visit, capped at 30. A user's intervals never
    overlap, so summing them gives exact distinct counts.
    """
    visits = (
        user_events(events).select("user_id", to_date("ms").alias("visited")).distinct()
    )
    user_window = Window.partitionBy("user_id").orderBy("visited")
    intervals = (
        visits.select(
            "visited",
            least(
                datediff(lead("visited").over(user_window), "visited"), lit(30)
            ).alias("days"),
            lag("visited").over(user_window).isNull().alias("is_first"),
        )
        .groupBy("visited", "days")
        .agg(count("*").alias("users"), count_if("is_first").alias("first_visits"))
    )
    return (
        intervals.withColumn("age", expr("explode(sequence(0, days - 1))"))
        .groupBy(date_add("visited", "age").alias("activity_date"))
        .agg(
            expr("sum(users) FILTER (WHERE age = 0) AS daily_users"),
            expr("sum(users) FILTER (WHERE age < 7) AS weekly_users"),
            F.sum("users").alias("monthly_users"),
            expr("sum(first_visits) FILTER (WHERE age = 0) AS new_users"),
        )
        .filter("daily_users > 0")
        .withColumn("stickiness", expr("daily_users / monthly_users"))
    )


def compute_cohort_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by each user's first active week."""
    user_weeks = (
        user_events(events)
        .select("user_id", to_week_start("ms").alias("week"))
        .distinct()
    )
    activity = (
        user_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            "cohort_week", expr("int(datediff(week, cohort_week) div 7) AS weeks_since")
        )
        .agg(count("*").alias("active_users"))
    )
    # Every user is active in their first week, so the maximum weekly count is the cohort size.
    cohorts = activity.withColumn(
        "cohort_size", F.max("active_users").over(Window.partitionBy("cohort_week"))
    )
    return cohorts.withColumn("retention", expr("active_users / cohort_size"))


def build_listening_profiles(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Return each user's play totals, distinct song and artist counts, top artist and longest daily streak."""
    dimensions = ["song_id", "artist_id", "day"]
    counts = (
        build_weighted_plays(events, songs)
        .filter(is_non_empty("user_id"))
        .withColumn("day", period_index("ms", DAY_MS))
        .groupingSets(
            [["user_id", dimension] for dimension in dimensions], "user_id", *dimensions
        )
        .agg(
            F.sum("plays").alias("plays"),
            F.sum(col("plays") * col("duration")).alias("seconds"),
        )
    )
    top_artist = F.min(
        when(col("artist_id").isNotNull(), struct(-col("plays"), "artist_id", "plays"))
    )
    return counts.groupBy("user_id").agg(
        expr("sum(plays) FILTER (WHERE day IS NOT NULL) AS plays"),
        count("song_id").alias("songs"),
        count("artist_id").alias("artists"),
        expr("sum(seconds) FILTER (WHERE day IS NOT NULL) AS seconds_played"),
        top_artist["artist_id"].alias("top_artist_id"),
        top_artist["plays"].alias("top_artist_plays"),
        count("day").cast("int").alias("active_days"),
        _longest_streak(collect_list("day")).alias("longest_streak"),
    )


def compute_upgrade_funnel(events: DataFrame) -> DataFrame:
    """Count users reaching the upgrade page, upgrade submission and a paid listen, by week of first free listen.

    Each step uses the user's earliest matching event strictly after the previous step.
    """
    activity = user_events(events)
    users = (
        activity.filter(is_listen())
        .groupBy("user_id")
        .agg(
            F.min(when(col("level") == FREE_LEVEL, col("ms"))).alias("listened_ms"),
            F.max(when(is_paid(), col("ms"))).alias("last_paid_ms"),
        )
        .filter("listened_ms IS NOT NULL")
    )
    steps = (
        (UPGRADE_PAGE, "listened_ms", "viewed_ms"),
        (SUBMIT_UPGRADE_PAGE, "viewed_ms", "submitted_ms"),
    )
    for page, prev_step_col, step_col in steps:
        visits = activity.filter(col("page") == page).select("user_id", "ms")
        users = materialize(users)
        later_visits = skew_join(visits, users, "user_id").filter(
            col("ms") > col(prev_step_col)
        )
        users = users.join(
            later_visits.groupBy("user_id").agg(F.min("ms").alias(step_col)),
            "user_id",
            "left",
        )

    funnel_users = materialize(
        users.withColumns(
            {
                "entry_week": to_week_start("listened_ms"),
                "wait_ms": expr("submitted_ms - listened_ms"),
            }
        )
    )
    weekly_counts = funnel_users.groupBy("entry_week").agg(
        count("*").alias("listened_free"),
        count("viewed_ms").alias("viewed"),
        count("submitted_ms").alias("submitted"),
        expr("count_if(last_paid_ms > submitted_ms) AS listened_paid"),
    )
    medians = exact_median(
        funnel_users,
        ["entry_week"],
        "wait_ms",
        period_index("wait_ms", HOUR_MS),
        "median_ms",
    )
    median_hours = medians.select(
        "entry_week", (col("median_ms") / HOUR_MS).alias("median_hours")
    )
    return weekly_counts.join(median_hours, "entry_week", "left")


def _longest_streak(days: Column) -> Column:
    """Return the length of the longest consecutive run in an array of distinct day numbers."""

    def update_streak(acc: Column, day: Column) -> Column:
        length = when(day == acc["day"] + 1, acc["length"] + 1).otherwise(1)
        return struct(
            day.alias("day"),
            length.alias("length"),
            greatest(acc["best"], length).alias("best"),
        )

    initial = expr("named_struct('day', -2L, 'length', 0, 'best', 0)")
    return aggregate(sort_array(days), initial, update_streak, lambda acc: acc["best"])

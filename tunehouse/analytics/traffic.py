"""Traffic reports: plays by time, platform usage, outages and peak concurrency."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    grouping_id,
    min_by,
    struct,
    when,
)

from tunehouse.events import deduplicate_events, is_listen, get_timestamped_events
from tunehouse.functions.epoch import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    period_index,
    to_date,
    to_timestamp,
    weekday_from_sunday,
)
from tunehouse.functions.http import (
    client_app,
    client_platform,
    is_error_status,
    is_server_error,
)
from tunehouse.functions.text import empty_to_null, to_double
from tunehouse.operators.joins import skew_join
from tunehouse.operators.numbering import number_rows
from tunehouse.plays import build_weighted_plays
from tunehouse.storage.scratch import materialize

_DAY_SECONDS = DAY_MS // SECOND_MS


def aggregate_plays_by_time(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Aggregate plays and listeners by weekday (Sunday = 0), hour and level, with all subtotals.

    ``rolled_up`` is the grouping id bitmask (weekday = 4, hour = 2, level = 1), which distinguishes
    a subtotal from a null level.
    """
    time_dims = {
        "weekday": weekday_from_sunday(to_date("ms")),
        "hour": (period_index("ms", HOUR_MS) % 24).cast("int"),
    }
    # Pre-aggregate per listener because the cube expands each input row into eight.
    per_listener = (
        build_weighted_plays(events, songs)
        .withColumns(time_dims)
        .groupBy(*time_dims, "level", empty_to_null("user_id").alias("listener"))
        .agg(F.sum("plays").alias("plays"))
    )
    cube = per_listener.cube(*time_dims, "level").agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("plays").alias("plays"),
        count_distinct("listener").alias("listeners"),
    )
    return cube.select("rolled_up", *time_dims, "level", "plays", "listeners")


def aggregate_platform_usage(events: DataFrame) -> DataFrame:
    """Aggregate events, listens, users and error rate by client app and platform."""
    # Group by the raw user agent first so it is parsed once per user rather than once per event.
    per_client = events.groupBy("useragent", "userid").agg(
        count("*").alias("events"),
        count_if(is_listen()).alias("listens"),
        count_if(is_error_status("status")).alias("errors"),
    )
    client_cols = [
        client_app("useragent").alias("app"),
        client_platform("useragent").alias("platform"),
    ]
    usage = per_client.groupBy(*client_cols).agg(
        F.sum("events").alias("events"),
        F.sum("listens").alias("listens"),
        count_distinct(empty_to_null("userid")).alias("users"),
        F.sum("errors").alias("errors"),
    )
    return usage.withColumn("error_rate", expr("errors / events"))


def detect_outages(
    events: DataFrame, interval_ms: int = 15 * MINUTE_MS, failure_share: float = 0.25
) -> DataFrame:
    """Return one row per outage and user with a failed request, with outage-level and user-level metrics.

    An outage is a run of consecutive fixed intervals, each with a 5xx error rate of at least
    ``failure_share``. Duplicate events are counted once, and anonymous requests are grouped
    under the user id ''.
    """
    requests = get_timestamped_events(
        deduplicate_events(events, "ts", "userid", "status")
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("requests", "failures")]
    counts = materialize(
        requests.groupBy(
            period_index("ms", interval_ms).alias("slot"),
            expr("coalesce(user_id, '') AS user_id"),
        ).agg(
            count("*").alias("requests"),
            count_if(is_server_error("status")).alias("failures"),
        )
    )
    failing_slots = (
        counts.groupBy("slot")
        .agg(*sum_exprs)
        .filter(col("failures") / col("requests") >= failure_share)
    )
    # Gaps and islands: slot minus row number is constant across consecutive failing intervals.
    islands = number_rows(
        failing_slots.select("slot"), "place", order=["slot"]
    ).selectExpr("slot", "slot - place AS outage")
    outage_traffic = skew_join(counts, islands, "slot")
    outage_stats = outage_traffic.groupBy("outage").agg(
        to_timestamp(F.min("slot") * interval_ms).alias("outage_start"),
        to_timestamp((F.max("slot") + 1) * interval_ms).alias("outage_end"),
        *sum_exprs,
        (F.sum("failures") / F.sum("requests")).alias("failure_rate"),
        count_distinct(when(col("failures") > 0, empty_to_null("user_id"))).alias(
            "users_hit"
        ),
    )
    affected_users = (
        outage_traffic.groupBy("outage", "user_id")
        .agg(*sum_exprs)
        .filter("failures > 0")
    )
    user_stats = affected_users.toDF(
        "outage", "user_id", "user_requests", "user_failures"
    )
    return skew_join(outage_stats, user_stats, "outage").drop("outage")


def compute_peak_concurrency(events: DataFrame) -> DataFrame:
    """Compute each day's peak concurrent listens, the first second at that peak, and total seconds played.

    Tracks from one second to one day long are assumed to play in full and are split at midnight.
    Starts and ends are summed into a net delta per second, so each day's running sum covers at most 86,401 rows.
    """
    listens = (
        get_timestamped_events(
            deduplicate_events(events.filter(is_listen()), "ts", "length")
        )
        .select(
            period_index("ms", SECOND_MS).alias("start"),
            to_double("length").alias("length"),
        )
        .filter(col("length").between(1, _DAY_SECONDS))
        .selectExpr(
            f"start div {_DAY_SECONDS} AS first_day",
            f"start % {_DAY_SECONDS} AS begin",
            "length",
        )
        .withColumn("finish", expr("begin + floor(length)"))
    )
    intervals = listens.selectExpr(
        f"""stack(2, first_day, begin, least(finish, {_DAY_SECONDS}L),
                     first_day + 1, 0L, finish - {_DAY_SECONDS}) AS (day, begin, finish)"""
    ).filter("finish > begin")
    concurrency = (
        intervals.selectExpr("day", "stack(2, begin, 1, finish, -1) AS (second, step)")
        .groupBy("day", "second")
        .agg(F.sum("step").alias("change"))
        .withColumn(
            "playing", F.sum("change").over(Window.partitionBy("day").orderBy("second"))
        )
    )
    peak_second = min_by("second", struct(-col("playing"), "second"))
    day_start_ms = col("day") * DAY_MS
    daily_stats = concurrency.groupBy("day").agg(
        to_date(day_start_ms).alias("play_date"),
        F.max("playing").alias("peak_listens"),
        to_timestamp(day_start_ms + peak_second * SECOND_MS).alias("peak_at"),
        expr("sum(-change * second) AS listen_seconds"),
    )
    return daily_stats.drop("day")

"""Listen sequence reports: skip rates and song transitions within sessions.

Sessions are processed in hourly buckets, so even an unbounded session is spread across many tasks.
Duplicate events are counted once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc, try_divide, when

from tunehouse.events import (
    SESSION_KEY,
    deduplicate_events,
    is_listen,
    get_session_events,
)
from tunehouse.functions.epoch import HOUR_MS, SECOND_MS, period_index
from tunehouse.functions.text import to_finite_double
from tunehouse.operators.numbering import rank_in_group
from tunehouse.operators.sequences import with_lead_values
from tunehouse.plays import LISTEN_COLUMNS, TRACK_KEY, match_tracks


def compute_skip_rates(events: DataFrame, skip_threshold: float = 0.5) -> DataFrame:
    """Compute each track's skip rate and mean fraction played, inferred from when the session's next listen starts."""
    listens = (
        _get_session_listens(events.dropna(subset=["artist", "song"]))
        .select(
            *SESSION_KEY,
            "ms",
            "artist",
            "song",
            to_finite_double("length").alias("seconds")
        )
        .filter("seconds > 0")
    )
    order_by = ["ms", "artist", "song", "seconds"]
    with_next_ms = with_lead_values(
        listens, SESSION_KEY, order_by, period_index("ms", HOUR_MS), "ms", ["next_ms"]
    )
    played_fraction = (col("next_ms") - col("ms")) / SECOND_MS / col("seconds")
    is_skipped = col("heard") < skip_threshold
    return (
        with_next_ms.withColumn(
            "heard", when(played_fraction > 1, 1.0).otherwise(played_fraction)
        )
        .groupBy("artist", "song")
        .agg(
            count("*").alias("listens"),
            count("heard").alias("judged"),
            count_if(is_skipped).alias("skipped"),
            try_divide(count_if(is_skipped), count("heard")).alias("skip_rate"),
            avg("heard").alias("mean_heard"),
        )
    )


def build_song_sequences(
    events: DataFrame, songs: DataFrame, lead_cols: Sequence[str]
) -> DataFrame:
    """Return each listen's ``song_id`` and the session's next song ids, one column per name in ``lead_cols``.

    A track with multiple catalogue ids uses the smallest. Listens with no matching song are dropped.
    """
    min_song_ids = songs.groupBy(*TRACK_KEY).agg(F.min("song_id").alias("song_id"))
    listens = match_tracks(
        _get_session_listens(events), min_song_ids, has_copies=False
    ).select(*SESSION_KEY, "ms", "song_id")
    return with_lead_values(
        listens,
        SESSION_KEY,
        ["ms", "song_id"],
        period_index("ms", HOUR_MS),
        "song_id",
        lead_cols,
    )


def count_song_transitions(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Count direct ``transitions`` from ``from_song_id`` to ``to_song_id``, which is null at the end of a session."""
    listens = build_song_sequences(events, songs, ["to_song_id"]).withColumnRenamed(
        "song_id", "from_song_id"
    )
    return listens.groupBy("from_song_id", "to_song_id").agg(
        count("*").alias("transitions")
    )


def rank_song_transitions(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Rank each song's successors by probability. A popular song's successors may span the whole catalogue."""
    ranked = rank_in_group(
        count_song_transitions(events, songs).filter("to_song_id IS NOT NULL"),
        ["from_song_id"],
        [desc("transitions"), "to_song_id"],
        "next_rank",
        all_transitions=F.sum("transitions"),
    )
    return ranked.selectExpr(
        "from_song_id",
        "to_song_id",
        "transitions",
        "transitions / all_transitions AS probability",
        "int(next_rank) AS next_rank",
    )


def _get_session_listens(events: DataFrame) -> DataFrame:
    return get_session_events(
        deduplicate_events(events.filter(is_listen()), *LISTEN_COLUMNS)
    )

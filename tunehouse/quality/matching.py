"""Diagnose listens with missing or ambiguous catalog matches, and find those recoverable by fuzzy matching."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    char_length,
    col,
    count,
    count_distinct,
    explode,
    expr,
    floor,
    left,
    levenshtein,
    lit,
    overlay,
    right,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tunehouse.events import is_listen
from tunehouse.functions.epoch import parse_epoch_ms, to_date
from tunehouse.functions.text import empty_to_null, fold_text, is_finite
from tunehouse.operators.joins import salted_join, skew_join
from tunehouse.plays import TRACK_KEY, filter_matchable_songs, with_track_key
from tunehouse.storage.scratch import materialize

_PLAYED_TRACK_KEY = ("artist", "song", "length")
# For blocks of up to this many titles, direct comparison is cheaper than generating finer blocking keys.
_MAX_DIRECT_COMPARE_TITLES = 16


def diagnose_matches(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Count listens by day and outcome: matched, ambiguous, or the first reason for exclusion from the fact table."""
    event_date = to_date(parse_epoch_ms("ts"))
    reject_reason = when(col("userid").isNull(), "no_user").when(
        col("sessionid").isNull(), "no_session"
    )
    listens = with_track_key(
        events.filter(is_listen())
        .groupBy(
            *_PLAYED_TRACK_KEY,
            event_date.alias("event_date"),
            reject_reason.alias("flaw"),
        )
        .agg(count("*").alias("events"))
    )
    for name, key in (
        ("track", TRACK_KEY),
        ("title", ("artist_name", "title")),
        ("artist", ("artist_name",)),
    ):
        listens = skew_join(
            listens,
            songs.groupBy(*key).agg(count("*").alias(f"{name}_rows")),
            key,
            "left",
        )

    outcome = (
        when(col("flaw").isNotNull(), col("flaw"))
        .when(col("event_date").isNull(), "bad_ts")
        .when(~is_finite("duration"), "bad_length")
        .when(col("artist_rows").isNull(), "unknown_artist")
        .when(col("title_rows").isNull(), "unknown_title")
        .when(col("track_rows").isNull(), "other_duration")
        .when(col("track_rows") > 1, "ambiguous")
        .otherwise("matched")
    )
    return (
        listens.withColumn("outcome", outcome)
        .groupBy("event_date", "outcome")
        .agg(
            F.sum("events").alias("events"),
            expr(
                "sum(IF(outcome IN ('ambiguous', 'matched'), events * track_rows, 0)) AS fact_rows"
            ),
        )
    )


def find_missing_tracks(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Return listen statistics for artist and title pairs that are not in the catalog at any duration."""
    titles = songs.selectExpr("artist_name AS artist", "title AS song").distinct()
    artists = songs.selectExpr(
        "artist_name AS artist", "true AS artist_known"
    ).distinct()
    listens = events.filter(
        is_listen() & col("artist").isNotNull() & col("song").isNotNull()
    )
    listen_stats = (
        salted_join(listens, titles, ["artist", "song"], "left_anti")
        .withColumn("ms", parse_epoch_ms("ts"))
        .groupBy("artist", "song")
        .agg(
            count("*").alias("events"),
            count_distinct(empty_to_null("userid")).alias("listeners"),
            to_date(F.min("ms")).alias("first_date"),
            to_date(F.max("ms")).alias("last_date"),
        )
    )
    return skew_join(listen_stats, artists, "artist", "left").fillna(
        {"artist_known": False}
    )


def find_ambiguous_tracks(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Return tracks with multiple catalog rows and the number of extra plays they add to the fact table."""
    tracks = (
        filter_matchable_songs(songs)
        .groupBy(*TRACK_KEY, "song_id")
        .count()
        .groupBy(*TRACK_KEY)
        .agg(
            F.sum("count").alias("catalog_rows"),
            count("*").alias("song_ids"),
            F.min("song_id").alias("first_song_id"),
        )
        .filter("catalog_rows > 1")
    )
    listens = (
        events.filter(is_listen() & col("userid").isNotNull())
        .groupBy(*_PLAYED_TRACK_KEY)
        .count()
    )
    listen_counts = (
        with_track_key(listens).groupBy(*TRACK_KEY).agg(F.sum("count").alias("events"))
    )
    return (
        tracks.join(listen_counts, list(TRACK_KEY), "left")
        .fillna({"events": 0})
        .withColumn("extra_plays", expr("events * (catalog_rows - 1)"))
    )


def find_fuzzy_matches(
    events: DataFrame, songs: DataFrame, max_gap_seconds: float = 2.0
) -> DataFrame:
    """Find the closest catalog song, if any, for each played track without an exact match.

    A candidate must have the same artist name after normalizing case and whitespace, a title within
    edit distance 1, and a duration within ``max_gap_seconds``. Candidates are ranked by lowest edit
    distance, then duration difference, then song id. A single edit leaves either the first or the
    last half of a title unchanged, so candidates are found by an equi-join on a blocking key of
    artist, title half and duration bucket. For large blocks, such as the parts of a series, the key
    also includes each variant of the title with at most one character deleted, since titles one
    edit apart share such a variant. This avoids an all-pairs comparison of an artist's tracks.
    """
    catalog = filter_matchable_songs(songs)
    listen_counts = (
        events.filter(is_listen())
        .dropna(subset=_PLAYED_TRACK_KEY)
        .groupBy(*_PLAYED_TRACK_KEY)
        .count()
    )
    catalog_keys = catalog.select(*TRACK_KEY).distinct()
    unmatched = materialize(
        skew_join(
            with_track_key(listen_counts),
            catalog_keys.withColumn("is_exact", lit(True)),
            TRACK_KEY,
            "left",
        )
        .filter(col("is_exact").isNull() & is_finite("duration"))
        .select(
            *_PLAYED_TRACK_KEY,
            col("count").alias("events"),
            col("duration").alias("seconds"),
        )
    )

    def to_bucket(seconds: Column) -> Column:
        return floor(seconds / (4 * max_gap_seconds + 1))

    margin = max_gap_seconds + 0.5
    probes = (
        unmatched.withColumns(
            {"folded_artist": fold_text("artist"), "folded_song": fold_text("song")}
        )
        .withColumn(
            "band",
            explode(
                sequence(
                    to_bucket(col("seconds") - margin),
                    to_bucket(col("seconds") + margin),
                )
            ),
        )
        .withColumn(
            "half", explode(_hash_title_halves("folded_song", length_changes=(-1, 1)))
        )
    )
    titles = materialize(
        catalog.groupBy(
            fold_text("artist_name").alias("folded_artist"),
            fold_text("title").alias("folded_title"),
            "duration",
        ).agg(F.min("song_id").alias("song_id"))
    )
    index = titles.withColumn("band", to_bucket(col("duration"))).withColumn(
        "half", explode(_hash_title_halves("folded_title"))
    )
    large_blocks = materialize(
        index.groupBy("half").count().filter(col("count") > _MAX_DIRECT_COMPARE_TITLES)
    )

    def with_join_key(df: DataFrame, title_col: str) -> DataFrame:
        variants = transform(
            _hash_deletion_variants(title_col),
            lambda variant: xxhash64("half", variant),
        )
        keys = when(col("count").isNull(), array("half")).otherwise(variants)
        return (
            skew_join(df, large_blocks, "half", "left")
            .withColumn("key", explode(keys))
            .drop("band", "half", "count")
        )

    distance_columns = {
        "title_edits": levenshtein("folded_song", "folded_title"),
        "duration_gap": F.abs(col("duration") - col("seconds")),
    }
    best_matches = (
        skew_join(
            with_join_key(probes, "folded_song"),
            with_join_key(index, "folded_title"),
            ["folded_artist", "key"],
        )
        .withColumns(distance_columns)
        .filter((col("duration_gap") <= max_gap_seconds) & (col("title_edits") <= 1))
        .groupBy(*_PLAYED_TRACK_KEY)
        .agg(F.min(struct("title_edits", "duration_gap", "song_id")).alias("best"))
    )
    return unmatched.join(best_matches, list(_PLAYED_TRACK_KEY), "left").select(
        *_PLAYED_TRACK_KEY,
        "events",
        "best.song_id",
        "best.title_edits",
        "best.duration_gap",
    )


def _hash_title_halves(title_col: str, length_changes: Sequence[int] = (0,)) -> Column:
    """Hash the artist and duration bucket with each title prefix and suffix, sized at half of each adjusted length."""
    sizes = [
        expr(f"int((char_length({title_col}) + {delta}) div 2)")
        for delta in length_changes
    ]
    affixes = [
        (lit(side), substr(title_col, size))
        for side, substr in enumerate((left, right))
        for size in sizes
    ]
    return array_distinct(
        array(*[xxhash64("folded_artist", "band", *affix) for affix in affixes])
    )


def _hash_deletion_variants(text_col: str) -> Column:
    """Hash the string and each of its single-character deletion variants."""
    positions = sequence(lit(1), char_length(text_col) + 1)
    return array_distinct(
        transform(positions, lambda pos: xxhash64(overlay(text_col, lit(""), pos, 1)))
    )

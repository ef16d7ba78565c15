"""Tests for model quality against baselines on held-out events, data leakage, and scoring with saved models."""

import datetime
from collections import Counter, defaultdict
from pathlib import Path
from random import Random
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql.functions import size

from tests.support import rows
from tests.support.compare import assert_same_rows, run_sql
from tunehouse import definitions
from tunehouse.functions.epoch import DAY_MS, midnight_ms, parse_epoch_ms
from tunehouse.models import (
    embeddings,
    forecast,
    propensity,
    queries,
    recommender,
    registry,
    segments,
)
from tunehouse.sources.inputs import Inputs

CUTOFF_MS = midnight_ms(queries.MONTH_CUTOFF)
BEFORE_CUTOFF_FILTER = f"ms >= {CUTOFF_MS - 28 * DAY_MS} AND ms < {CUTOFF_MS}"
AFTER_CUTOFF_FILTER = f"ms >= {CUTOFF_MS} AND ms < {CUTOFF_MS + 28 * DAY_MS}"


def select(data_dir, statement, clauses):
    return run_sql(
        f"FROM ({definitions.build_sql_statement(statement)}) SELECT {clauses}",
        data_dir,
    )[1]


def compute_roc_auc(scores, labels):
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(scores[labels, None] - scores[None, ~labels]).mean() + 1) / 2


def before(events_df, cutoff):
    return events_df.where(parse_epoch_ms("ts") < midnight_ms(cutoff))


@pytest.mark.parametrize(
    "query, truth, rank_slack, mean_slack",
    [
        (
            queries.churn_prediction,
            f"""userid, count(*) FILTER ({AFTER_CUTOFF_FILTER}) = 0, -max(ms) FILTER ({BEFORE_CUTOFF_FILTER})
                GROUP BY userid HAVING bool_or({BEFORE_CUTOFF_FILTER})""",
            0.01,
            0.1,
        ),
        (
            queries.upgrade_propensity,
            f"""userid, count(*) FILTER ({AFTER_CUTOFF_FILTER} AND page = 'Submit Upgrade') > 0,
                count(*) FILTER (ms < {CUTOFF_MS} AND page = 'Upgrade')
                GROUP BY userid
                HAVING bool_or({BEFORE_CUTOFF_FILTER} AND level = 'free') AND count(*) FILTER ({BEFORE_CUTOFF_FILTER} AND level = 'paid') = 0""",
            0.05,
            0.05,
        ),
    ],
    ids=["churn", "upgrade"],
)
def test_prediction_auc_meets_baseline_within_tolerance(
    spark, data_dirs, query, truth, rank_slack, mean_slack
):
    users, labels, baseline = zip(
        *sorted(select(data_dirs["large"], "user_events", truth))
    )
    actual_users, actual_labels, probabilities = zip(
        *sorted(query(spark, data_dirs["large"]).collect())
    )
    assert (actual_users, actual_labels) == (users, labels)
    assert compute_roc_auc(probabilities, labels) > max(
        0.5, compute_roc_auc(baseline, labels) - rank_slack
    )
    assert np.mean(probabilities) == pytest.approx(np.mean(labels), abs=mean_slack)

    edge_case_rows = query(spark, data_dirs["odd"]).collect()
    assert_same_rows(
        [row[:2] for row in edge_case_rows],
        [row[:2] for row in select(data_dirs["odd"], "user_events", truth)],
    )
    assert all(0 <= probability <= 1 for *_, probability in edge_case_rows)


def test_predictions_do_not_leak_future_data(spark, warehouse, data_dirs):
    def train_and_predict(events_df):
        activity = propensity.Activity.of(events_df)
        propensity.train(warehouse, propensity.CHURN, activity, queries.MONTH_CUTOFF)
        scored_df = propensity.score(
            warehouse, propensity.CHURN, activity, queries.MONTH_CUTOFF
        )
        return dict(scored_df.select("user_id", "probability").collect())

    events_df = Inputs(spark, data_dirs["medium"]).events
    assert train_and_predict(before(events_df, queries.MONTH_CUTOFF)) == pytest.approx(
        train_and_predict(events_df)
    )
    assert registry.load_parameters(warehouse, propensity.CHURN.name)["weights"]


@pytest.mark.parametrize("data", ["large", "odd"])
def test_recommendations_exclude_played_songs_and_beat_popularity_baseline(
    spark, data_dirs, data
):
    train_songs = defaultdict(set)
    holdout_songs = defaultdict(set)
    recommendations = defaultdict(list)
    plays = select(
        data_dirs[data],
        "all_plays",
        f"DISTINCT user_id, song_id, ms < {CUTOFF_MS} WHERE user_id <> ''",
    )
    for user, song, is_before_cutoff in plays:
        (train_songs if is_before_cutoff else holdout_songs)[user].add(song)
    listener_counts = Counter(song for songs in train_songs.values() for song in songs)
    popular_songs = sorted(
        listener_counts, key=lambda song: (-listener_counts[song], song)
    )
    for row in sorted(queries.song_recommendations(spark, data_dirs[data]).collect()):
        recommendations[row.user_id].append(row)

    assert recommendations.keys() <= train_songs.keys()
    hits = baseline_hits = 0
    for user, played_songs in train_songs.items():
        baseline = [
            song
            for song in popular_songs[: len(played_songs) + 10]
            if song not in played_songs
        ][:10]
        songs, scores = {row.song_id for row in recommendations[user]}, [
            row.score for row in recommendations[user]
        ]
        assert [row.rec_rank for row in recommendations[user]] == list(
            range(1, len(baseline) + 1)
        )
        assert (
            len(songs) == len(baseline)
            and songs <= listener_counts.keys()
            and not songs & played_songs
        )
        assert scores == sorted(scores, reverse=True)
        hits += len(holdout_songs[user] & songs)
        baseline_hits += len(holdout_songs[user].intersection(baseline))
    assert len(train_songs) < 1000 or hits >= 1.1 * baseline_hits


def test_saved_recommender_evaluation_records_hit_counts(spark, warehouse):
    def make_plays(*records):
        return rows.values(
            spark,
            "user_id string, song_id string, artist_id string, plays bigint",
            records,
        )

    popular_plays = [
        (user, song, "Pop", 1) for user in "abc" for song in ("hit", "other hit")
    ]
    recommender.train(
        warehouse,
        make_plays(
            *popular_plays, ("a", "rare", "Folk", 1), ("fan", "loved", "Folk", 500)
        ),
    )
    recommendations_df = recommender.recommend(warehouse, count=1)
    recommender.evaluate(
        warehouse, recommendations_df, make_plays(("fan", "rare", "Folk", 1)), count=1
    )
    assert registry.latest_quality(warehouse, recommender.MODEL) == {
        "model_hits": 1,
        "baseline_hits": 0,
    }


@pytest.mark.parametrize("data", ["large", "odd"])
def test_segments_form_compact_clusters(spark, data_dirs, data):
    users = queries.listener_segments(spark, data_dirs[data]).collect()
    share_exprs = ", ".join(
        f"avg((hour(event_time) // 4 = {bucket})::INT)" for bucket in range(6)
    )
    expected = select(
        data_dirs[data],
        "user_events",
        f"userid, count(*), {share_exprs} WHERE page = 'NextSong' GROUP BY ALL",
    )
    assert_same_rows([user[:-1] for user in users], expected)
    shares = np.array([user[2:-1] for user in users])
    segment_ids = np.array([user.segment for user in users])

    def compute_squared_distances(assignments):
        labels, cluster_indices = np.unique(assignments, return_inverse=True)
        distances = np.array(
            [
                ((shares - shares[assignments == label].mean(axis=0)) ** 2).sum(axis=1)
                for label in labels
            ]
        )
        return distances[cluster_indices, np.arange(len(users))], distances.min(axis=0)

    assigned_distances, nearest_distances = compute_squared_distances(segment_ids)
    assert (
        set(segment_ids) <= set(range(6))
        and np.mean(assigned_distances <= nearest_distances) >= 0.98
    )
    assert (
        len(users) < 1000
        or assigned_distances.sum()
        <= 1.6 * compute_squared_distances(shares.argmax(axis=1))[0].sum()
    )


def test_new_users_are_assigned_to_saved_segments(spark, warehouse):
    def make_features(**hour_by_user):
        events = [
            rows.event(hour * DAY_MS // 24, userid=user)
            for user, hour in hour_by_user.items()
        ]
        return segments.compute_listening_shares(rows.events(spark, *events))

    with pytest.raises(LookupError):
        segments.assign_segments(warehouse, make_features(owl=1))
    segments.train(warehouse, make_features(owl=1, lark=6))
    assigned_df = segments.assign_segments(warehouse, make_features(late=2, early=7))
    assert_same_rows(
        assigned_df.select("user_id", "segment"), [("late", 0), ("early", 1)]
    )


def test_forecast_beats_seasonal_naive_baseline(spark, data_dirs):
    forecast_pdf = queries.hourly_load_forecast(spark, data_dirs["large"]).toPandas()
    assert set(forecast_pdf.groupby("location").size()) == {168}
    for counts in (
        forecast_pdf,
        forecast_pdf.drop(columns="location").groupby("hour_start").sum(),
    ):
        assert ((counts.forecast - counts.actual) ** 2).sum() <= 0.8 * (
            (counts.last_week - counts.actual) ** 2
        ).sum()


def test_forecast_reports_actual_counts_without_leaking_future_data(spark, data_dirs):
    events_df = Inputs(spark, data_dirs["odd"]).events
    cutoff = datetime.date(2025, 1, 12)
    forecast_rows = forecast.forecast_week(events_df, cutoff).collect()
    history_only_forecast_df = forecast.forecast_week(
        before(events_df, cutoff), cutoff
    ).drop("actual")
    assert_same_rows(
        history_only_forecast_df, [(*row[:2], *row[3:]) for row in forecast_rows]
    )
    hourly_clauses = "location, date_trunc('hour', event_time), count(*) WHERE page = 'NextSong' GROUP BY ALL"
    counts = Counter(
        {
            row[:2]: row[2]
            for row in select(data_dirs["odd"], "parsed_events", hourly_clauses)
        }
    )
    for location, hour, actual, last_week, prediction in forecast_rows:
        assert (actual, last_week) == (
            counts[location, hour],
            counts[location, hour - datetime.timedelta(weeks=1)],
        )
        assert 0 <= prediction < np.inf


def test_co_occurring_songs_have_similar_embeddings(spark):
    rng, titles = Random(6), [f"{genre}{i}" for genre in "abc" for i in range(12)]
    events = [
        rows.event(
            step,
            sessionid=str(session),
            song=f"{'abc'[session % 3]}{rng.randrange(12)}",
        )
        for session in range(60)
        for step in range(6)
    ]
    titles += ["c unplayed", "z by an unplayed artist"]
    songs_df = rows.songs(
        spark,
        *[
            rows.song(song_id=title, title=title, artist_id=title[0])
            for title in titles
        ],
    )
    vectors_df = embeddings.learn_song_vectors(
        rows.events(spark, *events, rows.event(ts="")), songs_df, size=3
    ).cache()
    vector_stats = [
        (row.song_id, round(np.linalg.norm(row.vector), 3), row.neighbours == 0)
        for row in vectors_df.collect()
    ]
    assert sorted(vector_stats) == sorted(
        (title, 1, "unplayed" in title) for title in titles
    )
    for song_id in ("b0", "c unplayed"):
        assert {
            row.song_id[0]
            for row in embeddings.find_similar_songs(vectors_df, song_id, 11).collect()
        } == {song_id[0]}
    assert embeddings.find_similar_songs(vectors_df, "unknown").collect() == []


def test_embedding_training_truncates_lineage_and_deletes_temp_files(
    spark, monkeypatch
):
    original_fit, captured = embeddings.ALS.fit, {}

    def fit_spy(estimator, ratings_df):
        model = original_fit(estimator, ratings_df)
        captured.update(
            files=ratings_df.inputFiles(),
            lineage=model.userFactors.rdd.toDebugString().decode(),
        )
        return model

    monkeypatch.setattr(embeddings.ALS, "fit", fit_spy)
    events_df = rows.events(
        spark, *[rows.event(step, song=title) for step, title in enumerate("abcd")]
    )
    songs_df = rows.songs(
        spark, *[rows.song(song_id=title, title=title) for title in "abcd"]
    )
    assert (
        embeddings.learn_song_vectors(events_df, songs_df, size=2, iterations=2)
        .where("neighbours = 3")
        .count()
        == 4
    )
    assert (
        "ReliableCheckpointRDD" in captured["lineage"]
        and "itemFactors-1" not in captured["lineage"]
    )
    assert captured["files"] and not any(
        Path(urlparse(file).path).exists() for file in captured["files"]
    )


def test_stores_one_embedding_per_catalogue_song(spark, data_dirs):
    stored_df = queries.song_embeddings(spark, data_dirs["small"]).select(
        "song_id", size("vector")
    )
    assert_same_rows(
        stored_df,
        Inputs(spark, data_dirs["small"]).songs.selectExpr("song_id", "32").distinct(),
    )


@pytest.mark.parametrize(
    "question",
    [propensity.CHURN, propensity.UPGRADE],
    ids=lambda question: question.name,
)
def test_propensity_evaluation_records_quality_metrics(spark, warehouse, question):
    scored_rows = [
        (True, 0.9, 1.0),
        (False, 0.6, 4.0),
        (True, 0.4, 3.0),
        (False, 0.1, 2.0),
    ]
    scored_df = spark.createDataFrame(
        scored_rows, "outcome boolean, probability double, baseline double"
    )
    propensity.evaluate(warehouse, question, scored_df)
    expected_metrics = {
        "users": 4,
        "outcome_share": 0.5,
        "mean_probability": 0.5,
        "model_auc": 0.75,
        "baseline_auc": 0.25,
    }
    assert registry.latest_quality(warehouse, question.name) == pytest.approx(
        expected_metrics
    )


def test_forecast_evaluation_records_squared_errors(spark, warehouse):
    schema = "hour_start int, actual int, forecast double, last_week int"
    forecast.evaluate(
        warehouse,
        rows.values(spark, schema, [(0, 5, 6.0, 8), (0, 3, 2.0, 4), (1, 0, 2.0, 0)]),
    )
    expected_errors = {
        "forecast_by_row": 6,
        "last_week_by_row": 10,
        "forecast_by_hour": 4,
        "last_week_by_hour": 16,
    }
    assert registry.latest_quality(warehouse, forecast.MODEL) == expected_errors

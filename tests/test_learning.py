"""Tests for the ML models on holdout data and on sparse or degenerate training data."""

from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    broadcast_row_counts,
    data_dir,
    connect_duckdb,
    create_df,
    network,
    collect_row_multiset,
    ts,
)
from vaultloom.functions.dates import timestamp_literal
from vaultloom.learning.message_types import predict_message_types
from vaultloom.learning.propensity import build_join_features, predict_write_propensity
from vaultloom.learning.recommendations import recommend_groups
from vaultloom.learning.segments import audience_segments
from vaultloom.network.tables import MEMBER_DIALOGS
from vaultloom.plans import insights
from vaultloom.plans.extract import Extract
from vaultloom.plans.shared_sql import JOINS

CUTOFF = insights.JOIN_TRAINING_CUTOFF


def test_propensity_meets_min_auc_on_holdout(spark):
    predictions = insights.write_propensity(spark, data_dir("sf0.01")).collect()
    positive_scores, negative_scores = (
        np.array([row.score for row in predictions if row.wrote_7d is label])
        for label in (True, False)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert auc >= 0.65


def test_propensity_scores_and_labels_every_holdout_join(spark, awkward_dir):
    scored_df = insights.write_propensity(spark, awkward_dir)
    labels_sql = f"""
        SELECT group_id, user_id, EXISTS (
            FROM dialogs WHERE message_from = user_id AND message_group = group_id
                AND message_ts >= joined_at AND message_ts < joined_at + INTERVAL 168 HOUR
        ) AS wrote_7d FROM {JOINS} WHERE joined_at >= TIMESTAMP '{CUTOFF}'
    """
    assert_matches_sql(
        scored_df.filter("score BETWEEN 0 AND 1").drop("score"), labels_sql, awkward_dir
    )


def test_features_do_not_leak_future_data(spark, awkward_dir):
    full_network = Extract(spark, awkward_dir).network
    cutoff = timestamp_literal(ts("2022-12-31"))
    network_at_cutoff = replace(
        full_network,
        dialogs=full_network.dialogs.filter(F.col("message_ts") < cutoff),
        group_log=full_network.group_log.filter(F.col("event_datetime") <= cutoff),
    )
    features_at_cutoff = collect_row_multiset(
        build_join_features(network_at_cutoff)
        .drop("wrote_7d")
        .withColumn("features", F.to_json("features"))
    )
    full_features = collect_row_multiset(
        build_join_features(full_network)
        .drop("wrote_7d")
        .withColumn("features", F.to_json("features"))
    )
    assert features_at_cutoff and features_at_cutoff <= full_features


def test_propensity_defaults_to_neutral_score_without_training_data(spark):
    tables = network(
        spark, [1], [10], group_log=[(10, 1, None, "add", ts("2024-01-01"))]
    )
    assert collect_row_multiset(predict_write_propensity(tables, CUTOFF)) == Counter(
        [(10, 1, False, 0.5)]
    )


def split_joins_at_cutoff(folder):
    before, after = defaultdict(set), defaultdict(set)
    for group, user, joined_at in connect_duckdb(folder).sql(JOINS).fetchall():
        (before if joined_at < CUTOFF else after)[user].add(group)
    return before, after


def collect_recommendations(spark, folder):
    recs_by_user = defaultdict(list)
    for row in (
        insights.group_recommendations(spark, folder).orderBy("rec_rank").collect()
    ):
        recs_by_user[row.user_id].append(row)
    return recs_by_user


def test_every_user_gets_a_full_ranked_list_of_new_groups(spark, extract_dir):
    train_joins, _ = split_joins_at_cutoff(extract_dir)
    groups = set().union(*train_joins.values())
    recs_by_user = collect_recommendations(spark, extract_dir)
    assert set(recs_by_user) <= set(train_joins)
    for user, joined_groups in train_joins.items():
        rows, eligible_groups = recs_by_user[user], groups - joined_groups
        assert [row.rec_rank for row in rows] == list(
            range(1, min(5, len(eligible_groups)) + 1)
        )
        assert len({row.group_id for row in rows} & eligible_groups) == len(rows)
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )


def test_recommendations_beat_popularity_baseline_on_holdout(spark):
    train_joins, holdout_joins = split_joins_at_cutoff(data_dir("sf0.01"))
    popularity = Counter(group for groups in train_joins.values() for group in groups)
    ranked_groups = sorted(popularity, key=lambda group: (-popularity[group], group))
    baseline_hits = sum(
        bool(
            holdout_joins[user]
            & set([g for g in ranked_groups if g not in joined_groups][:5])
        )
        for user, joined_groups in train_joins.items()
    )
    recs_by_user = collect_recommendations(spark, data_dir("sf0.01"))
    assert (
        sum(
            any(row.group_id in holdout_joins[user] for row in rows)
            for user, rows in recs_by_user.items()
        )
        >= 1.2 * baseline_hits
    )


def test_recommendations_avoid_per_user_broadcast_and_fall_back_to_least_popular_groups(
    spark,
):
    joins = [(user % 40, user) for user in range(1, 1500)] + [
        (group, 0) for group in range(60)
    ]
    joins += [(group, 1) for group in range(60, 65)]
    recs_df = recommend_groups(
        create_df(spark, joins, "group_id bigint, user_id bigint")
    )
    assert max(broadcast_row_counts(recs_df)) < 1500
    assert collect_row_multiset(recs_df, "user_id") == {
        (user,): 5 for user in range(1500)
    }
    assert collect_row_multiset(recs_df.filter("user_id = 0"), "group_id") == {
        (group,): 1 for group in range(60, 65)
    }


def test_message_classifier_meets_min_accuracy_on_holdout(spark):
    predictions = (
        insights.predicted_message_types(spark, data_dir("sf0.01"))
        .dropna(subset="message_type")
        .collect()
    )
    assert (
        np.mean([row.predicted_type == row.message_type for row in predictions]) >= 0.65
    )


def test_message_classifier_uses_full_text_and_falls_back_to_majority_class(spark):
    train_ts = ts("2023-01-01")
    holdout_ts = ts("2024-02-01")
    # Synthetic message texts.
    samples = (
        [(train_ts, "hello", "text")] * 3
        + [(train_ts, "фото", "image")] * 2
        + [(train_ts, None, None), (holdout_ts, "", "voice")]
    )
    samples.append((holdout_ts, "." * 5000 + " ФОТО", None))
    rows = [
        (message_id, message_ts, 1, 1, text, label)
        for message_id, (message_ts, text, label) in enumerate(samples)
    ]
    messages_df = create_df(spark, rows, MEMBER_DIALOGS.ddl)
    predictions_df = predict_message_types(messages_df, ts("2024-01-01"))
    assert collect_row_multiset(predictions_df) == Counter(
        [(5, None, "text"), (6, "voice", "text"), (7, None, "image")]
    )
    with pytest.raises(ValueError, match="to learn from"):
        predict_message_types(messages_df, train_ts)


def test_message_classifier_supports_1000_classes(spark):
    messages_df = spark.range(6_000).selectExpr(
        "id AS message_id",
        "if(id < 5000, TIMESTAMP_NTZ '2023-01-01', TIMESTAMP_NTZ '2024-02-01') AS message_ts",
        "concat('about topic', id % 1000, ' and filler', id % 7) AS message",
        "concat('type', id % 1000) AS message_type",
    )
    assert (
        predict_message_types(messages_df, ts("2024-01-01"))
        .filter("predicted_type = message_type")
        .count()
        == 1000
    )


def test_segments_have_low_inertia_and_least_active_is_first(spark):
    results = np.array(insights.audience_segments(spark, data_dir("sf0.01")).collect())
    features = np.log1p(results[:, 1:4])
    segments = results[:, 4]
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    assert ((features - centroids[segments]) ** 2).sum() <= 0.3 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()
    assert centroids.sum(axis=1).argmin() == 0
    assert len(np.unique(results[:, 1:], axis=0)) == len(
        np.unique(results[:, 1:4], axis=0)
    )


def test_segments_cover_every_user_with_exact_counts(spark, awkward_dir):
    counts_sql = """
        SELECT id AS user_id,
            (SELECT count(DISTINCT group_id) FROM group_log WHERE user_id = id AND event = 'add') AS groups_joined,
            (SELECT count(message_group) FROM dialogs WHERE message_from = id) AS group_messages,
            (SELECT count(*) FROM dialogs WHERE message_from = id AND message_group IS NULL) AS direct_messages
        FROM (SELECT DISTINCT id FROM social_users)
    """
    segments_df = insights.audience_segments(spark, awkward_dir)
    assert_matches_sql(
        segments_df.filter("segment BETWEEN 0 AND 4").drop("segment"),
        counts_sql,
        awkward_dir,
    )


def test_identical_users_form_one_segment(spark):
    assert collect_row_multiset(
        audience_segments(network(spark, users=[1, 2])), "segment"
    ) == Counter([(0,), (0,)])

"""Predict whether a user will post in a group within a week of joining it."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultloom.functions.dates import timestamp_literal
from vaultloom.network.facts import (
    GROUP_USER_KEYS,
    WEEK_SECONDS,
    Network,
    deduplicate_users,
)
from vaultloom.operators.joins import skew_lookup_join
from vaultloom.operators.quality import value_counts
from vaultloom.sources.scratch import materialize_and_measure

_OLDEST_PLAUSIBLE_AGE = 100


def predict_write_propensity(network: Network, train_before: datetime) -> DataFrame:
    """Fit a logistic regression on group joins before ``train_before`` and return a ``score`` for all later ones.

    The features have low cardinality, so training runs on their distinct combinations, weighted by frequency.
    This keeps the cost per iteration independent of the number of group joins.
    """
    is_training = F.col("joined_at") < timestamp_literal(train_before)
    examples, metrics = materialize_and_measure(
        build_join_features(network),
        base_rate=F.avg(F.when(is_training, F.col("wrote_7d").cast("int"))),
    )
    inference_df = examples.filter(~is_training)
    base_rate = metrics["base_rate"]
    if base_rate in (None, 0, 1):
        return inference_df.select(
            *GROUP_USER_KEYS,
            "wrote_7d",
            F.lit(0.5 if base_rate is None else base_rate).alias("score"),
        )

    ml_columns = {
        "features": array_to_vector(F.col("features")),
        "label": F.col("wrote_7d").cast("double"),
    }
    train_df = value_counts(
        examples.filter(is_training), "features", "wrote_7d"
    ).withColumns(ml_columns)
    model = LogisticRegression(
        weightCol="row_count", regParam=0.001, maxIter=30, tol=1e-4
    ).fit(train_df)
    terms = [
        F.col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients.toArray())
    ]
    log_odds = sum(terms, F.lit(model.intercept))
    return inference_df.select(
        *GROUP_USER_KEYS, "wrote_7d", (1 / (1 + F.exp(-log_odds))).alias("score")
    )


def build_join_features(network: Network) -> DataFrame:
    """Return each group join with its ``wrote_7d`` label and an array of point-in-time ``features``."""
    joins = network.with_first_post(network.invited_joins()).withColumn(
        "day", F.col("joined_at").cast("date")
    )
    plausible_age = F.when(F.col("age").between(0, _OLDEST_PLAUSIBLE_AGE), F.col("age"))
    ages = deduplicate_users(network.users).select(
        F.col("id").alias("user_id"), plausible_age.alias("age")
    )
    privacy = network.groups.groupBy(F.col("id").alias("group_id")).agg(
        F.bool_or("is_private").alias("is_private")
    )
    enriched_df = skew_lookup_join(
        skew_lookup_join(joins, ages, "user_id"), privacy, "group_id"
    )
    enriched_df = skew_lookup_join(
        enriched_df, _cumulative_prior_activity(network), ["user_id", "day"]
    )

    features = [
        F.col("inviter_id").isNotNull(),
        F.col("is_private"),
        F.col("is_private").isNull(),
        F.floor(F.col("age") / 5),
        F.col("age").isNull(),
        _log2_bucket("earlier_joins"),
        _log2_bucket("earlier_messages"),
    ]
    return enriched_df.select(
        *GROUP_USER_KEYS,
        "joined_at",
        F.coalesce(F.col("delay_seconds") < WEEK_SECONDS, F.lit(False)).alias(
            "wrote_7d"
        ),
        F.array(
            [F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features]
        ).alias("features"),
    )


def _cumulative_prior_activity(network: Network) -> DataFrame:
    """For each user and active day, count the user's group joins and messages over all preceding days."""
    adds = network.adds().select(
        "user_id", F.col("event_datetime").cast("date"), F.lit(True)
    )
    messages = network.dialogs.select(
        "message_from", F.col("message_ts").cast("date"), F.lit(False)
    )
    activity = adds.union(messages).toDF("user_id", "day", "is_join").dropna()
    daily_counts = activity.groupBy("user_id", "day").agg(
        F.count_if("is_join").alias("joins"),
        F.count_if(~F.col("is_join")).alias("messages"),
    )
    prior_days_window = (
        Window.partitionBy("user_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_totals = [
        F.sum(name).over(prior_days_window).alias(f"earlier_{name}")
        for name in ("joins", "messages")
    ]
    return daily_counts.select("user_id", "day", *running_totals)


def _log2_bucket(column: str) -> Column:
    return F.floor(F.log2(F.col(column) + 1))

"""Predict a message's type from its text using naive Bayes over discriminative words.

The model is a table with one row per observed (word, type) pair, and inference is a join against that table.
Neither words nor types are collected to the driver, so their cardinality is not limited.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultloom.functions.dates import timestamp_literal
from vaultloom.operators.joins import skew_lookup_join
from vaultloom.operators.quality import value_counts
from vaultloom.sources.scratch import materialize, materialize_and_measure

# Matches a word in any script, or a single symbol such as an emoji.
_TOKEN_PATTERN = r"[\p{L}\p{N}]+|\p{So}"
# Pseudocount per word, distributed according to the class priors, so that rare words are not overweighted.
_SMOOTHING = 2
# Log odds are summed as fixed-point integers, so identical texts get identical scores regardless of summation order.
_FIXED_POINT_SCALE = 10**6


def predict_message_types(messages: DataFrame, train_before: datetime) -> DataFrame:
    """Train on labeled messages before ``train_before`` and return a ``predicted_type`` for all other messages.

    Evidence is never negative, so only types associated with a message's words can outscore the majority class.
    A message with no discriminative words falls back to the majority class.
    """
    is_training = F.col("message_type").isNotNull() & (
        F.col("message_ts") < timestamp_literal(train_before)
    )
    train_df = messages.filter(is_training).select(
        "message", F.col("message_type").alias("type")
    )
    type_counts, metrics = materialize_and_measure(
        value_counts(train_df, "type"),
        types=F.count("*"),
        messages=F.sum("row_count"),
        most=F.max("row_count"),
        commonest=F.max(F.struct("row_count", "type"))["type"],
    )
    if not metrics["types"]:
        raise ValueError(
            f"there are no typed messages before {train_before} to learn from"
        )
    priors = type_counts.select(
        "type", (F.col("row_count") / metrics["messages"]).alias("share")
    )
    labeled_words = train_df.select("type", F.explode(_words()).alias("word"))
    model = materialize(_compute_word_evidence(labeled_words, priors, metrics["types"]))

    inference_df = messages.filter(~is_training).select(
        "message_id", "message_type", F.explode_outer(_words()).alias("word")
    )
    grouped = skew_lookup_join(inference_df, model, "word", "left").groupBy(
        "message_id", "message_type", "type", "share"
    )
    scores = grouped.agg(
        (F.sum("evidence") + _to_fixed_point(F.log("share"))).alias("points")
    )
    majority_class = F.struct(
        _to_fixed_point(F.log(F.lit(metrics["most"] / metrics["messages"]))).alias(
            "points"
        ),
        F.lit(metrics["commonest"]).alias("type"),
    )
    best_class = F.greatest(F.max(F.struct("points", "type")), majority_class)
    return scores.groupBy("message_id", "message_type").agg(
        best_class["type"].alias("predicted_type")
    )


def _words() -> Column:
    """Tokenize the full message into distinct lowercase words."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower("message"), F.lit(_TOKEN_PATTERN), 0)
    )


def _to_fixed_point(log_odds: Column) -> Column:
    return (log_odds * _FIXED_POINT_SCALE).cast("bigint")


def _compute_word_evidence(
    words: DataFrame, priors: DataFrame, num_types: int
) -> DataFrame:
    """Compute per-type ``evidence`` for words whose type distribution differs from ``priors`` by more than chance.

    Under independence, a word's expected G statistic is ``num_types - 1``, or less if the word is too rare to have
    occurred with every type. Its evidence is scaled by the fraction of the statistic above that expectation, so
    that the many uninformative words do not outweigh the few informative ones.
    """
    pairs = materialize(
        skew_lookup_join(value_counts(words, "word", "type"), priors, "type")
    )
    n = F.col("row_count")
    prior = F.col("share")
    word_count = F.sum("row_count")
    g_statistic = 2 * (F.sum(n * F.log(n / prior)) - word_count * F.log(word_count))
    expected_g = F.least(
        F.lit(max(num_types - 1, 1)), 2 * word_count * F.log1p(num_types / word_count)
    )
    selected = (
        pairs.groupBy("word")
        .agg(g_statistic.alias("g"), expected_g.alias("by_chance"))
        .filter("g > by_chance")
    )
    evidence = F.log1p(n / (_SMOOTHING * prior)) * (1 - F.col("by_chance") / F.col("g"))
    return skew_lookup_join(pairs, selected, "word").select(
        "word", "type", "share", _to_fixed_point(evidence).alias("evidence")
    )

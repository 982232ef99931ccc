"""Audience overlap and demographics marts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.functions.dates import day_start, shift_months, timestamp_literal
from vaultloom.network.facts import GROUP_USER_KEYS, Network
from vaultloom.operators.overlap import find_overlapping_sets, find_similar_sets
from vaultloom.operators.quality import value_counts


def group_overlap(network: Network, min_shared: int = 3) -> DataFrame:
    """Return the group pairs with at least ``min_shared`` joiners in common."""
    pairs = find_overlapping_sets(_get_audience_sets(network), min_shared)
    return pairs.select("set_a", "set_b", "shared", "size_a", "size_b", "jaccard").toDF(
        "group_a", "group_b", "shared_joiners", "joiners_a", "joiners_b", "jaccard"
    )


def similar_groups(
    network: Network, min_jaccard: float = 0.5, min_joiners: int = 5
) -> DataFrame:
    """Return the group pairs whose joiner sets meet the Jaccard similarity threshold, with no false negatives."""
    pairs = find_similar_sets(
        _get_audience_sets(network), min_jaccard, min_size=min_joiners
    )
    return pairs.select("set_a", "set_b", "jaccard").toDF(
        "group_a", "group_b", "jaccard"
    )


def _get_audience_sets(network: Network) -> DataFrame:
    return network.joiners().select(*GROUP_USER_KEYS).toDF("set_id", "element")


def messages_by_demographic(
    members: DataFrame, dialogs: DataFrame, as_of: datetime, years: int = 3
) -> DataFrame:
    """Count messages by sender gender and age, starting at midnight ``years`` years before ``as_of``."""
    start_ts = shift_months(day_start(timestamp_literal(as_of)), F.lit(-12 * years))
    sender_counts = value_counts(
        dialogs.filter(F.col("message_ts") >= start_ts), "message_from"
    )
    senders = sender_counts.join(members, F.col("message_from") == F.col("id"))
    return senders.groupBy("gender", "age").agg(F.sum("row_count").alias("sent"))

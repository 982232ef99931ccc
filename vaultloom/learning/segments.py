"""Segment users by their group join and message counts."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.network.facts import Network
from vaultloom.operators.quality import value_counts
from vaultloom.sources.scratch import materialize_and_measure

_COUNT_COLUMNS = ["groups_joined", "group_messages", "direct_messages"]


def audience_segments(
    network: Network, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster users with k-means on their log-scaled activity counts. Segment 0 is the least active.

    Most users share the same few small counts, so training runs on the distinct feature vectors, weighted by
    the number of users with each vector.
    """
    counts = F.struct(*_COUNT_COLUMNS)
    activity, metrics = materialize_and_measure(
        user_activity(network), users_differ=F.min(counts) != F.max(counts)
    )
    if not metrics["users_differ"]:
        return activity.withColumn("segment", F.lit(0))

    features = array_to_vector(F.array([F.log1p(column) for column in _COUNT_COLUMNS]))
    train_df = value_counts(activity, *_COUNT_COLUMNS).withColumn("features", features)
    model = KMeans(k=num_segments, weightCol="row_count", seed=seed, tol=1e-2).fit(
        train_df
    )

    activity_levels = [float(center.sum()) for center in model.clusterCenters()]
    clusters_by_activity = sorted(
        range(len(activity_levels)), key=activity_levels.__getitem__
    )
    segment = F.array_position(F.lit(clusters_by_activity), F.col("prediction")) - 1
    clustered = model.transform(activity.withColumn("features", features))
    return clustered.select(
        "user_id", *_COUNT_COLUMNS, segment.cast("int").alias("segment")
    )


def user_activity(network: Network) -> DataFrame:
    """Count the groups joined, group messages sent and direct messages sent for every user."""
    join_counts = (
        network.adds()
        .groupBy("user_id")
        .agg(F.count_distinct("group_id").alias("groups_joined"))
    )
    sent_counts = network.dialogs.groupBy(F.col("message_from").alias("user_id")).agg(
        F.count("message_group").alias("group_messages"),
        F.count_if(F.col("message_group").isNull()).alias("direct_messages"),
    )
    return (
        network.user_ids()
        .join(join_counts, "user_id", "left")
        .join(sent_counts, "user_id", "left")
        .fillna(0, _COUNT_COLUMNS)
    )

"""Recommend groups to each user.

Alternating least squares (ALS) learns latent factors for every user from all group joins. Users are clustered into
segments by their factors, and each user is recommended the most popular groups in their segment. No group-group or
user-group cross join is needed, so the cost scales with the number of group joins.

Spark chooses broadcast joins by file size, where a million users take only a few megabytes, and ignores rows added
by an explode. Every join on per-user rows therefore sets its strategy explicitly to keep those rows off the driver.
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultloom.network.facts import GROUP_USER_KEYS
from vaultloom.operators.frames import repartition_by_row_count
from vaultloom.operators.joins import skew_lookup_join
from vaultloom.operators.quality import value_counts
from vaultloom.operators.ranking import rank_descending
from vaultloom.sources.scratch import materialize, materialize_and_measure

_GLOBAL_SEGMENT = -1
_ID_INDEX_BUCKETS = 1024
_RANKS_PER_CHUNK = 10_000
_BROADCAST_TOP_RANKS = 32


def recommend_groups(
    joins: DataFrame, top_k: int = 5, num_factors: int = 24
) -> DataFrame:
    """For each user in the deduplicated ``joins``, return the top groups they have not joined, ranked by ``rec_rank``.

    The ``score`` is the number of users in the same segment who joined the group, plus a fraction that increases with
    the group's global popularity. A user whose segment has too few candidate groups therefore still gets a full list.
    """
    joins, join_metrics = materialize_and_measure(
        joins.select(*GROUP_USER_KEYS), joins=F.count("*")
    )
    users, user_metrics = materialize_and_measure(
        _assign_segments(joins, num_factors), users=F.count("*")
    )
    popularity = value_counts(joins, "group_id").select(
        "group_id",
        (
            (F.col("row_count") + _hash_fraction("group_id"))
            / (join_metrics["joins"] + 1)
        ).alias("popularity"),
    )
    segmented = skew_lookup_join(
        joins, users.select("user_id", "segment").hint("merge"), "user_id"
    )
    segment_scores = skew_lookup_join(
        value_counts(segmented, "segment", "group_id"),
        popularity.hint("merge"),
        "group_id",
    )
    segment_scores = segment_scores.selectExpr(
        "segment", "group_id", "row_count + popularity AS score"
    )
    global_scores = popularity.selectExpr(
        f"{_GLOBAL_SEGMENT} AS segment", "group_id", "popularity AS score"
    )
    rankings = segment_scores.withColumn("place", _rank("segment")).unionByName(
        rank_descending(global_scores, "score", "place")
    )

    recs = _join_ranked_groups(
        _candidate_ranks(users, top_k), materialize(rankings)
    ).select(*GROUP_USER_KEYS, "score")
    recs = repartition_by_row_count(
        recs,
        2 * (join_metrics["joins"] + top_k * user_metrics["users"]),
        *GROUP_USER_KEYS,
    )
    unseen = (
        recs.groupBy(*GROUP_USER_KEYS)
        .agg(F.max("score").alias("score"))
        .join(joins.hint("merge"), GROUP_USER_KEYS, "anti")
    )
    ranked = unseen.select(
        "user_id", _rank("user_id").alias("rec_rank"), "group_id", "score"
    )
    return ranked.filter(F.col("rec_rank") <= top_k)


def _assign_segments(joins: DataFrame, num_factors: int) -> DataFrame:
    """Return each ``user_id`` with its ``segment`` and number of group joins (``row_count``)."""
    users, metrics = materialize_and_measure(
        _index_ids(joins, "user_id", "user"), users=F.count("*")
    )
    num_segments = math.isqrt(metrics["users"])
    if num_segments < 2:
        return users.select("user_id", "row_count", F.lit(0).alias("segment"))
    groups = _index_ids(joins, "group_id", "item").drop("row_count")
    ratings = skew_lookup_join(
        skew_lookup_join(joins, users.hint("merge"), "user_id"), groups, "group_id"
    )

    num_blocks = joins.sparkSession.sparkContext.defaultParallelism
    als = ALS(
        rank=num_factors, maxIter=5, regParam=0.1, implicitPrefs=True, alpha=10, seed=1
    ).setNumBlocks(num_blocks)
    user_factors = als.fit(
        materialize(ratings.selectExpr("user", "item", "1 AS rating"))
    ).userFactors
    user_vectors = materialize(
        user_factors.select(
            F.col("id").alias("user"), array_to_vector("features").alias("taste")
        )
    )
    normalized = Normalizer(inputCol="taste", outputCol="features").transform(
        user_vectors
    )
    kmeans_model = KMeans(
        k=num_segments, maxIter=10, seed=1, predictionCol="segment"
    ).fit(normalized)
    return (
        users.hint("merge")
        .join(kmeans_model.transform(normalized), "user")
        .select("user_id", "row_count", "segment")
    )


def _index_ids(joins: DataFrame, id_column: str, index_column: str) -> DataFrame:
    """Return each id with its ``row_count`` and a small unique index, since ALS only accepts 32-bit ids."""
    bucket = F.pmod(F.xxhash64(id_column), F.lit(_ID_INDEX_BUCKETS))
    index = (
        F.row_number().over(Window.partitionBy(bucket).orderBy(id_column))
        * _ID_INDEX_BUCKETS
        + bucket
    )
    return value_counts(joins, id_column).withColumn(index_column, index.cast("int"))


def _candidate_ranks(users: DataFrame, top_k: int) -> DataFrame:
    """Generate enough segment and global ranks per user that ``top_k`` remain after excluding already joined groups."""
    # Generate ranks in chunks to bound the array size for users who joined millions of groups.
    return (
        users.withColumn(
            "segment", F.explode(F.array("segment", F.lit(_GLOBAL_SEGMENT)))
        )
        .withColumn("last", F.col("row_count") + top_k)
        .withColumn(
            "first", F.explode(F.sequence(F.lit(1), "last", F.lit(_RANKS_PER_CHUNK)))
        )
        .withColumn(
            "place",
            F.explode(
                F.sequence(
                    "first", F.least("last", F.col("first") + _RANKS_PER_CHUNK - 1)
                )
            ),
        )
    )


def _join_ranked_groups(candidates: DataFrame, rankings: DataFrame) -> DataFrame:
    """Join each candidate (``segment``, ``place``) to the group at that rank.

    Every user looks up the top ranks, so those few entries are broadcast. The remaining ranks use a shuffle join.
    """
    join_keys = ["segment", "place"]
    is_top = F.col("place") <= _BROADCAST_TOP_RANKS
    top_df = candidates.filter(is_top).join(
        F.broadcast(rankings.filter(is_top)), join_keys
    )
    return top_df.unionByName(
        skew_lookup_join(
            candidates.filter(~is_top),
            rankings.filter(~is_top).hint("merge"),
            join_keys,
        )
    )


def _hash_fraction(column: str) -> Column:
    """Hash each value to a number in [0, 1) for deterministic tie-breaking."""
    return F.pmod(F.xxhash64(column), F.lit(2**30)) / 2**30


def _rank(partition_column: str) -> Column:
    return F.row_number().over(
        Window.partitionBy(partition_column).orderBy(F.desc("score"), "group_id")
    )

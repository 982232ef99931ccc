"""Exact set similarity joins using prefix filtering.

Two sets that share at least k elements must share one outside the k - 1 most frequent elements of
either. Those form a set's suffix and never generate candidate pairs, so an element that is in nearly every
set does not make the join quadratic. Suffixes are only looked up to complete a candidate's overlap count.
See Chaudhuri, Ganti and Kaushik, "A Primitive Operator for Similarity Joins in Data Cleaning" (2006).

Inputs are distinct (``set_id``, ``element``) rows. Results have one row per pair, with ``set_a`` less than
``set_b``, and the columns ``shared``, ``size_a``, ``size_b`` and ``jaccard``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultloom.operators.joins import skew_lookup_join
from vaultloom.operators.quality import value_counts
from vaultloom.sources.scratch import materialize

TILE_SIDE = 256

# Prevents floating-point error from pushing a whole-number product, such as 0.1 * 30, up to the next integer.
_FLOAT_TOLERANCE = 1e-9


def find_overlapping_sets(
    members: DataFrame, min_overlap: int, *, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Return the pairs of sets with at least ``min_overlap`` elements in common."""
    return _compute_overlaps(
        members,
        min_overlap,
        lambda size: F.lit(min_overlap),
        F.lit(min_overlap),
        tile_side,
    )


def find_similar_sets(
    members: DataFrame,
    min_jaccard: float,
    *,
    min_size: int = 1,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Return the pairs of sets with at least ``min_size`` elements each and a Jaccard index of at least ``min_jaccard``."""
    threshold = min_jaccard * (1 - _FLOAT_TOLERANCE)
    min_overlap = (F.col("size_a") + F.col("size_b")) * (threshold / (1 + threshold))
    pairs = _compute_overlaps(
        members, min_size, lambda size: size * threshold, min_overlap, tile_side
    )
    return pairs.filter(F.col("jaccard") >= min_jaccard)


def _compute_overlaps(
    members: DataFrame,
    min_size: int,
    min_overlap_for_size: Callable[[Column], Column],
    min_overlap: Column,
    tile_side: int,
) -> DataFrame:
    members = materialize(
        _with_prefix_cutoffs(materialize(members), min_size, min_overlap_for_size)
    )
    in_suffix = F.col("spread") > F.col("cutoff")
    a_has_lower_cutoff = F.col("cutoff_a") <= F.col("cutoff_b")

    def get_lower_set_column(column: str) -> Column:
        return F.when(a_has_lower_cutoff, F.col(f"{column}_a")).otherwise(
            F.col(f"{column}_b")
        )

    # Any shared element missed by the prefix join is in the suffix of the set with the lower cutoff.
    max_overlap = F.least(
        F.col("shared") + get_lower_set_column("tail"), "size_a", "size_b"
    )
    candidates = _count_prefix_overlaps(members.filter(~in_suffix), tile_side).filter(
        max_overlap >= min_overlap
    )
    pair_columns = ["set_a", "set_b", "size_a", "size_b"]
    higher_set_id = F.when(a_has_lower_cutoff, F.col("set_b")).otherwise(F.col("set_a"))
    ordered_pairs = candidates.select(
        *pair_columns,
        get_lower_set_column("set").alias("lower"),
        higher_set_id.alias("set_id"),
    )
    suffixes = members.filter(in_suffix).select(
        F.col("set_id").alias("lower"), "element"
    )
    suffix_matches = skew_lookup_join(ordered_pairs, suffixes, "lower")
    suffix_matches = skew_lookup_join(
        suffix_matches,
        members.select("set_id", "element"),
        ["set_id", "element"],
        "semi",
    )

    return (
        candidates.select(*pair_columns, "shared")
        .unionByName(suffix_matches.select(*pair_columns, F.lit(1).alias("shared")))
        .groupBy(*pair_columns)
        .agg(F.sum("shared").alias("shared"))
        .filter(F.col("shared") >= min_overlap)
        .withColumn(
            "jaccard",
            F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared")),
        )
    )


def _with_prefix_cutoffs(
    members: DataFrame, min_size: int, min_overlap_for_size: Callable[[Column], Column]
) -> DataFrame:
    """Add each element's frequency (``spread``) and its set's ``size``, ``cutoff`` and suffix length (``tail``).

    The suffix holds the elements with a frequency above the cutoff. It is computed from a frequency histogram, so a
    large set is never sorted in one task. Elements that occur in only one set are dropped, as they cannot match.
    """
    members = skew_lookup_join(
        members,
        value_counts(members, "element").withColumnRenamed("row_count", "spread"),
        "element",
    )
    set_window = Window.partitionBy("set_id")
    suffix_length = F.sum("row_count").over(
        set_window.orderBy(F.desc("spread"))
    ) - F.col("row_count")
    cutoffs = (
        value_counts(members, "set_id", "spread")
        .withColumns(
            {"tail": suffix_length, "size": F.sum("row_count").over(set_window)}
        )
        .filter(
            (F.col("size") >= min_size)
            & (F.col("tail") < min_overlap_for_size(F.col("size")))
        )
        .groupBy("set_id", "size")
        .agg(F.min("spread").alias("cutoff"), F.max("tail").alias("tail"))
    )
    return skew_lookup_join(members.filter(F.col("spread") > 1), cutoffs, "set_id")


def _count_prefix_overlaps(prefixes: DataFrame, tile_side: int) -> DataFrame:
    """Count the prefix elements shared by each pair of sets.

    The sets containing an element are salted into buckets and each pair of buckets is joined separately, so
    that no task gets more than about ``tile_side`` squared pairs from one join key.
    """
    num_buckets = F.ceil(F.col("spread") / tile_side)
    stat_columns = ("size", "cutoff", "tail")

    def build_salted_side(side: str, other_side: str) -> DataFrame:
        return prefixes.select(
            "element",
            F.pmod(F.xxhash64("set_id"), num_buckets).alias(f"lane_{side}"),
            F.explode(F.sequence(F.lit(0), num_buckets - 1)).alias(
                f"lane_{other_side}"
            ),
            F.col("set_id").alias(f"set_{side}"),
            *[F.col(column).alias(f"{column}_{side}") for column in stat_columns],
        )

    matches = (
        build_salted_side("a", "b")
        .join(build_salted_side("b", "a"), ["element", "lane_a", "lane_b"])
        .filter("set_a < set_b")
    )
    group_columns = [
        f"{column}_{side}" for column in ("set", *stat_columns) for side in "ab"
    ]
    return matches.groupBy(*group_columns).agg(F.count("*").alias("shared"))

"""Lookups and membership tests whose left side may be skewed. Use a plain ``join`` for anything else.

Adaptive execution splits a skewed partition only if both sides of a join come directly from a shuffle.
A side that was just aggregated on the join key does not: Spark reuses its partitioning, so a single
task processes the skewed key. The joins in this module prevent that. None forces a broadcast; Spark
chooses one when the right side turns out to be small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.operators.narrowing import prefilter_by_keys
from vaultloom.sources.scratch import materialize_and_measure


def skew_lookup_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` table with few rows per key. ``how`` is inner, left, semi or anti."""
    key_aliases = {
        key: f"_lookup_{key}" for key in ([on] if isinstance(on, str) else on)
    }
    condition = " AND ".join(
        f"{_force_shuffle_expr(key)} = {_force_shuffle_expr(alias)}"
        for key, alias in key_aliases.items()
    )
    # The optimizer cannot infer not-null filters from this condition, so add them explicitly.
    keys_not_null = " AND ".join(f"`{key}` IS NOT NULL" for key in key_aliases)
    rows = rows.filter(keys_not_null) if how in ("inner", "semi") else rows
    joined = rows.join(
        lookup.filter(keys_not_null).withColumnsRenamed(key_aliases),
        F.expr(condition),
        how,
    )
    return joined if how in ("semi", "anti") else joined.drop(*key_aliases.values())


def _force_shuffle_expr(key: str) -> str:
    """Wrap ``key`` in a no-op expression that matches no existing partitioning, forcing a shuffle."""
    return f"greatest(`{key}`, `{key}`)"


def distinct_ids(rows: DataFrame, column: str, alias: str) -> DataFrame:
    """Return the distinct non-null values of ``column`` in a column named ``alias``."""
    return (
        rows.filter(F.col(column).isNotNull())
        .select(F.col(column).alias(alias))
        .distinct()
    )


def keep_known(rows: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``column`` matches a ``key`` in ``parent``."""
    return skew_lookup_join(
        rows.filter(F.col(column).isNotNull()),
        distinct_ids(parent, key, column),
        column,
        "semi",
    )


def keep_unknown(
    rows: DataFrame, column: str, parent: DataFrame, key: str
) -> DataFrame:
    """Return the rows whose ``column`` is null or has no matching ``key`` in ``parent``."""
    return skew_lookup_join(rows, distinct_ids(parent, key, column), column, "anti")


def flag_existing_keys(
    rows: DataFrame, column: str, parent: DataFrame, key: str, flag_column: str
) -> DataFrame:
    """Add a boolean ``flag_column`` indicating whether ``column`` matches a ``key`` in ``parent``."""
    parent_keys = distinct_ids(parent, key, column).withColumn(flag_column, F.lit(True))
    return skew_lookup_join(rows, parent_keys, column, "left").withColumn(
        flag_column, F.col(flag_column).isNotNull()
    )


def find_new_rows(
    rows: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    nullable: Sequence[str] = (),
    *,
    repeats: bool = False,
) -> DataFrame:
    """Anti join already distinct ``rows`` against ``stored`` on ``keys`` and, with null-safe equality, on ``nullable``.

    Set ``repeats`` if ``stored`` may contain many duplicates, to deduplicate it before the shuffle.
    """
    columns = [*keys, *nullable]
    stored_keys = prefilter_by_keys(stored, rows, columns).selectExpr(
        *[f"`{column}` AS `_stored_{column}`" for column in columns]
    )
    conditions = [
        f"`{column}` {'<=>' if column in nullable else '='} `_stored_{column}`"
        for column in columns
    ]
    return rows.join(
        stored_keys.distinct() if repeats else stored_keys,
        F.expr(" AND ".join(conditions)),
        "anti",
    )


def find_new_rows_bucketed(
    rows: DataFrame, stored: DataFrame, bucket_key: str, keys: Sequence[str]
) -> DataFrame:
    """Like ``find_new_rows``, but avoids shuffling a ``stored`` table bucketed by ``bucket_key``, a hash of ``keys``."""
    stored_keys = prefilter_by_keys(stored, rows, keys).selectExpr(
        *[f"`{key}` AS `_stored_{key}`" for key in (bucket_key, *keys)]
    )
    # Equality predicates would become join keys, and Spark would require both sides to be partitioned on all of them.
    conditions = [
        f"`{key}` >= `_stored_{key}` AND `{key}` <= `_stored_{key}`" for key in keys
    ]
    return rows.join(
        stored_keys,
        F.expr(" AND ".join([f"`{bucket_key}` = `_stored_{bucket_key}`", *conditions])),
        "anti",
    )


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = 1000
) -> DataFrame:
    """Inner join with salting, so that a key with many rows on both sides is spread over many tasks.

    Adaptive execution detects skew by input size, so it misses a join whose output explodes. Each side of a skewed
    key is salted into buckets of about ``tile_rows`` rows, and each pair of buckets (a tile) is joined separately.
    """
    tagged_keys = left.select(*keys, F.lit(0).alias("side")).union(
        right.select(*keys, F.lit(1))
    )
    salt_counts = [
        F.ceil(F.count_if(F.col("side") == side) / tile_rows).alias(f"_strips_{side}")
        for side in (0, 1)
    ]
    skewed_keys, metrics = materialize_and_measure(
        tagged_keys.groupBy(*keys)
        .agg(*salt_counts)
        .filter("_strips_0 * _strips_1 > 1"),
        keys=F.count("*"),
    )
    if not metrics["keys"]:
        return left.join(right, list(keys))

    salted_keys = [*keys, "_strip_0", "_strip_1"]
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def add_salt(rows: DataFrame, side: int, other_side: int) -> DataFrame:
        with_counts = skew_lookup_join(rows, skewed_keys, keys, "left").fillna(
            1, ["_strips_0", "_strips_1"]
        )
        salted = with_counts.withColumn(
            f"_strip_{side}", F.pmod(F.xxhash64(*rows.columns), f"_strips_{side}")
        )
        replicated = salted.withColumn(
            f"_strip_{other_side}",
            F.expr(f"explode(sequence(0, _strips_{other_side} - 1))"),
        )
        return replicated.drop("_strips_0", "_strips_1").repartition(
            num_partitions, *salted_keys
        )

    return (
        add_salt(left, 0, 1)
        .hint("merge")
        .join(add_salt(right, 1, 0), salted_keys)
        .drop("_strip_0", "_strip_1")
    )


def not_in(
    rows: DataFrame, column: str, values: DataFrame, value_column: str
) -> DataFrame:
    """Filter ``rows`` with SQL ``column NOT IN (values)`` semantics, for ``values`` of any size.

    Returns all rows if ``values`` is empty and no rows if it contains a null. Spark's built-in operator always
    broadcasts ``values``; this checks for those two cases in one scan and otherwise uses an anti join.
    """
    total_count, non_null_count = values.agg(
        F.count("*"), F.count(value_column)
    ).first()
    if total_count == 0:
        return rows
    if non_null_count < total_count:
        return rows.filter(F.lit(False))
    return keep_unknown(
        rows.filter(F.col(column).isNotNull()), column, values, value_column
    )

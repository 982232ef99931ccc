"""Upserts in two steps: detect the changes, then apply them.

Only target rows whose keys appear in the increment are compared with it. When the increment is small, the
target is therefore scanned but never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultloom.operators.joins import skew_lookup_join
from vaultloom.operators.narrowing import prefilter_by_keys


def split_conflicts(
    increment: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``increment`` into deduplicated rows for keys whose rows are identical, and all rows of conflicting keys."""
    row_struct = F.struct(*increment.columns)
    min_max_rows = increment.groupBy(*keys).agg(
        F.min(row_struct).alias("_least"), F.max(row_struct).alias("_greatest")
    )
    all_identical = F.col("_least").eqNullSafe(F.col("_greatest"))
    conflicts = skew_lookup_join(
        increment, min_max_rows.filter(~all_identical).select(*keys), keys, "semi"
    )
    return min_max_rows.filter(all_identical).select("_least.*"), conflicts


def find_changes(
    target: DataFrame,
    increment: DataFrame,
    keys: Sequence[str],
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Return the rows of ``increment`` (one per key) that would change ``target``, with a ``merge_action`` column.

    A row is 'inserted' if its key is new and 'updated' if a value differs. As with SQL's ``<>``, changes
    to or from null are not detected unless ``null_safe`` is set.
    """
    value_columns = [column for column in target.columns if column not in keys]
    if null_safe:
        has_changed = ~F.struct(*value_columns).eqNullSafe(F.col("_before"))
    else:
        has_changed = reduce(
            or_, [F.col(column) != F.col("_before")[column] for column in value_columns]
        )
    return _classify_changes(
        _join_target_values(increment, target, keys, value_columns), has_changed
    )


def find_changes_in_order(
    target: DataFrame, increments: DataFrame, keys: Sequence[str], order_column: str
) -> DataFrame:
    """Compute, in a single pass, the changes that sequential null-safe merges of several increments would make.

    ``increments`` has one row per key and ``order_column``. A merge overwrites all of a key's values, so each
    row only needs to be compared with the previous one, and the first with the target.
    """
    value_columns = [column for column in target.columns if column not in keys]
    previous_values = F.lag(F.struct(*value_columns)).over(
        Window.partitionBy(*keys).orderBy(order_column)
    )
    joined = _join_target_values(increments, target, keys, value_columns)
    joined = joined.withColumn("_before", F.coalesce(previous_values, "_before"))
    return _classify_changes(
        joined, ~F.struct(*value_columns).eqNullSafe(F.col("_before"))
    )


def apply_changes(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``target`` with ``changes`` (one row per key) upserted."""
    return target.join(changes, list(keys), "anti").unionByName(
        changes.select(*target.columns)
    )


def _join_target_values(
    increment: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    value_columns: list[str],
) -> DataFrame:
    filtered_target = prefilter_by_keys(target, increment, keys)
    return increment.join(
        filtered_target.select(*keys, F.struct(*value_columns).alias("_before")),
        list(keys),
        "left",
    )


def _classify_changes(joined: DataFrame, has_changed: Column) -> DataFrame:
    action = F.when(F.col("_before").isNull(), "inserted").when(has_changed, "updated")
    return (
        joined.withColumn("merge_action", action)
        .filter(F.col("merge_action").isNotNull())
        .drop("_before")
    )

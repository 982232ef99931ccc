"""Top-k and global ranking without sorting the whole table in a single task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from vaultloom.operators.joins import skew_lookup_join
from vaultloom.operators.quality import value_counts

_BANDS_PER_DOUBLING = 64
_SMALLEST_DOUBLE_EXPONENT = -1075


def top_k(df: DataFrame, k: int, *order_by: Column | str) -> DataFrame:
    """Return the first ``k`` rows by ``order_by``, numbered from 1 in ``sort_pos``. Each task keeps only its top k."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn("sort_pos", F.row_number().over(Window.orderBy(*order_by)))
    )


def rank_descending(df: DataFrame, column: str, rank_column: str) -> DataFrame:
    """Add ``rank_column``: 1 plus the number of rows with a greater finite ``column``, or null for a null value.

    Distinct values are ranked in parallel within logarithmic buckets. Only the bucket totals are summed
    in a single partition, and the range of a double allows fewer than 300,000 buckets.
    """
    value = F.col(column)
    magnitude = F.coalesce(F.log2(F.abs(value)) - _SMALLEST_DOUBLE_EXPONENT, F.lit(0))
    bucket = F.floor(F.signum(value) * magnitude * _BANDS_PER_DOUBLING)
    counts = value_counts(df.filter(value.isNotNull()), column).withColumn(
        "_band", bucket
    )

    def count_preceding_rows(window: WindowSpec) -> Column:
        return F.sum("row_count").over(window) - F.col("row_count")

    bucket_totals = counts.groupBy("_band").agg(F.sum("row_count").alias("row_count"))
    offsets = bucket_totals.select(
        "_band", count_preceding_rows(Window.orderBy(F.desc("_band"))).alias("_offset")
    )
    local_offset = count_preceding_rows(
        Window.partitionBy("_band").orderBy(value.desc())
    )
    ranks = counts.join(F.broadcast(offsets), "_band").select(
        column, (F.col("_offset") + local_offset + 1).alias(rank_column)
    )
    return skew_lookup_join(df, ranks, column, "left")

"""As-of joins that match each row to the preceding or following event with the same key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultloom.operators.joins import skew_lookup_join
from vaultloom.operators.quality import value_counts
from vaultloom.sources.scratch import materialize_and_measure

ROWS_PER_WINDOW = 100_000


def asof_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    *,
    time: str,
    value: str,
    forward: bool = False,
    rows_per_window: int = ROWS_PER_WINDOW,
) -> DataFrame:
    """Add the ``value`` of the latest event with the same key at or before each row's ``time``, or null if none.

    With ``forward``, use the earliest event at or after that time. If several events share a timestamp, the
    greatest value is used. Keys, times and values must not be null.

    Rows and events are unioned into one sorted timeline per key, and values are filled along it. A key with more
    than ``rows_per_window`` rows is treated as skewed: its timeline is deduplicated by timestamp and partitioned
    by hour, and each hour is seeded with the value carried over from the hours before it in fill order.
    """
    sort_order = F.desc_nulls_first if forward else F.asc_nulls_first
    is_event = F.col(value).isNotNull()

    def last_non_null(
        partition_columns: Sequence[str],
        *order_by: Column,
        frame_end: int = Window.currentRow,
    ) -> Column:
        window = (
            Window.partitionBy(*partition_columns)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )
        return F.last(value, ignorenulls=True).over(window)

    def fill_by_key(timelines: DataFrame) -> DataFrame:
        filled = timelines.withColumn(
            "_carried", last_non_null(keys, sort_order(time), F.asc_nulls_last(value))
        )
        return filled.filter(~is_event).select(
            *df.columns, F.col("_carried").alias(value)
        )

    def build_timestamp_lookup(timelines: DataFrame) -> DataFrame:
        timestamps = timelines.groupBy(*keys, time).agg(F.max(value).alias(value))
        timestamps = timestamps.withColumn(
            "_hour", F.unix_date(F.col(time).cast("date")) * 24 + F.hour(time)
        )
        closing_value = (F.min_by if forward else F.max_by)(
            value, F.when(is_event, F.col(time))
        )
        hourly_values = timestamps.groupBy(*keys, "_hour").agg(
            closing_value.alias(value)
        )
        seed_values = hourly_values.withColumn(
            value, last_non_null(keys, sort_order("_hour"), frame_end=-1)
        )
        seeded = timestamps.unionByName(seed_values, allowMissingColumns=True)
        return seeded.select(
            *keys, time, last_non_null([*keys, "_hour"], sort_order(time)).alias(value)
        )

    timelines = df.unionByName(
        events.select(*keys, time, value), allowMissingColumns=True
    )
    skewed_counts = value_counts(timelines, *keys).filter(
        F.col("row_count") > rows_per_window
    )
    skewed_keys, metrics = materialize_and_measure(
        skewed_counts.select(*keys), keys=F.count("*")
    )
    if not metrics["keys"]:
        return fill_by_key(timelines)

    skewed_lookup = build_timestamp_lookup(
        skew_lookup_join(timelines, skewed_keys, keys, "semi")
    )
    skewed_rows = skew_lookup_join(
        skew_lookup_join(df, skewed_keys, keys, "semi"),
        skewed_lookup,
        [*keys, time],
        "left",
    )
    return fill_by_key(
        skew_lookup_join(timelines, skewed_keys, keys, "anti")
    ).unionByName(skewed_rows)

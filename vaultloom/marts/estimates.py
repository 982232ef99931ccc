"""Approximate marts built on mergeable sketches, whose memory use is independent of group size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultloom.functions.dates import month_start
from vaultloom.network.facts import GROUP_USER_KEYS, Network
from vaultloom.operators.joins import keep_known
from vaultloom.sources.schema import Field, TableSpec

# 2^13 HyperLogLog registers: at most 8 KiB per sketch, with a standard error of about 1.1%.
_LOG2_REGISTERS = 13
# The relative rank error is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000
# Tracking this many values per reported value keeps the count error below 10% of the threshold.
_SKETCH_CAPACITY_FACTOR = 32

DAILY_WRITERS = TableSpec(
    "daily_writers",
    (Field("day", "date"), Field("messages", "bigint"), Field("writers", "binary")),
    sort_by=("day",),
)


def group_conversion(network: Network) -> DataFrame:
    """Estimate the joiner count, writer count and conversion of every group with at least one joiner."""
    join_events = network.adds().select(*GROUP_USER_KEYS, F.lit(True).alias("joined"))
    post_events = network.posts().select(*GROUP_USER_KEYS, F.lit(False).alias("joined"))
    activity = keep_known(
        join_events.unionByName(post_events), "user_id", network.users, "id"
    )

    def estimate_distinct_users(condition: Column) -> Column:
        return F.hll_sketch_estimate(
            F.hll_sketch_agg(F.when(condition, F.col("user_id")), _LOG2_REGISTERS)
        )

    counts = activity.groupBy("group_id").agg(
        estimate_distinct_users(F.col("joined")).alias("approx_joiners"),
        estimate_distinct_users(~F.col("joined")).alias("approx_writers"),
    )
    counts = keep_known(
        counts.filter(F.col("approx_joiners") > 0), "group_id", network.groups, "id"
    )
    return counts.withColumn(
        "approx_conversion", F.try_divide("approx_writers", "approx_joiners")
    )


def summarize_daily_writers(dialogs: DataFrame) -> DataFrame:
    """Build ``DAILY_WRITERS`` rows. Summaries of late-arriving messages can be appended, as days are merged on read."""
    valid_messages = dialogs.filter(
        F.col("message_ts").isNotNull() & F.col("message_from").isNotNull()
    )
    return valid_messages.groupBy(F.col("message_ts").cast("date").alias("day")).agg(
        F.count("*").alias("messages"),
        F.hll_sketch_agg("message_from", _LOG2_REGISTERS).alias("writers"),
    )


def writer_reach(daily_writers: DataFrame) -> DataFrame:
    """Roll up daily summaries to message counts and approximate distinct writers by day, month, year and all time."""
    period_starts = {
        "day": F.col("day"),
        "month": F.trunc("day", "month"),
        "year": F.trunc("day", "year"),
        "all": F.lit(None).cast("date"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        daily_writers.select(F.inline(F.array(periods)), "messages", "writers")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("messages").alias("messages"),
            F.hll_sketch_estimate(F.hll_union_agg("writers")).alias("approx_writers"),
        )
    )


def time_to_first_message(network: Network) -> DataFrame:
    """Estimate percentiles of the seconds from joining to first post, per monthly join cohort."""
    percents = (50, 90, 99)
    estimates = F.percentile_approx(
        "delay_seconds", [percent / 100 for percent in percents], _PERCENTILE_ACCURACY
    )
    percentile_cols = [
        estimates[i].alias(f"p{percent}_seconds") for i, percent in enumerate(percents)
    ]
    cohorts = network.first_posts(network.joins()).groupBy(
        month_start(F.col("joined_at")).alias("cohort_month")
    )
    return cohorts.agg(F.count("*").alias("converted"), *percentile_cols)


def find_heavy_hitters(
    df: DataFrame, table: str, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find the values that make up at least ``min_share`` of a column, in one scan and without shuffling keys.

    The reporting threshold is lowered to 75% of ``min_share`` to allow for sketch error.
    """
    report_threshold = min_share * 0.75
    # The sketch counts null as a value, so reserve an extra top-k slot for it.
    k = int(1 / report_threshold) + 1
    sketch_args = [F.lit(k), F.lit(k * _SKETCH_CAPACITY_FACTOR)]
    summaries = [
        F.struct(
            F.lit(f"{table}.{column}").alias("source_column"),
            F.call_function("approx_top_k", F.col(column), *sketch_args).alias("top"),
            F.count(column).alias("column_rows"),
        )
        for column in columns
    ]
    return (
        df.agg(F.array(summaries).alias("summaries"))
        .select(F.inline("summaries"))
        .select(
            "source_column",
            F.inline("top").alias("key_value", "approx_rows"),
            "column_rows",
        )
        .filter(
            F.col("key_value").isNotNull()
            & (F.col("approx_rows") >= F.col("column_rows") * report_threshold)
        )
    )

"""Join-to-post conversion funnels by group, demographic, cohort and inviter."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.functions.dates import month_diff, month_start, timestamp_literal
from vaultloom.network.facts import (
    DAY_SECONDS,
    GROUP_USER_KEYS,
    WEEK_SECONDS,
    Network,
    deduplicate_users,
)


def conversion_after_join(network: Network) -> DataFrame:
    """Count each group's joiners who posted in it within a day of joining, within a week, and at any time since."""
    delay = F.col("delay_seconds")
    return (
        network.with_first_post(network.joins())
        .groupBy("group_id")
        .agg(
            F.count("*").alias("joiners"),
            F.count_if(delay < DAY_SECONDS).alias("wrote_1d"),
            F.count_if(delay < WEEK_SECONDS).alias("wrote_7d"),
            F.count(delay).alias("wrote_ever"),
        )
        .withColumn("conversion_7d", F.col("wrote_7d") / F.col("joiners"))
    )


def conversion_by_audience(network: Network) -> DataFrame:
    """Compute the share of joins whose user ever posted in the group, by country and age decade, with subtotals."""
    writers = (
        network.posts()
        .select(*GROUP_USER_KEYS)
        .distinct()
        .withColumn("wrote", F.lit(True))
    )
    user_counts = (
        network.joiners()
        .join(writers, GROUP_USER_KEYS, "left")
        .groupBy("user_id")
        .agg(F.count("*").alias("join_count"), F.count("wrote").alias("converted"))
    )
    age = F.col("age")
    demographics = deduplicate_users(network.users).select(
        F.col("id").alias("user_id"),
        "country",
        F.when(age >= 0, age - age % 10).alias("age_decade"),
    )
    grouping_levels = F.lit(["country_age", "country", "age", "total"])
    return (
        user_counts.join(demographics, "user_id")
        .cube("country", "age_decade")
        .agg(
            grouping_levels[F.grouping_id().cast("int")].alias("grouping_level"),
            F.sum("join_count").alias("join_count"),
            F.sum("converted").alias("converted"),
        )
        .select("grouping_level", "country", "age_decade", "join_count", "converted")
        .withColumn("conversion", F.col("converted") / F.col("join_count"))
    )


def join_cohorts(network: Network, as_of: datetime) -> DataFrame:
    """Compute retention: the share of each monthly cohort that posted in the joined group, by months since joining."""
    group_joins = network.joins()
    cohort_month = month_start(F.col("joined_at")).alias("cohort_month")
    months_since_join = month_diff(F.col("joined_at"), F.col("message_ts")).alias(
        "months_since"
    )
    active_counts = (
        network.posts_since(group_joins)
        .filter(F.col("message_ts") < timestamp_literal(as_of))
        .groupBy(cohort_month, months_since_join)
        .agg(F.count_distinct(*GROUP_USER_KEYS).alias("active_joins"))
    )
    return (
        active_counts.join(
            group_joins.groupBy(cohort_month).agg(F.count("*").alias("cohort_size")),
            "cohort_month",
        )
        .select("cohort_month", "months_since", "cohort_size", "active_joins")
        .withColumn("active_share", F.col("active_joins") / F.col("cohort_size"))
    )


def inviter_yield(network: Network) -> DataFrame:
    """Count the joins attributed to each inviter and how many led to a post. Uninvited joins have a null inviter."""
    return (
        network.with_first_post(network.invited_joins())
        .groupBy("inviter_id")
        .agg(
            F.count("*").alias("join_count"),
            F.count_distinct("group_id").alias("group_count"),
            F.count("delay_seconds").alias("converted"),
        )
        .withColumn("conversion", F.col("converted") / F.col("join_count"))
    )

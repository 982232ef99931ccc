"""Graph analytics, approximate aggregations and ML models over an extract."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultloom.functions.dates import timestamp_literal
from vaultloom.learning import message_types, propensity, recommendations, segments
from vaultloom.marts import estimates, social_graph
from vaultloom.plans.extract import Extract

# Models are trained on data before these cutoffs and score the remaining data.
JOIN_TRAINING_CUTOFF = datetime(2023, 10, 1)
MESSAGE_TYPE_TRAINING_CUTOFF = datetime(2024, 1, 1)


def invitation_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each joiner's invitation chain back to its root, the uninvited user who started it."""
    return social_graph.invitation_chains(Extract(spark, data_dir).network)


def message_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of users in the direct message graph."""
    return social_graph.message_components(Extract(spark, data_dir).network)


def influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score users by influence to prioritize campaign outreach."""
    return social_graph.influence_rank(Extract(spark, data_dir).network)


def communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the message graph and measure how well a single group covers each."""
    return social_graph.communities(Extract(spark, data_dir).network)


def estimated_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each group's joiner count, writer count and conversion rate in bounded memory per group."""
    return estimates.group_conversion(Extract(spark, data_dir).network)


def writer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches of distinct writers and merge them to estimate reach over longer periods."""
    extract = Extract(spark, data_dir)
    sketch_table = extract.new_warehouse().table(estimates.DAILY_WRITERS)
    sketch_table.replace(estimates.summarize_daily_writers(extract["dialogs"]))
    return estimates.writer_reach(sketch_table.read())


def time_to_first_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentiles of the time from joining to first message for each monthly cohort."""
    return estimates.time_to_first_message(Extract(spark, data_dir).network)


def heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent groups and users in the messages and membership log to detect bots and skewed keys."""
    extract = Extract(spark, data_dir)
    message_hitters_df = estimates.find_heavy_hitters(
        extract["dialogs"], "dialogs", ["message_group", "message_from"]
    )
    return message_hitters_df.unionByName(
        estimates.find_heavy_hitters(
            extract["group_log"], "group_log", ["group_id", "user_id"]
        )
    )


def write_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each recent joiner posts in their group within a week."""
    return propensity.predict_write_propensity(
        Extract(spark, data_dir).network, JOIN_TRAINING_CUTOFF
    )


def group_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five groups to each user with a model trained on past group joins."""
    joins_df = Extract(spark, data_dir).network.joins()
    return recommendations.recommend_groups(
        joins_df.filter(F.col("joined_at") < timestamp_literal(JOIN_TRAINING_CUTOFF))
    )


def predicted_message_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the type of each recent or unlabeled message from its text, improving on constant imputation."""
    return message_types.predict_message_types(
        Extract(spark, data_dir)["member_dialogs"], MESSAGE_TYPE_TRAINING_CUTOFF
    )


def audience_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by their group join and messaging activity."""
    return segments.audience_segments(Extract(spark, data_dir).network)

"""Data marts over an extract. Vault-backed marts query the vault as views without materializing it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultloom.marts import audiences, conversion, funnels, membership
from vaultloom.plans.extract import RUN_TIME, Extract


def group_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion rate (writers / joiners) for each of the ten oldest groups."""
    return conversion.group_conversion(Extract(spark, data_dir).virtual_vault)


def event_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion rates for the ten oldest groups using only membership log events."""
    return conversion.event_conversion(Extract(spark, data_dir).virtual_vault)


def group_joiners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who joined each of the ten oldest groups."""
    return conversion.group_joiners(Extract(spark, data_dir).virtual_vault)


def group_inviters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct inviters in each of the ten oldest groups."""
    return conversion.group_inviters(Extract(spark, data_dir).virtual_vault)


def group_writers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the writers in each group with messages and rank the ten groups with the fewest."""
    return conversion.group_writers(Extract(spark, data_dir).virtual_vault)


def conversion_all_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all groups by conversion rate to guide ad placement."""
    return conversion.conversion_all_groups(Extract(spark, data_dir).virtual_vault)


def group_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the vault to one row per group."""
    return conversion.group_profile(Extract(spark, data_dir).virtual_vault)


def conversion_after_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each group's joiners who posted within a day, within a week and at any time after joining."""
    return funnels.conversion_after_join(Extract(spark, data_dir).network)


def conversion_by_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion rates by country and age, with subtotals, for ad targeting."""
    return funnels.conversion_by_audience(Extract(spark, data_dir).network)


def join_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each monthly cohort that posts in each month since joining."""
    return funnels.join_cohorts(Extract(spark, data_dir).network, RUN_TIME)


def inviter_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each inviter's invitees who posted after joining."""
    return funnels.inviter_yield(Extract(spark, data_dir).network)


def membership_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the membership intervals for each user and group."""
    return membership.membership_periods(Extract(spark, data_dir).network)


def group_size_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each group's daily member count."""
    return membership.group_size_daily(Extract(spark, data_dir).network)


def silent_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current members who have never posted in their group, for campaign targeting."""
    return membership.silent_members(Extract(spark, data_dir).network)


def messages_by_membership_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count group messages by the sender's membership state at send time, to explain conversion rates above 1."""
    return membership.messages_by_membership_state(Extract(spark, data_dir).network)


def group_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure joiner overlap between groups to avoid duplicate ad spend on the same audience."""
    return audiences.group_overlap(Extract(spark, data_dir).network)


def similar_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find group pairs whose joiner sets have a Jaccard similarity of at least 0.5."""
    return audiences.similar_groups(Extract(spark, data_dir).network)


def messages_by_demographic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count member messages from the last three years by sender gender and age."""
    extract = Extract(spark, data_dir)
    return audiences.messages_by_demographic(
        extract["members"], extract["member_dialogs"], RUN_TIME
    )

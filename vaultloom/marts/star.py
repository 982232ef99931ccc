"""Star schema over the vault for reporting tools: two dimensions and a daily activity fact, joined on hub keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.network import model
from vaultloom.operators.joins import skew_lookup_join
from vaultloom.sources.partitioning import TieredPartitioning
from vaultloom.sources.schema import TableSpec, parse_fields
from vaultloom.vault.rows import with_hash_keys
from vaultloom.vault.stored import StoredVault

DIM_USER = TableSpec(
    "dim_user",
    parse_fields(
        "hk_user_id bigint, user_id bigint, registration_dt timestamp_ntz, country string, age bigint"
    ),
)
DIM_GROUP = TableSpec(
    "dim_group",
    parse_fields(
        "hk_group_id bigint, group_id bigint, registration_dt timestamp_ntz, group_name string, is_private boolean"
    ),
)
FACT_ACTIVITY = TableSpec(
    "fact_daily_activity",
    parse_fields(
        "activity_day date, hk_user_id bigint, hk_group_id bigint, adds bigint, leaves bigint, messages bigint"
    ),
    TieredPartitioning("activity_day"),
    sort_by=("activity_day", "hk_group_id"),
)


def build_user_dimension(vault: StoredVault) -> DataFrame:
    """Build one row per user, keeping the first satellite row ordered by country and then age, with nulls last."""
    first_record = F.min(
        F.struct(F.isnull("country"), "country", F.isnull("age"), "age")
    )
    demographics = (
        vault.read(model.S_USER_SOCDEM)
        .groupBy("user_id")
        .agg(first_record.alias("first"))
        .select("*", "first.*")
    )
    return (
        vault.read(model.H_USERS)
        .join(demographics, "user_id", "left")
        .select(DIM_USER.columns)
    )


def build_group_dimension(vault: StoredVault) -> DataFrame:
    """Build one row per group, using the name that sorts first. A group is private if any satellite row is."""
    names = (
        vault.read(model.S_GROUP_NAME)
        .groupBy("group_id")
        .agg(F.min("group_name").alias("group_name"))
    )
    privacy = (
        vault.read(model.S_GROUP_PRIVATE_STATUS)
        .groupBy("group_id")
        .agg(F.max("is_private").alias("is_private"))
    )
    groups = (
        vault.read(model.H_GROUPS)
        .join(names, "group_id", "left")
        .join(privacy, "group_id", "left")
    )
    return groups.select(DIM_GROUP.columns)


def build_daily_activity_fact(vault: StoredVault) -> DataFrame:
    """Count distinct adds, leaves and messages per user, group and day.

    Messages without a known group get a null group key, and rows without a timestamp get a null day.
    """
    events = vault.read(model.S_AUTH_HISTORY).filter("event IN ('add', 'leave')")
    events = events.select(
        "user_id", "group_id", "user_id_from", "event", "event_dt"
    ).distinct()
    hash_keys = ["hk_user_id", "hk_group_id"]
    events = with_hash_keys(model.L_USER_GROUP_ACTIVITY, events).select(
        "event_dt", *hash_keys, "event"
    )

    senders = vault.read(model.L_USER_MESSAGE).select("message_id", "hk_user_id")
    groups = vault.read(model.L_GROUPS_DIALOGS).select("message_id", "hk_group_id")
    timestamps = vault.read(model.H_DIALOGS).select("message_id", "message_ts")
    messages = skew_lookup_join(
        skew_lookup_join(senders, timestamps, "message_id"),
        groups,
        "message_id",
        "left",
    )

    activity = events.union(messages.select("message_ts", *hash_keys, F.lit("message")))
    count_cols = [
        F.count_if(F.col("event") == event).alias(f"{event}s")
        for event in ("add", "leave", "message")
    ]
    return activity.groupBy(
        F.col("event_dt").cast("date").alias("activity_day"), *hash_keys
    ).agg(*count_cols)

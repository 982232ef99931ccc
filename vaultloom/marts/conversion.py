"""Joiner-to-writer conversion per group, computed from a stored or virtual vault."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.functions.numbers import exact_ratio
from vaultloom.network import model
from vaultloom.operators.frames import create_literal_df
from vaultloom.operators.joins import skew_lookup_join
from vaultloom.operators.ranking import rank_descending, top_k
from vaultloom.operators.reach import count_reachable
from vaultloom.sources.scratch import materialize
from vaultloom.vault.stored import StoredVault
from vaultloom.vault.virtual import VirtualVault

Vault = StoredVault | VirtualVault

JOINER_COUNT_COL = "cnt_added_users"
WRITER_COUNT_COL = "cnt_users_in_group_with_messages"


def group_conversion(vault: Vault, groups: int = 10) -> DataFrame:
    """Compute the ratio of writers to joiners for the oldest groups with at least one joiner.

    Writers need not have joined, so the ratio can exceed 1. It is null for a group without messages.
    The selected groups (at most ``groups`` rows) are collected once and used to filter the message scan.
    """
    oldest_groups = _oldest(vault, _count_joiners(vault), groups)
    group_rows = oldest_groups.collect()
    messages = vault.read(model.L_GROUPS_DIALOGS).filter(
        F.col("group_id").isin([row.group_id for row in group_rows])
    )
    writers = vault.follow(
        model.L_USER_MESSAGE, messages.select("group_id", "message_id"), "message_id"
    )
    padded_writers = writers.unionByName(
        messages.select("group_id"), allowMissingColumns=True
    )
    writers = padded_writers.groupBy("group_id").agg(
        F.count("user_id").alias(WRITER_COUNT_COL)
    )
    counts = create_literal_df(
        oldest_groups.sparkSession, group_rows, oldest_groups.schema.toDDL()
    ).join(writers, "group_id", "left")
    return _rank_by_conversion(
        counts.select(*oldest_groups.columns, WRITER_COUNT_COL), groups
    )


def event_conversion(vault: Vault, groups: int = 10) -> DataFrame:
    """Compute conversion for the oldest groups from the event log only: distinct 'message' actors / 'add' actors."""
    event = F.col("event")
    has_actor = F.col("user_id_from").isNotNull()
    actors = (
        _read_events(vault, "add", "message")
        .select("group_id", "event", "user_id_from")
        .distinct()
    )
    counts = actors.groupBy("group_id").agg(
        F.count_if((event == "add") & has_actor).alias(JOINER_COUNT_COL),
        F.count_if((event == "message") & has_actor).alias(WRITER_COUNT_COL),
        F.bool_or(event == "add").alias("was_joined"),
    )
    return _rank_by_conversion(
        _oldest(vault, counts.filter("was_joined").drop("was_joined"), groups), groups
    )


def group_joiners(vault: Vault, groups: int = 10) -> DataFrame:
    """Count the distinct joiners of each of the oldest groups, in ascending order of count."""
    return top_k(
        _oldest(vault, _count_joiners(vault), groups),
        groups,
        JOINER_COUNT_COL,
        "group_id",
    )


def group_inviters(vault: Vault, groups: int = 10) -> DataFrame:
    """Count the distinct inviters of each of the oldest groups, in descending order of count."""
    counts = (
        _read_events(vault, "add")
        .groupBy("group_id")
        .agg(F.count_distinct("user_id_from").alias("cnt_inviters"))
    )
    return top_k(
        _oldest(vault, counts, groups), groups, F.desc("cnt_inviters"), "group_id"
    )


def group_writers(vault: Vault, bottom_k: int = 10) -> DataFrame:
    """Count writers in every group with messages. ``sort_pos`` ranks the ``bottom_k`` groups with the fewest."""
    keys = vault.read(model.H_GROUPS).select("hk_group_id", "group_id")
    counts = _count_writers(vault)
    ranks = top_k(counts, bottom_k, WRITER_COUNT_COL, "group_id").drop(WRITER_COUNT_COL)
    ranked_counts = counts.join(F.broadcast(ranks), "group_id", "left")
    return ranked_counts.join(keys, "group_id").select(
        *keys.columns, WRITER_COUNT_COL, "sort_pos"
    )


def conversion_all_groups(vault: Vault) -> DataFrame:
    """Compute and rank the conversion of every group with at least one joiner."""
    counts = materialize(
        _count_joiners(vault).join(_count_writers(vault), "group_id", "left")
    )
    conversion = counts.withColumn(
        "group_conversion", F.col(WRITER_COUNT_COL) / F.col(JOINER_COUNT_COL)
    )
    return rank_descending(conversion, "group_conversion", "conversion_rank")


def group_profile(vault: Vault) -> DataFrame:
    """Return one row per group with its name, privacy, admin and joiner counts, and message activity.

    Each input is pre-aggregated to one row per group before it is joined to the profile.
    """
    message_timestamps = vault.read(model.H_DIALOGS).select("message_id", "message_ts")
    messages = skew_lookup_join(
        vault.read(model.L_GROUPS_DIALOGS), message_timestamps, "message_id"
    )
    agg_specs = [
        (vault.read(model.S_GROUP_NAME), [F.min("group_name").alias("group_name")]),
        (
            vault.read(model.S_GROUP_PRIVATE_STATUS),
            [F.bool_or("is_private").alias("is_private")],
        ),
        (vault.read(model.L_ADMINS), [F.count("*").alias("admins")]),
        (_read_events(vault, "add"), [F.count_distinct("user_id").alias("joiners")]),
        (
            messages,
            [
                F.count("*").alias("messages"),
                F.max("message_ts").alias("last_message_ts"),
            ],
        ),
    ]
    profile = vault.read(model.H_GROUPS)
    for df, agg_exprs in agg_specs:
        profile = profile.join(
            df.groupBy("group_id").agg(*agg_exprs), "group_id", "left"
        )
    count_cols = [
        F.coalesce(name, F.lit(0)).alias(name)
        for name in ("admins", "joiners", "messages")
    ]
    return profile.select(
        "group_id",
        "group_name",
        "is_private",
        "registration_dt",
        *count_cols,
        "last_message_ts",
    )


def _read_events(vault: Vault, *event_types: str) -> DataFrame:
    return vault.read(model.S_AUTH_HISTORY).filter(F.col("event").isin(*event_types))


def _count_joiners(vault: Vault) -> DataFrame:
    return (
        _read_events(vault, "add")
        .groupBy("group_id")
        .agg(F.count_distinct("user_id").alias(JOINER_COUNT_COL))
    )


def _count_writers(vault: Vault) -> DataFrame:
    messages = vault.read(model.L_GROUPS_DIALOGS).selectExpr(
        "group_id AS source", "message_id AS via"
    )
    senders = vault.read(model.L_USER_MESSAGE).selectExpr(
        "message_id AS via", "user_id AS target"
    )
    return count_reachable(messages, senders).toDF("group_id", WRITER_COUNT_COL)


def _oldest(vault: Vault, counts: DataFrame, groups: int) -> DataFrame:
    """Limit ``counts`` to its earliest-registered groups and add their hub hash keys."""
    counts_with_hub = vault.read(model.H_GROUPS).join(counts, "group_id")
    oldest_groups = counts_with_hub.orderBy(
        F.asc_nulls_last("registration_dt"), "group_id"
    ).limit(groups)
    return oldest_groups.select("hk_group_id", *counts.columns)


def _rank_by_conversion(counts: DataFrame, groups: int) -> DataFrame:
    ratio = exact_ratio(F.col(WRITER_COUNT_COL), F.col(JOINER_COUNT_COL))
    conversion_desc = F.desc_nulls_last("group_conversion")
    return top_k(
        counts.withColumn("group_conversion", ratio),
        groups,
        conversion_desc,
        "group_id",
    )

"""Plans that run a streaming job until the extract is fully processed, then return its target table."""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultloom.network import model
from vaultloom.network.facts import Network
from vaultloom.network.tables import GROUP_LOG
from vaultloom.plans.extract import Extract
from vaultloom.sources.tables import Warehouse
from vaultloom.streaming import attribution, current, loads
from vaultloom.streaming.replay import BATCHES, replay
from vaultloom.streaming.rollup import await_and_compact
from vaultloom.vault.model import VaultModel
from vaultloom.vault.stored import StoredVault


def stage_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each of the delivery's log files exactly once, simulating incremental file arrival."""
    extract = Extract(spark, data_dir)
    warehouse = extract.new_warehouse()
    landing_dir = f"{extract.delivery(GROUP_LOG)}/{GROUP_LOG.name}"
    files_per_batch = max(
        math.ceil(len(warehouse.files.names(landing_dir)) / BATCHES), 1
    )
    loads.stage_log_files(
        warehouse, landing_dir, files_per_batch=files_per_batch
    ).awaitTermination()
    return warehouse.table(loads.LANDED_LOG).read()


def load_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the user-group link from micro-batches of log rows."""
    extract = Extract(spark, data_dir)
    warehouse = _load_user_and_group_hubs(extract)
    loads.load_links(warehouse, replay(extract["group_log"])).awaitTermination()
    return (
        StoredVault(warehouse)
        .read(model.L_USER_GROUP_ACTIVITY)
        .drop("hk_user_id", "hk_group_id")
    )


def load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the event satellite from the log stream, deduplicating redelivered events."""
    extract = Extract(spark, data_dir)
    warehouse = _load_user_and_group_hubs(extract)
    loads.load_events(warehouse, replay(extract["group_log"])).awaitTermination()
    return StoredVault(warehouse).read(model.S_AUTH_HISTORY).drop("load_dt")


def load_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the message hub and its sender and group links from a stream, and return link counts per message."""
    extract = Extract(spark, data_dir)
    vault = StoredVault(_load_user_and_group_hubs(extract))
    loads.load_messages(
        vault.warehouse, _create_message_stream(extract)
    ).awaitTermination()

    messages = vault.read(model.H_DIALOGS)
    links = {
        "sender_links": model.L_USER_MESSAGE,
        "group_links": model.L_GROUPS_DIALOGS,
    }
    for count_column, link in links.items():
        counts = (
            vault.read(link).groupBy("message_id").agg(F.count("*").alias(count_column))
        )
        messages = messages.join(counts, "message_id", "left")
    return messages.select("hk_message_id", "message_id", *links).fillna(0, list(links))


def upsert_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert members from a change stream. A late-arriving older version never overwrites a newer one."""
    extract = Extract(spark, data_dir)
    warehouse = extract.new_warehouse()
    query = current.upsert_members(
        warehouse, extract["members"], replay(extract["members_inc"])
    )
    return await_and_compact(query, warehouse.table(current.CURRENT_MEMBERS))


def track_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track current group memberships from out-of-order join and leave events."""
    extract = Extract(spark, data_dir)
    warehouse = extract.new_warehouse()
    network = replace(extract.network, group_log=replay(extract["group_log"]))
    return await_and_compact(
        current.track_memberships(warehouse, network),
        warehouse.table(current.MEMBERSHIPS),
    )


def count_half_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log rows, joins and leaves per 30-minute event-time window, updating the counts as late data arrives."""
    extract = Extract(spark, data_dir)
    warehouse = extract.new_warehouse()
    return await_and_compact(
        current.track_half_hourly_counts(warehouse, replay(extract["group_log"])),
        warehouse.table(current.HALF_HOURLY_COUNTS),
    )


def track_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each group's joiner count, writer count and conversion rate from the log and message streams."""
    extract = Extract(spark, data_dir)
    warehouse = extract.new_warehouse()
    query = current.track_conversion(warehouse, _create_streaming_network(extract))
    return await_and_compact(query, warehouse.table(current.GROUP_COUNTS))


def attribute_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages sent within a day of joining the group, whether the message or join event arrives first."""
    extract = Extract(spark, data_dir)
    warehouse = extract.new_warehouse()
    attribution.attribute_messages(
        warehouse, _create_streaming_network(extract)
    ).awaitTermination()
    return warehouse.table(attribution.ATTRIBUTED_MESSAGES).read().drop("load_dt")


def _load_user_and_group_hubs(extract: Extract) -> Warehouse:
    warehouse = extract.new_warehouse()
    StoredVault(warehouse).load(
        VaultModel.of(model.H_USERS, model.H_GROUPS), extract.network.tables
    )
    return warehouse


def _create_message_stream(extract: Extract) -> DataFrame:
    return replay(extract["dialogs"].drop("message", "message_to"))


def _create_streaming_network(extract: Extract) -> Network:
    return replace(
        extract.network,
        dialogs=_create_message_stream(extract),
        group_log=replay(extract["group_log"]),
    )

"""Data Vault loads for full deliveries and for individual hubs and links."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultloom.functions.dates import timestamp_literal
from vaultloom.functions.keys import hash_key
from vaultloom.jobs import deliveries
from vaultloom.network import model
from vaultloom.network.tables import GROUP_LOG, GROUPS, USERS
from vaultloom.plans.extract import PREVIOUS_DELIVERY_TIME, Extract
from vaultloom.sources.tables import Warehouse
from vaultloom.vault.audit import table_growth, table_sizes
from vaultloom.vault.model import Hub, Link, VaultModel
from vaultloom.vault.stored import StoredVault

# Incremental runs first load the rows that arrived before this cutoff, then load all rows at the run time.
FIRST_LOAD_TIME = datetime(2024, 1, 1)

_ARRIVAL_TIME_COLUMNS = {
    "users": "registration_dt",
    "groups": "registration_dt",
    "dialogs": "message_ts",
    "group_log": "event_datetime",
}


def build_vault(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all fourteen vault tables and return the row and key counts for each."""
    extract = Extract(spark, data_dir)
    vault = StoredVault(extract.new_warehouse())
    vault.load(model.NETWORK_VAULT, extract.network.tables)
    return table_sizes(vault, model.NETWORK_VAULT.entities)


def take_next_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivery into a vault built from the typed tables and return row growth per hub and link."""
    extract = Extract(spark, data_dir)
    warehouse = extract.new_warehouse()
    StoredVault(warehouse.at(PREVIOUS_DELIVERY_TIME)).load(
        model.NETWORK_VAULT, extract.network.tables
    )
    deliveries.take_delivery(warehouse, extract.delivery())
    return table_growth(
        StoredVault(warehouse), model.NETWORK_VAULT.hubs + model.NETWORK_VAULT.links
    )


def files_to_conversion_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end from the delivery files alone and return the published conversion mart."""
    extract = Extract(spark, data_dir)
    warehouse = extract.new_warehouse()
    deliveries.run_warehouse(warehouse, extract.delivery())
    return warehouse.read(deliveries.CONVERSION_MART)


def refresh_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the half-hourly refresh: reload the group log files and append new user-group links."""
    link = model.L_USER_GROUP_ACTIVITY
    warehouse = _refresh(
        Extract(spark, data_dir), VaultModel.of(link), with_events=False
    )
    return warehouse.read(link.name).drop("hk_user_id", "hk_group_id")


def refresh_links_and_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the half-hourly refresh for the link and its event satellite, and return row growth for both."""
    warehouse = _refresh(
        Extract(spark, data_dir), VaultModel.of(model.S_AUTH_HISTORY), with_events=True
    )
    return table_growth(
        StoredVault(warehouse), [model.L_USER_GROUP_ACTIVITY, model.S_AUTH_HISTORY]
    )


def retry_quarantined_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events recovered from quarantine after their late-arriving user or group is loaded."""
    extract = Extract(spark, data_dir)
    warehouse = extract.new_warehouse()
    source = extract.delivery(USERS, GROUPS, GROUP_LOG)
    previous_warehouse = warehouse.at(PREVIOUS_DELIVERY_TIME)
    vault = StoredVault(warehouse)
    hubs = VaultModel.of(model.H_USERS, model.H_GROUPS)
    StoredVault(previous_warehouse).load(hubs, extract.network.tables)
    deliveries.refresh_group_log(previous_warehouse, source)

    deliveries.stage_delivery(warehouse, source, [USERS, GROUPS])
    vault.load(hubs, {name: warehouse.read(name) for name in hubs.sources})
    deliveries.retry_quarantine(warehouse)
    return vault.read(model.S_AUTH_HISTORY)


def _refresh(
    extract: Extract, initial_model: VaultModel, *, with_events: bool
) -> Warehouse:
    warehouse = extract.new_warehouse()
    StoredVault(warehouse.at(PREVIOUS_DELIVERY_TIME)).load(
        initial_model, extract.network.tables
    )
    deliveries.refresh_group_log(
        warehouse, extract.delivery(GROUP_LOG), with_events=with_events
    )
    return warehouse


def hub_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user hub after two loads: one row per user, with the timestamp of the load that inserted it."""
    return _load_twice(Extract(spark, data_dir), model.H_USERS)


def hub_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the group hub after two loads."""
    return _load_twice(Extract(spark, data_dir), model.H_GROUPS)


def hub_dialogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message hub after two loads."""
    return _load_twice(Extract(spark, data_dir), model.H_DIALOGS)


def hub_dialogs_guarded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the message hub, excluding the placeholder ID 0."""
    extract = Extract(spark, data_dir)
    vault = StoredVault(extract.new_warehouse())
    vault.rebuild_hub(
        model.H_DIALOGS, extract["dialogs"].filter(F.col("message_id") != 0)
    )
    return vault.read(model.H_DIALOGS)


def link_user_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the link between messages and their known senders after two loads."""
    return _load_twice(Extract(spark, data_dir), model.L_USER_MESSAGE)


def link_groups_dialogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the link between messages and their known groups after two loads."""
    return _load_twice(Extract(spark, data_dir), model.L_GROUPS_DIALOGS)


def link_admins(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Return the link between groups and their admins after two loads.

    A group whose admin is missing from the user hub is quarantined, or fails the load if ``strict`` is set.
    """
    return _load_twice(Extract(spark, data_dir), model.L_ADMINS, strict)


def link_user_group_activity(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Return the link of user-group pairs with at least one event, after two loads.

    An event whose user or group is missing from its hub is quarantined, or fails the load if ``strict`` is set.
    """
    return _load_twice(Extract(spark, data_dir), model.L_USER_GROUP_ACTIVITY, strict)


def _load_twice(
    extract: Extract, entity: Hub | Link, strict: bool = False
) -> DataFrame:
    warehouse = extract.new_warehouse()
    sources = extract.network.tables
    initial_vault = StoredVault(warehouse.at(FIRST_LOAD_TIME))
    current_vault = StoredVault(warehouse)
    if isinstance(entity, Link):
        initial_vault.load(VaultModel(hubs=VaultModel.of(entity).hubs), sources)
    entity_model = (
        VaultModel(links=(entity,))
        if isinstance(entity, Link)
        else VaultModel(hubs=(entity,))
    )
    entity_model = entity_model.strict() if strict else entity_model

    is_before_cutoff = F.col(_ARRIVAL_TIME_COLUMNS[entity.source]) < timestamp_literal(
        FIRST_LOAD_TIME
    )
    initial_vault.load(
        entity_model, {entity.source: sources[entity.source].filter(is_before_cutoff)}
    )
    current_vault.load(entity_model, sources)
    return current_vault.read(entity)


def hash_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hash keys for each user-group pair in the log: one per ID, plus composite keys in both orders."""
    key_columns = {
        "hk_user": hash_key("user_id"),
        "hk_group": hash_key("group_id"),
        "hk_pair": hash_key("user_id", "group_id"),
        "hk_reversed": hash_key("group_id", "user_id"),
    }
    pairs_df = (
        Extract(spark, data_dir)["group_log"].select("user_id", "group_id").distinct()
    )
    return pairs_df.withColumns(key_columns).withColumn(
        "order_matters", F.col("hk_pair") != F.col("hk_reversed")
    )

"""Plans that load each satellite together with its parent hubs and link."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from vaultloom.jobs.deliveries import record_user_history, stage_delivery
from vaultloom.network import model
from vaultloom.network.tables import GROUPS, USERS
from vaultloom.plans.extract import PREVIOUS_DELIVERY_TIME, Extract
from vaultloom.sources.schema import TableSpec
from vaultloom.vault import history
from vaultloom.vault.model import Satellite, VaultModel
from vaultloom.vault.stored import StoredVault


def admins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the admin satellite, using each group's registration time as its admin's start time."""
    return _build_satellite(Extract(spark, data_dir), model.S_ADMINS)


def group_private_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each group's privacy status, with one satellite row per staged row."""
    return _build_satellite(Extract(spark, data_dir), model.S_GROUP_PRIVATE_STATUS)


def dialog_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the text, sender and receiver of each message."""
    return _build_satellite(Extract(spark, data_dir), model.S_DIALOG_INFO)


def user_socdem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each user's country and age, with one satellite row per staged row."""
    return _build_satellite(Extract(spark, data_dir), model.S_USER_SOCDEM)


def auth_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load log events into the user-group link's satellite. Events without a matching link are quarantined."""
    return _build_satellite(Extract(spark, data_dir), model.S_AUTH_HISTORY)


def auth_history_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the event satellite, deduplicating redelivered events."""
    return _build_satellite(
        Extract(spark, data_dir), replace(model.S_AUTH_HISTORY, distinct=True)
    )


def _build_satellite(extract: Extract, satellite: Satellite) -> DataFrame:
    vault = StoredVault(extract.new_warehouse())
    vault.load(VaultModel.of(satellite), extract.network.tables)
    return vault.read(satellite)


def group_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild group names from the next delivery. Groups missing from it keep a row with a null name."""
    return _rebuild_after_delivery(Extract(spark, data_dir), model.S_GROUP_NAME, GROUPS)


def user_chatinfo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild chat names from the next delivery. Users missing from it keep a row with a null name."""
    return _rebuild_after_delivery(
        Extract(spark, data_dir), model.S_USER_CHATINFO, USERS
    )


def _rebuild_after_delivery(
    extract: Extract, satellite: Satellite, staging_spec: TableSpec
) -> DataFrame:
    warehouse = extract.new_warehouse()
    StoredVault(warehouse.at(PREVIOUS_DELIVERY_TIME)).load(
        VaultModel.of(satellite.parent), extract.network.tables
    )
    stage_delivery(warehouse, extract.delivery(staging_spec), [staging_spec])
    StoredVault(warehouse).load(
        VaultModel.of(satellite), {staging_spec.name: warehouse.read(staging_spec.name)}
    )
    return warehouse.read(satellite.name)


def user_socdem_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each user's country and age across two deliveries."""
    extract = Extract(spark, data_dir)
    warehouse = extract.new_warehouse()
    stage_delivery(warehouse, extract.delivery(USERS), [USERS])
    record_user_history(warehouse.at(PREVIOUS_DELIVERY_TIME), extract["social_users"])
    record_user_history(warehouse, warehouse.read(USERS.name))
    versions = history.read_version_history(
        StoredVault(warehouse), model.S_USER_SOCDEM_HISTORY
    )
    return versions.select("user_id", "load_dt", "load_end_dt", "country", "age")

"""Warehouse-wide jobs: bucketed loads, constraint audits, star schema publishing and user erasure."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultloom.functions.parsing import parse_strictly
from vaultloom.jobs import auditing, deliveries, erasure
from vaultloom.marts import star
from vaultloom.network.model import NETWORK_VAULT
from vaultloom.network.tables import DELIVERY_DIALECTS, USERS
from vaultloom.operators.frames import add_label_columns, create_literal_df, union_all
from vaultloom.operators.joins import keep_unknown
from vaultloom.plans.extract import PREVIOUS_DELIVERY_TIME, Extract
from vaultloom.session import run_concurrently
from vaultloom.sources.clustered import stored_bucket_id
from vaultloom.sources.delimited import split_records
from vaultloom.sources.records import read_records
from vaultloom.sources.tables import Warehouse
from vaultloom.vault.model import business_key_names
from vaultloom.vault.stored import StoredVault


def load_into_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed tables, then the delivery, and return each hub and link row with its load time and bucket ID."""
    extract = Extract(spark, data_dir)
    warehouse = _create_vault_warehouse(extract)
    deliveries.take_delivery(warehouse, extract.delivery())
    entity_dfs = []
    for entity in NETWORK_VAULT.hubs + NETWORK_VAULT.links:
        first_key, second_key = [
            *business_key_names(entity),
            F.lit(None).cast("bigint"),
        ][:2]
        df = (
            warehouse.open(entity.name)
            .read_in_buckets()
            .select(first_key, second_key, "load_dt", stored_bucket_id())
        )
        entity_dfs.append(
            add_label_columns(
                df.toDF("first_id", "second_id", "load_dt", "bucket_no"),
                table_name=entity.name,
            )
        )
    return union_all(entity_dfs)


def audit_two_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit staging constraints after loading the typed tables and again after the delivery; return both audits."""
    extract = Extract(spark, data_dir)
    warehouse = extract.new_warehouse()
    tables = extract.network.tables
    previous_warehouse = warehouse.at(PREVIOUS_DELIVERY_TIME)
    run_concurrently(
        spark,
        {
            spec.name: partial(
                previous_warehouse.table(spec).replace, tables[spec.name]
            )
            for spec in DELIVERY_DIALECTS
        },
    )
    auditing.audit_constraints(previous_warehouse)
    deliveries.stage_delivery(warehouse, extract.delivery())
    auditing.audit_constraints(warehouse)
    return warehouse.read(auditing.AUDITS.name).drop("constraint_name")


def activity_from_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored vault as a star schema and return the daily activity facts joined to both dimensions."""
    warehouse = _create_vault_warehouse(Extract(spark, data_dir))
    deliveries.publish_star(warehouse)
    facts_df, users_df, groups_df = (
        warehouse.read(spec.name)
        for spec in (star.FACT_ACTIVITY, star.DIM_USER, star.DIM_GROUP)
    )
    enriched_df = facts_df.join(users_df, "hk_user_id").join(
        groups_df, "hk_group_id", "left"
    )
    measures = ("adds", "leaves", "messages")
    attributes = ("country", "age", "group_name", "is_private")
    return enriched_df.select(
        "activity_day", "user_id", "group_id", *measures, *attributes
    )


def erase_departed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase vault users missing from the delivery's full export and return the affected row counts per table.

    A malformed record still proves that its user exists, so only the first field needs to parse.
    """
    extract = Extract(spark, data_dir)
    warehouse = _create_vault_warehouse(extract)
    dialect = replace(DELIVERY_DIALECTS[USERS], header=False)
    records = read_records(spark, f"{extract.delivery(USERS)}/{USERS.name}", dialect)
    exported_ids_df = split_records(records, dialect, 1).select(
        parse_strictly(F.col("text_0"), "bigint").alias("id")
    )
    result = erasure.erase_users(
        warehouse,
        keep_unknown(extract.network.user_ids(), "user_id", exported_ids_df, "id"),
    )
    schema = "table_name string, rows_before bigint, rows_deleted bigint, rows_changed bigint, rows_after bigint"
    return create_literal_df(spark, result.tables, schema)


def _create_vault_warehouse(extract: Extract) -> Warehouse:
    warehouse = extract.new_warehouse()
    StoredVault(warehouse.at(PREVIOUS_DELIVERY_TIME)).load(
        NETWORK_VAULT, extract.network.tables
    )
    return warehouse

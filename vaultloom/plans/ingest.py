"""Ingestion plans for the delimited files archived in an extract."""

from __future__ import annotations

from functools import partial, reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultloom.jobs import members as member_jobs
from vaultloom.jobs.deliveries import stage_delivery
from vaultloom.network.tables import (
    DELIVERY_DIALECTS,
    DIALOGS,
    GROUP_LOG,
    MEMBER_DIALOGS,
    MEMBERS,
    NARROW_MEMBERS,
)
from vaultloom.operators.frames import add_label_columns, create_literal_df, union_all
from vaultloom.plans.extract import Extract
from vaultloom.session import run_concurrently
from vaultloom.sources.delimited import load_files, get_reject_table
from vaultloom.sources.inference import load_inferred
from vaultloom.sources.records import Dialect
from vaultloom.sources.tables import Table

_TYPE_OVERRIDES = {
    "users": {"age": "bigint"},
    "dialogs": {"message_group": "bigint"},
    "group_log": {"group_id": "bigint"},
}


def stage_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the delivery's four datasets and return row counts and profiling metrics for each."""
    extract = Extract(spark, data_dir)
    warehouse = extract.new_warehouse()
    row_counts = stage_delivery(warehouse, extract.delivery())
    tables = [warehouse.table(spec) for spec in DELIVERY_DIALECTS]
    return union_all(
        _summarize_load(table, row_counts[get_reject_table(table).spec.name])
        for table in tables
    )


def _summarize_load(table: Table, rejected_count: int) -> DataFrame:
    fields = table.spec.fields
    (timestamp_col,) = [field.name for field in fields if field.type == "timestamp_ntz"]
    char_counts = [
        F.coalesce(F.sum(F.length(field.name)), F.lit(0))
        for field in fields
        if field.type == "string"
    ]
    summary_df = table.read().agg(
        F.count("*").alias("rows_loaded"),
        F.lit(rejected_count).cast("bigint").alias("rows_rejected"),
        reduce(add, [F.count_if(F.isnull(field.name)) for field in fields]).alias(
            "null_fields"
        ),
        reduce(add, char_counts).alias("text_chars"),
        F.min(timestamp_col).alias("min_ts"),
        F.max(timestamp_col).alias("max_ts"),
    )
    return add_label_columns(summary_df, dataset=table.spec.name)


def staging_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the delivery and return the per-table row counts collected during the writes."""
    extract = Extract(spark, data_dir)
    row_counts = stage_delivery(extract.new_warehouse(), extract.delivery())
    return create_literal_df(
        spark, list(row_counts.items()), "table_name string, rows_written bigint"
    )


def delivery_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the delivery and return each rejected record with its source file and rejection reason."""
    extract = Extract(spark, data_dir)
    warehouse = extract.new_warehouse()
    stage_delivery(warehouse, extract.delivery())
    return union_all(
        get_reject_table(warehouse.table(spec)).read() for spec in DELIVERY_DIALECTS
    )


def load_quoted_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage messages whose text contains commas, quotes and line breaks."""
    extract = Extract(spark, data_dir)
    warehouse = extract.new_warehouse()
    stage_delivery(warehouse, extract.delivery(DIALOGS), [DIALOGS])
    return warehouse.read(DIALOGS.name)


def reload_group_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully refresh the staged membership log from the delivery, overwriting all existing rows."""
    extract = Extract(spark, data_dir)
    warehouse = extract.new_warehouse()
    warehouse.table(GROUP_LOG).replace(extract["group_log"])
    stage_delivery(warehouse, extract.delivery(GROUP_LOG), [GROUP_LOG])
    return warehouse.read(GROUP_LOG.name)


def load_with_inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivery with schema inference and report each column's inferred and loaded types."""
    extract = Extract(spark, data_dir)
    warehouse = extract.new_warehouse()
    source_dir = extract.delivery()
    dialects = {spec.name: dialect for spec, dialect in DELIVERY_DIALECTS.items()}
    tasks = {
        name: partial(
            load_inferred,
            warehouse,
            name,
            f"{source_dir}/{name}",
            dialect,
            _TYPE_OVERRIDES.get(name),
        )
        for name, dialect in dialects.items()
        if warehouse.files.names(f"{source_dir}/{name}")
    }
    rows = [
        (name, *profile)
        for name, (profiles, _) in run_concurrently(spark, tasks).items()
        for profile in profiles
    ]
    report_df = create_literal_df(
        spark,
        rows,
        "dataset string, column_name string, inferred_type string, loaded_type string, "
        "empty_fields bigint, typed_fields bigint, misfit_fields bigint",
    )
    return report_df.replace(
        "timestamp_ntz", "timestamp", ["inferred_type", "loaded_type"]
    )


def load_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load members, rejecting rows whose email is too long because truncation would corrupt the address."""
    return _load_members(Extract(spark, data_dir)).read()


def member_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records rejected by the members load, including those whose email is too long."""
    return get_reject_table(_load_members(Extract(spark, data_dir))).read()


def _load_members(extract: Extract) -> Table:
    warehouse = extract.new_warehouse()
    member_jobs.load_members(warehouse, extract.sandbox_files("members_comma"))
    return warehouse.table(MEMBERS)


def load_narrow_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load semicolon-delimited member files into the narrow schema, truncating strings that are too long."""
    extract = Extract(spark, data_dir)
    table = extract.new_warehouse().table(NARROW_MEMBERS)
    load_files(
        table, extract.sandbox_files("members_semicolon"), Dialect(delimiter=";")
    )
    return table.read()


def load_rebased_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load archived messages, shifting timestamps from the archive's recent years forward."""
    extract = Extract(spark, data_dir)
    warehouse = extract.new_warehouse()
    member_jobs.load_message_archive(
        warehouse, extract.sandbox_files("dialogs_archive")
    )
    return warehouse.read(MEMBER_DIALOGS.name)


def append_member_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a new batch of message files to the messages table, leaving existing rows unchanged."""
    extract = Extract(spark, data_dir)
    warehouse = extract.new_warehouse()
    warehouse.table(MEMBER_DIALOGS).replace(extract["member_dialogs"])
    member_jobs.append_messages(warehouse, extract.sandbox_files("dialogs_extra"))
    return warehouse.read(MEMBER_DIALOGS.name)

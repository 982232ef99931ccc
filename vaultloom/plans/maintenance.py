"""Table maintenance plans: merges, backfills and storage layouts."""

from __future__ import annotations

import uuid
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultloom.jobs import members as member_jobs
from vaultloom.network.tables import DIALOGS, GROUP_LOG, MEMBER_DIALOGS, MEMBERS
from vaultloom.operators.frames import add_label_columns, union_all
from vaultloom.operators.merge import find_changes, split_conflicts
from vaultloom.operators.partitions import roll_over_tiers, swap_partitions
from vaultloom.plans.extract import Extract
from vaultloom.sources.clustered import (
    open_clustered,
    stored_bucket_id,
    write_clustered,
)
from vaultloom.sources.delimited import load_files
from vaultloom.sources.partitioning import DailyPartitioning, DateRange
from vaultloom.sources.records import Dialect

SPOT_CHECK_IDS = (1, 4, 28, 600000, 600001)
SWAPPED_DAYS = DateRange(date(2024, 1, 1), date(2024, 4, 30))
LAST_COMPACTION = datetime(2023, 12, 31)


def merge_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all incremental batches in one merge and return each member with its merge action."""
    extract = Extract(spark, data_dir)
    warehouse = extract.new_warehouse()
    warehouse.table(MEMBERS).replace(extract["members"])
    member_jobs.merge_members(warehouse, extract["members_inc"])
    actions_df = (
        warehouse.table(member_jobs.MERGE_CHANGES).read().select("id", "merge_action")
    )
    return (
        warehouse.read(MEMBERS.name)
        .join(actions_df, "id", "left")
        .fillna({"merge_action": "unchanged"})
    )


def preview_null_safe_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts and updates of a merge with null-safe change detection, without writing them."""
    extract = Extract(spark, data_dir)
    conflict_free_df, _ = split_conflicts(
        extract["members_inc"].drop("batch_no"), ["id"]
    )
    return find_changes(extract["members"], conflict_free_df, ["id"], null_safe=True)


def merge_member_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge incremental batches in order and return each member with its write count and last batch written."""
    extract = Extract(spark, data_dir)
    warehouse = extract.new_warehouse()
    warehouse.table(MEMBERS).replace(extract["members"])
    member_jobs.merge_member_backlog(warehouse, extract["members_inc"])
    changes_df = warehouse.table(member_jobs.BACKLOG_CHANGES).read()
    write_stats_df = changes_df.groupBy("id").agg(
        F.count("*").alias("times_written"), F.max("batch_no").alias("last_batch_no")
    )
    return (
        warehouse.read(MEMBERS.name)
        .join(write_stats_df, "id", "left")
        .fillna({"times_written": 0})
    )


def look_up_members(
    spark: SparkSession, data_dir: str, ids: tuple[int, ...] = SPOT_CHECK_IDS
) -> DataFrame:
    """Return the base and incremental member rows for ``ids`` to spot-check a merge."""
    extract = Extract(spark, data_dir)
    members_df, incremental_df = (
        add_label_columns(extract[name], source_table=name)
        for name in ("members", "members_inc")
    )
    return members_df.unionByName(incremental_df, allowMissingColumns=True).filter(
        F.col("id").isin(*ids)
    )


def clone_reachable_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clone the members schema and layout into a mailing table and load the members with a non-null email."""
    extract = Extract(spark, data_dir)
    members_table = extract.new_warehouse().table(MEMBERS)
    members_table.replace(extract["members"])
    mailing_table = members_table.clone("members_reachable")
    mailing_table.append(members_table.read().filter(F.col("email").isNotNull()))
    return mailing_table.read()


def backfill_message_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill null message types in recent months with '0' and return the live table's rows."""
    extract = Extract(spark, data_dir)
    live_table = extract.new_warehouse().table(MEMBER_DIALOGS)
    live_table.replace(extract["member_dialogs"])
    member_jobs.backfill_message_types(live_table.warehouse)
    return live_table.read()


def swap_recent_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Swap the ``SWAPPED_DAYS`` partitions between the live and incoming tables and return the rows of both."""
    extract = Extract(spark, data_dir)
    live_table = extract.new_warehouse().table(MEMBER_DIALOGS.named("live"))
    incoming_table = live_table.clone("incoming")
    live_table.replace(extract["member_dialogs"])
    load_files(incoming_table, extract.sandbox_files("dialogs_extra"), Dialect())
    swap_partitions(live_table, incoming_table, SWAPPED_DAYS)
    return union_all(
        add_label_columns(table.read(), table_name=table.spec.name)
        for table in (live_table, incoming_table)
    )


def store_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write member messages partitioned by day and return per-partition statistics."""
    extract = Extract(spark, data_dir)
    table = extract.new_warehouse().table(
        replace(MEMBER_DIALOGS, partitioning=DailyPartitioning("message_ts"))
    )
    table.replace(extract["member_dialogs"])
    by_partition = table.read(partition_columns=True).groupBy("partition_day")
    return by_partition.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("message_from").alias("senders"),
        F.min("message_ts").alias("min_ts"),
        F.max("message_ts").alias("max_ts"),
    )


def store_in_calendar_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write messages partitioned by day, month or year depending on age and return per-partition statistics."""
    extract = Extract(spark, data_dir)
    table = extract.new_warehouse().table(DIALOGS)
    table.replace(extract["dialogs"])
    by_partition = table.read(partition_columns=True).groupBy("tier", "tier_start")
    return by_partition.agg(
        F.count("*").alias("row_count"),
        F.min("message_ts").alias("min_ts"),
        F.max("message_ts").alias("max_ts"),
    )


def roll_over_log_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a log last tiered at ``LAST_COMPACTION`` and count each resulting partition's source partitions."""
    extract = Extract(spark, data_dir)
    warehouse = extract.new_warehouse()
    warehouse.at(LAST_COMPACTION).table(GROUP_LOG).replace(extract["group_log"])
    table = warehouse.table(GROUP_LOG)
    roll_over_tiers(table)

    previous_partition_cols = GROUP_LOG.partitioning.values(LAST_COMPACTION)
    by_partition = table.read(partition_columns=True).groupBy("tier", "tier_start")
    return by_partition.agg(
        F.count("*").alias("row_count"),
        F.count_distinct(F.struct(*previous_partition_cols.values())).alias(
            "partitions_before"
        ),
        F.bool_or(previous_partition_cols["tier"] != F.col("tier")).alias("rewritten"),
    )


def store_clustered(
    spark: SparkSession, data_dir: str, num_buckets: int = 16
) -> DataFrame:
    """Write the membership log in sorted buckets by group and read it back with each row's bucket ID."""
    extract = Extract(spark, data_dir)
    table_name = f"group_log_{uuid.uuid4().hex}"
    location = f"{extract.new_warehouse().root}/group_log"
    layout = {
        "buckets": num_buckets,
        "bucket_by": ["group_id"],
        "sort_by": GROUP_LOG.sort_by,
    }
    write_clustered(extract["group_log"], table_name, location, **layout)
    bucketed_df = open_clustered(spark, table_name, location).withColumn(
        "bucket_no", stored_bucket_id()
    )
    # Drop the catalog entry because the files only exist for the lifetime of the application.
    spark.sql("DROP TABLE IDENTIFIER(:name)", args={"name": table_name})
    return bucketed_df

"""Load and merge jobs for the sandbox's members and their messages."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.functions.dates import rebase_timestamp
from vaultloom.network.tables import (
    MEMBER_DIALOGS,
    MEMBER_INCREMENTS,
    MEMBERS,
    BACKFILL_MONTHS,
)
from vaultloom.operators.joins import skew_lookup_join, find_new_rows
from vaultloom.operators.merge import (
    apply_changes,
    find_changes,
    find_changes_in_order,
    split_conflicts,
)
from vaultloom.operators.partitions import backfill_nulls
from vaultloom.session import run_concurrently
from vaultloom.sources.delimited import load_files
from vaultloom.sources.records import Dialect
from vaultloom.sources.schema import Field
from vaultloom.sources.tables import RowsWritten, Table, Warehouse

# The end date of the message archive, and the first year whose timestamps are rebased on load.
ARCHIVE_END = datetime(2021, 6, 21)
FIRST_REBASED_YEAR = 2020
ARCHIVE_DIALECT = Dialect(quoted=True)

UNKNOWN_TYPE = "0"

_KEY = ["id"]
_MERGE_ACTION_FIELD = Field("merge_action", "string")

MERGE_CONFLICTS = MEMBERS.named("members_merge_conflicts")
MERGE_CHANGES = MEMBERS.named("members_merge_changes", _MERGE_ACTION_FIELD)
# Every distinct increment row received, plus each member's prior state as a baseline row with a null batch_no.
BACKLOG = MEMBER_INCREMENTS.named("members_backlog", Field("receipt_no", "int"))
BACKLOG_CONFLICTS = MEMBER_INCREMENTS.named("members_backlog_conflicts")
BACKLOG_CHANGES = MEMBER_INCREMENTS.named(
    "members_backlog_changes", _MERGE_ACTION_FIELD
)


def load_members(
    warehouse: Warehouse, source: str, dialect: Dialect = Dialect()
) -> RowsWritten:
    """Overwrite the members table from delimited files, rejecting rows whose email is too long."""
    return load_files(warehouse.table(MEMBERS), source, dialect)


def load_message_archive(warehouse: Warehouse, source: str) -> RowsWritten:
    """Overwrite the members' messages from an archive, rebasing recent years' timestamps to the run time."""
    fields = [
        replace(field, name="archived_ts") if field.name == "message_ts" else field
        for field in MEMBER_DIALOGS.fields
    ]
    rebased_ts = rebase_timestamp(
        F.col("archived_ts"),
        anchor=ARCHIVE_END,
        from_year=FIRST_REBASED_YEAR,
        as_of=warehouse.as_of,
    )
    table = warehouse.table(MEMBER_DIALOGS)
    return load_files(
        table,
        source,
        ARCHIVE_DIALECT,
        fields=fields,
        derived={"message_ts": rebased_ts},
    )


def append_messages(warehouse: Warehouse, source: str) -> RowsWritten:
    """Append messages from delimited files. Idempotent for the same source and run time."""
    marks = {f"appended {source}": warehouse.as_of.isoformat()}
    return load_files(
        warehouse.table(MEMBER_DIALOGS), source, Dialect(), append=True, marks=marks
    )


def backfill_message_types(warehouse: Warehouse) -> RowsWritten:
    """Backfill null ``message_type`` values in recent messages with a placeholder."""
    table = warehouse.table(MEMBER_DIALOGS)
    return {
        table.spec.name: backfill_nulls(
            table, "message_type", UNKNOWN_TYPE, months=BACKFILL_MONTHS
        )
    }


def merge_members(
    warehouse: Warehouse, increment: DataFrame, *, null_safe: bool = False
) -> RowsWritten:
    """Upsert an increment into the members table, and return the number of rows written per table.

    IDs with conflicting rows are written to ``MERGE_CONFLICTS``, and inserts and updates to
    ``MERGE_CHANGES``. The change log and then the members table are published only if something changed, so a
    rerun leaves both unchanged.
    """
    members = warehouse.table(MEMBERS)
    change_log = warehouse.table(MERGE_CHANGES)
    staging_table = members.clone("members_merge_increment")
    rows_written = {
        staging_table.spec.name: staging_table.replace(
            increment.select(*MEMBERS.columns)
        )
    }

    valid_df, conflicts_df = split_conflicts(staging_table.read(), _KEY)
    changes_df = find_changes(members.read(), valid_df, _KEY, null_safe=null_safe)
    write_jobs = {
        MERGE_CONFLICTS.name: partial(
            warehouse.table(MERGE_CONFLICTS).replace, conflicts_df
        ),
        MERGE_CHANGES.name: partial(_overwrite_if_nonempty, change_log, changes_df),
    }
    rows_written |= run_concurrently(warehouse.spark, write_jobs)
    if rows_written[MERGE_CHANGES.name]:
        rows_written[MEMBERS.name] = members.replace(
            apply_changes(members.read(), change_log.read(), _KEY)
        )
    return rows_written


def merge_member_backlog(warehouse: Warehouse, increments: DataFrame) -> RowsWritten:
    """Apply any number of increments in batch order, rewriting the members table only once.

    Rows may arrive out of order, even after newer batches. Each ID with a new row is recomputed from its full
    history, so the members table and both logs end up as if all rows had arrived in one call. The members table
    records the last applied ``receipt_no`` as a high-water mark, so no row is applied or logged twice.
    """
    members, backlog, change_log = (
        warehouse.table(spec) for spec in (MEMBERS, BACKLOG, BACKLOG_CHANGES)
    )
    last_received = _append_to_backlog(backlog, increments, members.read())
    last_applied = members.version().marks.get("receipt_no", 0)
    if last_received == last_applied:
        return {}
    affected_keys = (
        backlog.read()
        .filter(F.col("receipt_no") > last_applied)
        .select(*_KEY)
        .distinct()
    )
    history_df = skew_lookup_join(backlog.read(), affected_keys, _KEY, "semi").drop(
        "receipt_no"
    )
    baseline_df = history_df.filter("batch_no IS NULL").drop("batch_no")

    def replace_affected_rows(table: Table, rows: DataFrame) -> int:
        unaffected_df = skew_lookup_join(table.read(), affected_keys, _KEY, "anti")
        return table.replace(
            unaffected_df.unionByName(rows), {"receipt_no": last_received}
        )

    valid_df, conflicts_df = split_conflicts(
        history_df.filter("batch_no IS NOT NULL"), [*_KEY, "batch_no"]
    )
    changes_df = find_changes_in_order(baseline_df, valid_df, _KEY, "batch_no")
    write_jobs = {
        BACKLOG_CONFLICTS.name: partial(
            replace_affected_rows, warehouse.table(BACKLOG_CONFLICTS), conflicts_df
        ),
        BACKLOG_CHANGES.name: partial(replace_affected_rows, change_log, changes_df),
    }
    rows_written = run_concurrently(warehouse.spark, write_jobs)
    latest_record = F.max_by(F.struct(*MEMBERS.columns), "batch_no").alias("latest")
    latest_df = (
        change_log.read()
        .join(affected_keys, _KEY, "semi")
        .groupBy(*_KEY)
        .agg(latest_record)
        .select("latest.*")
    )
    return rows_written | {
        MEMBERS.name: replace_affected_rows(
            members, apply_changes(baseline_df, latest_df, _KEY)
        )
    }


def _append_to_backlog(
    backlog: Table, increments: DataFrame, members: DataFrame
) -> int:
    """Append new rows to the backlog and return its latest ``receipt_no``."""
    base_version = backlog.version()
    existing_df = backlog.read(base_version.folders)
    incoming_df = increments.select(MEMBER_INCREMENTS.columns).dropna(subset="batch_no")
    new_df = find_new_rows(
        incoming_df.distinct(),
        existing_df,
        [*_KEY, "batch_no"],
        nullable=MEMBERS.columns[1:],
    )
    new_keys = find_new_rows(
        incoming_df.select(*_KEY).distinct(), existing_df, _KEY, repeats=True
    )
    append_df = new_df.unionByName(
        members.join(new_keys, _KEY, "semi"), allowMissingColumns=True
    )
    write_result = backlog.write(
        append_df.withColumn("receipt_no", F.lit(base_version.number + 1))
    )
    if write_result.rows:
        backlog.publish(base_version, base_version.folders + write_result.folders)
    return base_version.number + bool(write_result.rows)


def _overwrite_if_nonempty(table: Table, rows: DataFrame) -> int:
    base_version = table.version()
    write_result = table.write(rows)
    if write_result.rows or not base_version.number:
        table.publish(base_version, write_result.folders)
    return write_result.rows

"""Maintenance operations for date-partitioned tables that touch only the affected partitions."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import replace
from typing import Any

from pyspark.sql import functions as F

from vaultloom.functions.dates import first_day_of_recent_months
from vaultloom.operators.quality import assert_empty
from vaultloom.sources.partitioning import TieredPartitioning, DateRange
from vaultloom.sources.tables import Table

_PENDING_SWAP_KEY = "unfinished_swap"


def swap_partitions(left: Table, right: Table, date_range: DateRange) -> None:
    """Swap the partitions in ``date_range`` between two tables in the same warehouse.

    No data is read or moved, except that partially covered month or year partitions are first split into days.
    The first table to be published records the pending update to the second. Retrying after an interruption
    completes that swap instead of starting another.
    """
    if left.warehouse.root != right.warehouse.root or left.spec.name == right.spec.name:
        raise ValueError("a swap needs two different tables of one warehouse")
    if (left.spec.ddl, left.spec.partitioning) != (
        right.spec.ddl,
        right.spec.partitioning,
    ):
        raise ValueError(
            f"{left.spec.name} and {right.spec.name} differ in schema or partitioning"
        )

    request = {
        "tables": sorted([left.spec.name, right.spec.name]),
        "days": [str(date_range.first), str(date_range.last)],
    }
    if request in [finish_swap(left), finish_swap(right)]:
        return
    left_folders = _isolate_partitions(left, date_range)
    right_folders = _isolate_partitions(right, date_range)
    pending_swap = {
        "request": request,
        "table": right.spec.name,
        "add": left_folders,
        "drop": right_folders,
    }
    _replace_partitions(
        left,
        add=right_folders,
        drop=left_folders,
        marks={_PENDING_SWAP_KEY: pending_swap},
    )
    finish_swap(left)


def finish_swap(table: Table) -> dict[str, Any] | None:
    """Complete the pending swap recorded on ``table`` and return its request, or None if no swap is pending."""
    pending_swap = table.version().marks.get(_PENDING_SWAP_KEY)
    if not pending_swap:
        return None
    _replace_partitions(
        table.clone(pending_swap["table"]),
        add=pending_swap["add"],
        drop=pending_swap["drop"],
    )
    _replace_partitions(table, add=[], drop=[], marks={_PENDING_SWAP_KEY: None})
    return pending_swap["request"]


def _isolate_partitions(table: Table, date_range: DateRange) -> list[str]:
    folders = table.folders_within(date_range)
    folders_to_split = [
        folder
        for folder in folders
        if not date_range.contains(table.spec.partitioning.days(folder))
    ]
    if not folders_to_split:
        return folders
    daily_table = table.warehouse.table(
        replace(table.spec, partitioning=table.spec.partitioning.never_aging())
    )
    _replace_partitions(
        table,
        add=daily_table.write(table.read(folders_to_split)).folders,
        drop=folders_to_split,
    )
    return table.folders_within(date_range)


def _replace_partitions(
    table: Table,
    *,
    add: Sequence[str],
    drop: Sequence[str],
    marks: Mapping[str, Any] | None = None,
) -> None:
    current_version = table.version()
    table.publish(
        current_version, (set(current_version.folders) - set(drop)) | set(add), marks
    )


def backfill_nulls(table: Table, column: str, default: Any, *, months: int) -> int:
    """Replace nulls in ``column`` with ``default`` for the last ``months`` calendar months and any future-dated rows.

    The backfilled rows are written to a clone, which is swapped in only if no nulls remain in ``column``. After
    the swap, the clone holds the original rows. Returns the number of rows copied.
    """
    finish_swap(table)
    date_range = DateRange(
        first=first_day_of_recent_months(table.warehouse.as_of, months)
    )
    is_null = F.col(column).isNull()

    clone = table.clone(f"{table.spec.name}_backfill")
    copied_count = clone.replace(
        table.read_days(date_range).withColumn(
            column, F.coalesce(column, F.lit(default))
        )
    )
    assert_empty(
        clone.read().filter(is_null), f"{clone.spec.name}_has_no_null_{column}"
    )
    swap_partitions(table, clone, date_range)
    assert_empty(
        table.read_days(date_range).filter(is_null),
        f"{table.spec.name}_has_no_recent_null_{column}",
    )
    return copied_count


def compact(table: Table, max_folders: int = 8) -> int:
    """Compact the accumulated folders of a tiered or unpartitioned table. Returns the number of rows rewritten."""
    if isinstance(table.spec.partitioning, TieredPartitioning):
        return roll_over_tiers(table, max_folders)
    if table.spec.partitioning or len(table.version().folders) <= max_folders:
        return 0
    return table.replace(table.read())


def roll_over_tiers(table: Table, max_folders: int = 8) -> int:
    """Compact aged daily partitions into months and aged monthly ones into years. Returns the number of rows rewritten.

    Partitions that appends have fragmented into more than ``max_folders`` folders are also compacted.
    """
    current_version = table.version()
    partitioning = table.spec.partitioning
    folder_counts = Counter(map(partitioning.days, current_version.folders))
    folders_to_compact = [
        folder
        for folder in current_version.folders
        if partitioning.has_aged(folder, table.warehouse.as_of)
        or folder_counts[partitioning.days(folder)] > max_folders
    ]
    if not folders_to_compact:
        return 0
    compacted = table.write(table.read(folders_to_compact), regroup=True)
    table.publish(
        current_version,
        (set(current_version.folders) - set(folders_to_compact))
        | set(compacted.folders),
    )
    return compacted.rows

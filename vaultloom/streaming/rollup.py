"""Incremental upserts for tables with a ``Rollup``. Cost scales with batch size rather than table size."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from vaultloom.operators.partitions import compact
from vaultloom.sources.tables import Table


def upsert(
    table: Table, df: DataFrame, marks: Mapping[str, Any], compact_after: int = 16
) -> None:
    """Aggregate and append ``df`` once for the given ``marks``, compacting partial aggregates as they accumulate."""
    table.append(table.spec.rollup.combine(table.spec.conform(df)), marks)
    compact(table, max_folders=compact_after)


def await_and_compact(query: StreamingQuery, table: Table) -> DataFrame:
    """Wait for the query to terminate, compact the table's files to one row per key, and return its rows."""
    query.awaitTermination()
    compact(table, max_folders=1)
    return table.read()

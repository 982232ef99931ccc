"""Publish tables with data quality checks, either failing the whole write or quarantining invalid rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.operators.quality import (
    Check,
    Constraint,
    assert_empty,
    with_violation_reasons,
)
from vaultloom.session import run_concurrently
from vaultloom.sources.schema import Field, TableSpec
from vaultloom.sources.tables import RowsWritten, Table


def publish_if_valid(table: Table, df: DataFrame, checks: Sequence[Check]) -> int:
    """Overwrite the table with ``df``. If any row fails a check, raise and leave the table unchanged."""
    for check in checks:
        assert_empty(df.filter(check.broken()), check.name)
    return table.replace(df)


def get_quarantine_table(table: Table) -> Table:
    """Return the quarantine table where ``publish_valid_rows`` writes the rows rejected from ``table``."""
    fields = (*table.spec.fields, Field("reasons", "string"))
    return table.warehouse.table(TableSpec(f"{table.spec.name}_quarantine", fields))


def publish_valid_rows(
    table: Table,
    df: DataFrame,
    constraints: Sequence[Constraint],
    parents: Mapping[str, DataFrame],
) -> RowsWritten:
    """Overwrite the table with the rows that satisfy all constraints, and its quarantine table with the rest."""
    checked_df = with_violation_reasons(df, constraints, parents)
    quarantine = get_quarantine_table(table)
    is_valid = F.col("reasons") == ""
    writes = {
        table.spec.name: partial(
            table.replace, checked_df.filter(is_valid).drop("reasons")
        ),
        quarantine.spec.name: partial(quarantine.replace, checked_df.filter(~is_valid)),
    }
    return run_concurrently(df.sparkSession, writes)

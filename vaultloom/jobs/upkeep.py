"""Table maintenance that limits partition count growth over time."""

from __future__ import annotations

from functools import partial

from vaultloom.operators.partitions import compact
from vaultloom.session import run_concurrently
from vaultloom.sources.tables import RowsWritten, Warehouse


def roll_over_tables(warehouse: Warehouse) -> RowsWritten:
    """Compact every table: roll old partitions up into months and years, and merge small append directories."""
    jobs = {
        name: partial(compact, warehouse.open(name)) for name in warehouse.table_names()
    }
    return {
        name: row_count
        for name, row_count in run_concurrently(warehouse.spark, jobs).items()
        if row_count
    }

"""Ad hoc Spark SQL access to warehouse tables."""

from __future__ import annotations

from collections.abc import Iterable

from vaultloom.sources.tables import Warehouse


def register_views(
    warehouse: Warehouse, table_names: Iterable[str] | None = None
) -> None:
    """Register a temporary view of each table's currently published version. Defaults to all tables.

    The views preserve bucketing, so a hub joins its satellites on the hash key without a shuffle.
    """
    for name in warehouse.table_names() if table_names is None else table_names:
        warehouse.open(name).read_in_buckets().createOrReplaceTempView(name)

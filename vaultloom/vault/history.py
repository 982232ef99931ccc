"""Historized satellites, which append a version for each change (SCD Type 2) instead of being rebuilt."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultloom.vault import rows
from vaultloom.vault.model import Satellite, business_key_names
from vaultloom.vault.stored import StoredVault


def append_changes(
    vault: StoredVault, satellite: Satellite, snapshot: DataFrame
) -> int:
    """Append the rows of ``snapshot`` (one per key) that are new or differ from their latest version.

    Keys missing from the snapshot keep their current version. Snapshots must be loaded in chronological order,
    one per run timestamp: a second load with the same timestamp is a no-op.
    """
    table = vault.table(satellite)
    loaded_at = vault.warehouse.as_of.isoformat()
    if loaded_at < table.version().marks.get("load_dt", loaded_at):
        raise ValueError(
            f"{satellite.name} already holds a snapshot later than {loaded_at}"
        )

    keys = business_key_names(satellite)
    attributes = [attribute.name for attribute in satellite.attributes]
    latest = (
        table.read()
        .groupBy(*keys)
        .agg(F.max_by(F.struct(*attributes), "load_dt").alias("latest"))
    )
    joined = rows.build_satellite_rows(satellite, snapshot).join(latest, keys, "left")
    changed = joined.filter(~F.struct(*attributes).eqNullSafe(F.col("latest"))).drop(
        "latest"
    )
    return table.append(
        vault.stamp(rows.with_hash_keys(satellite, changed)), {"load_dt": loaded_at}
    )


def read_version_history(vault: StoredVault, satellite: Satellite) -> DataFrame:
    """Return all versions with ``load_end_dt``: the next version's load time, or null for the current version."""
    version_window = Window.partitionBy(*business_key_names(satellite)).orderBy(
        "load_dt"
    )
    return vault.read(satellite).withColumn(
        "load_end_dt", F.lead("load_dt").over(version_window)
    )

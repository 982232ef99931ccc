"""Jobs that load file deliveries through staging and the vault into the conversion mart.

A delivery is a directory that contains, for each of ``users``, ``groups``, ``dialogs`` and ``group_log``, either a
subdirectory of files or one flat file such as ``users.csv``, which may use CRLF or LF line endings. A job that
loads a single table also accepts the path to that table's flat file.

Every job here can be rerun after an interruption at any point, and produces the same tables as an uninterrupted run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.jobs.auditing import audit_constraints
from vaultloom.marts import star
from vaultloom.marts.conversion import group_conversion
from vaultloom.network import checks
from vaultloom.network.facts import Network, deduplicate_users
from vaultloom.network.model import (
    L_USER_GROUP_ACTIVITY,
    NETWORK_VAULT,
    S_AUTH_HISTORY,
    S_USER_SOCDEM_HISTORY,
)
from vaultloom.network.tables import DELIVERY_DIALECTS, GROUP_LOG, USERS
from vaultloom.session import run_concurrently
from vaultloom.sources.delimited import load_files
from vaultloom.sources.files import FileSystem
from vaultloom.sources.records import Dialect
from vaultloom.sources.schema import TableSpec
from vaultloom.sources.tables import RowsWritten, Warehouse
from vaultloom.vault.history import append_changes
from vaultloom.vault.model import VaultModel
from vaultloom.vault.stored import StoredVault

CONVERSION_MART = "mart_group_conversion"

Dialects = Mapping[str, Dialect] | None


def stage_delivery(
    warehouse: Warehouse,
    source: str,
    specs: Iterable[TableSpec] = tuple(DELIVERY_DIALECTS),
    dialects: Dialects = None,
) -> RowsWritten:
    """Overwrite the staging tables and their reject tables with the delivery at ``source``.

    ``dialects`` overrides the default file format, keyed by table name.
    """

    def stage_table(spec: TableSpec) -> RowsWritten:
        flat_file = (
            source
            if source.endswith(f"/{spec.name}.csv")
            else f"{source}/{spec.name}.csv"
        )
        is_flat = FileSystem(warehouse.spark, source).exists(flat_file)
        dialect = (dialects or {}).get(spec.name) or DELIVERY_DIALECTS[spec]
        path = flat_file if is_flat else f"{source}/{spec.name}"
        return load_files(
            warehouse.table(spec), path, replace(dialect, crlf=dialect.crlf or is_flat)
        )

    return _run_jobs(
        warehouse, {spec.name: partial(stage_table, spec) for spec in specs}
    )


def load_vault(warehouse: Warehouse, *, strict: bool = False) -> RowsWritten:
    """Load the vault from staging.

    With ``strict``, a row that would be quarantined fails the job before any link is written.
    """
    model = NETWORK_VAULT.strict() if strict else NETWORK_VAULT
    return StoredVault(warehouse).load(model, Network.staged_in(warehouse).tables)


def take_delivery(
    warehouse: Warehouse, source: str, dialects: Dialects = None
) -> RowsWritten:
    """Reload staging, append new hub and link rows, and rebuild the satellites."""
    return stage_delivery(warehouse, source, dialects=dialects) | load_vault(warehouse)


def refresh_group_log(
    warehouse: Warehouse,
    source: str,
    *,
    with_events: bool = False,
    dialects: Dialects = None,
) -> RowsWritten:
    """Reload only the membership log and append its new user-group links.

    With ``with_events``, new events are also appended to their satellite, so that they reach the
    marts before the next full delivery.
    """
    rows_written = stage_delivery(warehouse, source, [GROUP_LOG], dialects)
    group_log = warehouse.read(GROUP_LOG.name)
    vault = StoredVault(warehouse)
    rows_written |= vault.load(
        VaultModel(links=(L_USER_GROUP_ACTIVITY,)), {GROUP_LOG.name: group_log}
    )
    if with_events:
        rows_written[S_AUTH_HISTORY.name] = vault.append_events(
            S_AUTH_HISTORY, group_log
        )
    return rows_written


def retry_quarantine(warehouse: Warehouse) -> RowsWritten:
    """Load links for quarantined rows whose late-arriving user or group is now in its hub.

    The half-hourly log arrives ahead of the user and group deliveries, so a new user's or group's first events
    are usually quarantined. The quarantine itself is an audit trail and is left unchanged.
    """
    vault = StoredVault(warehouse)
    links = [link for link in NETWORK_VAULT.links if vault.has_quarantine(link)]
    rows_written = run_concurrently(
        warehouse.spark,
        {link.name: partial(vault.relink_quarantined, link) for link in links},
    )
    if L_USER_GROUP_ACTIVITY in links:
        rows_written[S_AUTH_HISTORY.name] = vault.append_events(
            S_AUTH_HISTORY, vault.quarantined(L_USER_GROUP_ACTIVITY)
        )
    return rows_written


def record_user_history(warehouse: Warehouse, users: DataFrame) -> RowsWritten:
    """Append a version for every user in the ``users`` snapshot who is new or whose country or age changed."""
    (country_field,) = [field for field in USERS.fields if field.name == "country"]
    snapshot = deduplicate_users(
        users.withColumn(
            "country", F.col("country").substr(1, country_field.max_length)
        )
    )
    return {
        S_USER_SOCDEM_HISTORY.name: append_changes(
            StoredVault(warehouse), S_USER_SOCDEM_HISTORY, snapshot
        )
    }


def check_staging(warehouse: Warehouse) -> RowsWritten:
    """Write data quality reports on the staged keys and dates, and record all constraint violations."""
    network = Network.staged_in(warehouse)
    reports = {
        "check_key_counts": checks.count_keys(network),
        "check_date_bounds": checks.check_date_bounds(network, warehouse.as_of),
        "check_missing_admins": checks.count_missing_admins(network),
        "check_user_mentions": checks.check_user_references(network),
    }
    write_jobs = {
        name: partial(warehouse.store, name, df) for name, df in reports.items()
    }
    return run_concurrently(warehouse.spark, write_jobs) | audit_constraints(warehouse)


def publish_conversion_mart(warehouse: Warehouse) -> RowsWritten:
    """Build the conversion mart from the stored vault and publish it."""
    return {
        CONVERSION_MART: warehouse.store(
            CONVERSION_MART, group_conversion(_require_loaded_vault(warehouse))
        )
    }


def publish_star(warehouse: Warehouse) -> RowsWritten:
    """Rebuild the user and group dimensions and the daily activity fact table from the stored vault.

    The fact table is published last, so that it never references a key missing from a dimension.
    """
    vault = _require_loaded_vault(warehouse)
    dimensions = {
        star.DIM_USER: star.build_user_dimension(vault),
        star.DIM_GROUP: star.build_group_dimension(vault),
    }
    write_jobs = {
        spec.name: partial(warehouse.table(spec).replace, df)
        for spec, df in dimensions.items()
    }
    rows_written = run_concurrently(warehouse.spark, write_jobs)
    return rows_written | {
        star.FACT_ACTIVITY.name: warehouse.table(star.FACT_ACTIVITY).replace(
            star.build_daily_activity_fact(vault)
        )
    }


def run_warehouse(
    warehouse: Warehouse, source: str, dialects: Dialects = None
) -> RowsWritten:
    """Run the full pipeline from files to the published mart. Quality issues are reported but do not block the load."""
    rows_written = stage_delivery(warehouse, source, dialects=dialects)
    jobs = {
        "checks": partial(check_staging, warehouse),
        "vault": partial(load_vault, warehouse),
    }
    return (
        rows_written | _run_jobs(warehouse, jobs) | publish_conversion_mart(warehouse)
    )


def _require_loaded_vault(warehouse: Warehouse) -> StoredVault:
    missing_tables = {entity.name for entity in NETWORK_VAULT.entities} - set(
        warehouse.table_names()
    )
    if missing_tables:
        raise LookupError(
            f"load the vault first: {warehouse.root} lacks {', '.join(sorted(missing_tables))}"
        )
    return StoredVault(warehouse)


def _run_jobs(
    warehouse: Warehouse, jobs: Mapping[str, Callable[[], RowsWritten]]
) -> RowsWritten:
    results = run_concurrently(warehouse.spark, jobs).values()
    return {
        table: row_count for result in results for table, row_count in result.items()
    }

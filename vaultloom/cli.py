"""Command-line interface with one subcommand per job. Each prints its written row counts as JSON."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime

from vaultloom.jobs import adhoc, auditing, deliveries, erasure, members, upkeep
from vaultloom.network.tables import DELIVERY_DIALECTS, USERS
from vaultloom.session import build_session
from vaultloom.sources.records import Dialect
from vaultloom.sources.tables import RowsWritten, Warehouse
from vaultloom.streaming import loads


def _record_user_history(warehouse: Warehouse) -> RowsWritten:
    """Add a version for every staged user who is new or whose country or age changed."""
    return deliveries.record_user_history(warehouse, warehouse.read(USERS.name))


def _load_members(
    warehouse: Warehouse, source: str, delimiter: str, crlf: bool
) -> RowsWritten:
    """Overwrite the members table from unquoted delimited files, rejecting rows whose email is too long."""
    return members.load_members(warehouse, source, Dialect(delimiter, crlf=crlf))


def _erase_users(warehouse: Warehouse, source: str) -> dict[str, list]:
    """Erase the users listed in a Parquet table from the vault, and report the stale folders left to delete."""
    tables, folders = erasure.erase_users(
        warehouse, warehouse.spark.read.parquet(source)
    )
    return {
        "tables": [table._asdict() for table in tables],
        "folders_to_delete": folders,
    }


def _parse_dialects(delimiters: list[str], crlf: bool) -> dict[str, Dialect]:
    """Return the default delivery dialects with ``TABLE=CHARACTER`` or ``CHARACTER`` (all tables) overrides applied."""
    dialects = {
        spec.name: replace(dialect, crlf=crlf)
        for spec, dialect in DELIVERY_DIALECTS.items()
    }
    for override in delimiters:
        table, delimiter = override[:-1].removesuffix("="), override[-1:]
        if table and table not in dialects:
            raise ValueError(f"--delimiter {override}: a delivery has no table {table}")
        dialects |= {
            name: replace(dialects[name], delimiter=delimiter)
            for name in ([table] if table else dialects)
        }
    return dialects


def _merge_members(warehouse: Warehouse, source: str, null_safe: bool) -> RowsWritten:
    """Upsert a Parquet increment into the members table."""
    return members.merge_members(
        warehouse, warehouse.spark.read.parquet(source), null_safe=null_safe
    )


def _merge_backlog(warehouse: Warehouse, source: str) -> RowsWritten:
    """Merge any unapplied numbered increments from a Parquet table into the members table."""
    return members.merge_member_backlog(warehouse, warehouse.spark.read.parquet(source))


def _watch_log(
    warehouse: Warehouse, source: str, every: str | None, link: bool
) -> dict[str, int]:
    """Stage each membership log file exactly once as it arrives in a landing folder."""
    query = loads.stage_log_files(warehouse, source, every=every, link=link)
    query.awaitTermination()
    return {
        "batches": sum(progress.numInputRows > 0 for progress in query.recentProgress)
    }


def _run_sql(
    warehouse: Warehouse, statement: str, into: str | None
) -> RowsWritten | None:
    """Run Spark SQL against the warehouse tables, and show the first rows or save the full result."""
    adhoc.register_views(
        warehouse,
        [name for name in warehouse.table_names() if name.lower() in statement.lower()],
    )
    result_df = warehouse.spark.sql(statement)
    if into:
        return {into: warehouse.store(into, result_df)}
    result_df.show(truncate=False)
    return None


def _list_retired_folders(warehouse: Warehouse) -> list[str]:
    """List the data folders that are no longer referenced by any table."""
    return warehouse.retired_folders()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="vaultloom", description="Run a job on a warehouse."
    )
    parser.add_argument(
        "--warehouse",
        required=True,
        help="the warehouse's folder, on any Hadoop file system",
    )
    parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="the run time, with no zone (default: UTC now)",
    )
    parser.add_argument(
        "--cores", type=int, help="run on this machine with so many cores"
    )
    parser.add_argument(
        "--buckets",
        type=int,
        help="the buckets of each new vault table (default: half the cores)",
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_command(
        name: str, job: Callable, source_help: str | None = None
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0].replace("``", "")
        )
        subparser.set_defaults(job=job)
        if source_help:
            subparser.add_argument("source", help=source_help)
        return subparser

    path_help = "a file, folder or glob"
    crlf_help = "accept Windows line ends"

    def add_staging_command(name: str, job: Callable) -> argparse.ArgumentParser:
        subparser = add_command(
            name,
            job,
            "a folder with a subfolder or a .csv file for users, groups, dialogs and group_log",
        )
        subparser.add_argument(
            "--delimiter",
            action="append",
            default=[],
            dest="delimiters",
            metavar="[TABLE=]CHARACTER",
        )
        subparser.add_argument(
            "--crlf", action="store_true", help=f"{crlf_help} in subfolders too"
        )
        return subparser

    add_staging_command("run", deliveries.run_warehouse)
    add_staging_command("stage", deliveries.stage_delivery)
    add_command("check", deliveries.check_staging)
    add_command("audit", auditing.audit_constraints)
    load_vault_parser = add_command("load-vault", deliveries.load_vault)
    load_vault_parser.add_argument(
        "--strict", action="store_true", help="fail on a row that would be quarantined"
    )
    add_staging_command("take-delivery", deliveries.take_delivery)
    refresh_parser = add_staging_command("refresh-log", deliveries.refresh_group_log)
    refresh_parser.add_argument(
        "--with-events",
        action="store_true",
        help="also append unseen events to their satellite",
    )
    add_command("retry-quarantine", deliveries.retry_quarantine)
    add_command("record-history", _record_user_history)
    add_command("publish-mart", deliveries.publish_conversion_mart)
    add_command("publish-star", deliveries.publish_star)
    add_command("erase-users", _erase_users, "a Parquet table with the column user_id")
    watch_parser = add_command(
        "watch-log", _watch_log, "the folder in which log files land"
    )
    watch_parser.add_argument(
        "--every",
        help="keep running at an interval such as '30 minutes' (default: drain and stop)",
    )
    watch_parser.add_argument(
        "--link",
        action="store_true",
        help="also append unseen user-group links to the vault",
    )
    load_members_parser = add_command("load-members", _load_members, path_help)
    load_members_parser.add_argument("--delimiter", default=",")
    load_members_parser.add_argument("--crlf", action="store_true", help=crlf_help)
    add_command("load-archive", members.load_message_archive, path_help)
    add_command("append-messages", members.append_messages, path_help)
    merge_parser = add_command("merge-members", _merge_members, "a Parquet table")
    merge_parser.add_argument(
        "--null-safe",
        action="store_true",
        help="also apply changes that are only to or from null",
    )
    add_command("merge-backlog", _merge_backlog, "a Parquet table")
    add_command("backfill-types", members.backfill_message_types)
    add_command("roll-over", upkeep.roll_over_tables)
    add_command("retired-folders", _list_retired_folders)
    sql_parser = add_command("sql", _run_sql)
    sql_parser.add_argument("statement")
    sql_parser.add_argument("--into", help="the table to replace with the result")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job, root, as_of, cores = (
        options.pop(name) for name in ("job", "warehouse", "as_of", "cores")
    )
    if "delimiters" in options:
        options["dialects"] = _parse_dialects(
            options.pop("delimiters"), options.pop("crlf")
        )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("vaultloom").setLevel(logging.INFO)
    warehouse = Warehouse(build_session(cores), root, buckets=options.pop("buckets"))
    report = job(warehouse.at(as_of) if as_of else warehouse, **options)
    if report is not None:
        print(json.dumps(report, indent=2))

"""Streaming loads into staging and the vault.

The stored tables are the only state. No watermark is needed, so late rows are never dropped and duplicates
are detected no matter how long after the original they arrive.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from vaultloom.network import model
from vaultloom.network.tables import DELIVERY_DIALECTS, GROUP_LOG
from vaultloom.sources.delimited import load_records, get_reject_table
from vaultloom.sources.records import read_lines, records_from_lines
from vaultloom.sources.schema import Field
from vaultloom.sources.tables import Warehouse
from vaultloom.streaming.batches import MicroBatch, start_stream
from vaultloom.vault.model import OrphanPolicy, VaultModel
from vaultloom.vault.stored import StoredVault, journal_spec, quarantine_name

LANDED_LOG = replace(
    GROUP_LOG,
    name="group_log_landed",
    fields=(Field("source_file", "string"), *GROUP_LOG.fields),
)

_LINK_TABLES = (
    model.L_USER_GROUP_ACTIVITY.name,
    quarantine_name(model.L_USER_GROUP_ACTIVITY),
)


def stage_log_files(
    warehouse: Warehouse,
    landing_dir: str,
    *,
    link: bool = False,
    files_per_batch: int = 1000,
    every: str | None = None,
) -> StreamingQuery:
    """Append each new membership log file to ``LANDED_LOG`` exactly once. Files are identified by name.

    If ``link`` is set, also append new user-group links from the valid rows to the vault.
    """
    dialect = DELIVERY_DIALECTS[GROUP_LOG]

    def process_batch(batch: MicroBatch) -> None:
        records = records_from_lines(batch.rows, dialect)
        table = batch.warehouse.table(LANDED_LOG)
        load_records(
            table,
            records,
            dialect,
            fields=GROUP_LOG.fields,
            append=True,
            marks=batch.marks,
        )
        if link:
            _append_links(
                replace(
                    batch, rows=table.read(table.newest_folders()).drop("source_file")
                )
            )

    reader = warehouse.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    # By default, Spark ignores files more than a week older than the newest one.
    lines = read_lines(reader.option("maxFileAge", "36500d"), landing_dir)
    table_names = [
        LANDED_LOG.name,
        get_reject_table(warehouse.table(LANDED_LOG)).spec.name,
        *(_LINK_TABLES if link else ()),
    ]
    return start_stream(
        warehouse, "log_files", lines, process_batch, every=every, growing=table_names
    )


def load_links(
    warehouse: Warehouse, group_log: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Append new user-group links and quarantine rows whose user or group is missing from the hubs.

    Pass ``every=HALF_HOURLY`` to keep running; by default the stream stops after processing all available input.
    """
    return start_stream(
        warehouse, "links", group_log, _append_links, every=every, growing=_LINK_TABLES
    )


def _append_links(batch: MicroBatch) -> None:
    link_model = VaultModel(links=(model.L_USER_GROUP_ACTIVITY,))
    StoredVault(batch.warehouse).load(
        link_model, {"group_log": batch.rows}, batch.marks
    )


def load_events(
    warehouse: Warehouse, group_log: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Load links for known users and groups, then append their deduplicated events to the event satellite."""
    link_model = VaultModel(
        links=(replace(model.L_USER_GROUP_ACTIVITY, orphans=OrphanPolicy.DROP),)
    )

    def process_batch(batch: MicroBatch) -> None:
        vault = StoredVault(batch.warehouse)
        vault.load(link_model, {"group_log": batch.rows})
        vault.append_events(model.S_AUTH_HISTORY, batch.rows)

    table_names = [
        model.L_USER_GROUP_ACTIVITY.name,
        model.S_AUTH_HISTORY.name,
        journal_spec(model.S_AUTH_HISTORY).name,
    ]
    return start_stream(
        warehouse, "events", group_log, process_batch, every=every, growing=table_names
    )


def load_messages(
    warehouse: Warehouse, dialogs: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Append new messages to their hub and, once that is published, to the sender and group links."""
    message_model = VaultModel(
        hubs=(model.H_DIALOGS,), links=(model.L_USER_MESSAGE, model.L_GROUPS_DIALOGS)
    )

    def process_batch(batch: MicroBatch) -> None:
        StoredVault(batch.warehouse).load(message_model, {"dialogs": batch.rows})

    message_keys = dialogs.select(
        "message_id", "message_ts", "message_from", "message_group"
    )
    table_names = [entity.name for entity in message_model.entities]
    return start_stream(
        warehouse,
        "messages",
        message_keys,
        process_batch,
        every=every,
        growing=table_names,
    )

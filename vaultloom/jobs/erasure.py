"""Erase users' data from the stored vault."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import partial, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.network import model
from vaultloom.operators.joins import distinct_ids, flag_existing_keys
from vaultloom.operators.quality import assert_empty
from vaultloom.session import run_concurrently
from vaultloom.sources.scratch import materialize
from vaultloom.sources.tables import Table, Warehouse
from vaultloom.vault.audit import find_dangling_references
from vaultloom.vault.stored import StoredVault, journal_spec


class TableErasureStats(NamedTuple):
    table_name: str
    rows_before: int
    rows_deleted: int
    rows_changed: int
    rows_after: int


class ErasureReport(NamedTuple):
    """Per-table erasure statistics, and the folders of old table versions that the caller must still delete."""

    tables: list[TableErasureStats]
    folders_to_delete: list[str]


@dataclass(frozen=True)
class _ErasureRule:
    """Delete rows whose ``owner`` is erased. ``mentions`` maps other user ID columns to the columns nulled on erasure."""

    table: str
    owner: str | None = "user_id"
    mentions: dict[str, tuple[str, ...]] = field(default_factory=dict)


_ACTOR_REFERENCES = {"user_id_from": ("user_id_from",)}
_MESSAGE_USER_REFERENCES = {
    "message_from": ("message_from", "message"),
    "message_to": ("message_to",),
}

# Process child tables before their parents, so that an interrupted job never leaves dangling references.
_ERASURE_RULE_LAYERS = (
    (
        _ErasureRule(model.S_USER_SOCDEM.name),
        _ErasureRule(model.S_USER_SOCDEM_HISTORY.name),
        _ErasureRule(model.S_USER_CHATINFO.name),
        _ErasureRule(model.S_ADMINS.name),
        _ErasureRule(model.S_AUTH_HISTORY.name, mentions=_ACTOR_REFERENCES),
        _ErasureRule(
            journal_spec(model.S_AUTH_HISTORY).name, mentions=_ACTOR_REFERENCES
        ),
        _ErasureRule(
            model.S_DIALOG_INFO.name, owner=None, mentions=_MESSAGE_USER_REFERENCES
        ),
    ),
    (
        _ErasureRule(model.L_USER_MESSAGE.name),
        _ErasureRule(model.L_ADMINS.name),
        _ErasureRule(model.L_USER_GROUP_ACTIVITY.name),
    ),
    (_ErasureRule(model.H_USERS.name),),
)


def erase_users(warehouse: Warehouse, users: DataFrame) -> ErasureReport:
    """Erase the users in the ``user_id`` column, along with their attributes, links, events and message texts.

    Other users' rows are kept, with references to erased users nulled. A rerun completes an interrupted erasure
    and is a no-op after a finished one. Staging and quarantine tables, which hold raw deliveries, are not modified.

    Old table versions are deleted only if this run wrote them. Versions from earlier runs are just reported, and
    the erasure is not complete until the caller has deleted them.
    """
    erased_ids = materialize(distinct_ids(users, "user_id", "id"))
    existing_tables = warehouse.table_names()
    table_stats: list[TableErasureStats] = []
    for layer in _ERASURE_RULE_LAYERS:
        rules = [rule for rule in layer if rule.table in existing_tables]
        jobs = {
            rule.table: partial(
                _erase_from_table, warehouse.open(rule.table), rule, erased_ids
            )
            for rule in rules
        }
        table_stats += run_concurrently(warehouse.spark, jobs).values()
    assert_empty(
        find_dangling_references(StoredVault(warehouse), model.NETWORK_VAULT),
        "vault_has_no_dangling_rows",
    )
    return ErasureReport(
        table_stats,
        warehouse.discard_old_copies(stats.table_name for stats in table_stats),
    )


def _erase_from_table(
    table: Table, rule: _ErasureRule, erased: DataFrame
) -> TableErasureStats:
    df = table.read()
    for column in filter(None, (rule.owner, *rule.mentions)):
        df = flag_existing_keys(df, column, erased, "id", f"_erased_{column}")
    should_delete = F.col(f"_erased_{rule.owner}") if rule.owner else F.lit(False)
    should_redact = reduce(
        or_, [F.col(f"_erased_{column}") for column in rule.mentions], F.lit(False)
    )
    rows_before, rows_deleted, rows_changed = df.agg(
        F.count("*"),
        F.count_if(should_delete),
        F.count_if(should_redact & ~should_delete),
    ).first()
    if not rows_deleted and not rows_changed:
        return TableErasureStats(rule.table, rows_before, 0, 0, rows_before)
    redacted_cols = {
        name: F.when(~F.col(f"_erased_{column}"), F.col(name))
        for column, names in rule.mentions.items()
        for name in names
    }
    rows_after = table.replace(
        df.filter(~should_delete).withColumns(redacted_cols).select(table.spec.columns)
    )
    return TableErasureStats(
        rule.table, rows_before, rows_deleted, rows_changed, rows_after
    )

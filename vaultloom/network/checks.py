"""Data quality checks on the keys, dates and foreign keys of staging tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultloom.network.facts import Network
from vaultloom.operators import quality
from vaultloom.operators.frames import add_label_columns, union_all
from vaultloom.operators.joins import flag_existing_keys, keep_unknown

NETWORK_LAUNCH_DATE = datetime(2020, 9, 3)

_KEY_COLUMNS = {"users": "id", "groups": "id", "dialogs": "message_id"}
_TIMESTAMP_COLUMNS = {
    "users": "registration_dt",
    "groups": "registration_dt",
    "dialogs": "message_ts",
}


def count_keys(network: Network) -> DataFrame:
    """Return the row count and distinct key count of each table."""
    return union_all(
        add_label_columns(quality.key_counts(network.tables[name], key), dataset=name)
        for name, key in _KEY_COLUMNS.items()
    )


def check_date_bounds(network: Network, as_of: datetime) -> DataFrame:
    """Check whether each table's timestamps fall between the network launch date and ``as_of``."""
    return union_all(
        add_label_columns(
            quality.date_bounds(
                network.tables[name], column, floor=NETWORK_LAUNCH_DATE, as_of=as_of
            ),
            dataset=name,
        )
        for name, column in _TIMESTAMP_COLUMNS.items()
    )


def count_missing_admins(network: Network) -> DataFrame:
    """Count the group rows whose ``admin_id`` is null or missing from the users table."""
    unmatched_admins = keep_unknown(
        quality.value_counts(network.groups, "admin_id"),
        "admin_id",
        network.users,
        "id",
    )
    return unmatched_admins.agg(
        _count_rows_where(F.lit(True)).alias("missing_admins_count")
    )


def check_user_references(network: Network) -> DataFrame:
    """Return four labelled referential integrity counts for admin, sender and receiver ids.

    Rows are pre-aggregated by role and id, so messages are scanned once and only ids are joined.
    """
    roles = {"message_from": "sender", "message_to": "receiver"}
    user_refs = network.dialogs.withColumnsRenamed(roles).unpivot(
        [], list(roles.values()), "role", "user_id"
    )
    user_refs = user_refs.unionByName(
        add_label_columns(
            network.groups.select(F.col("admin_id").alias("user_id")), role="admin"
        )
    )
    ref_counts = flag_existing_keys(
        quality.value_counts(user_refs, "role", "user_id"),
        "user_id",
        network.users,
        "id",
        "known",
    )

    role = F.col("role")
    is_null = F.col("user_id").isNull()
    user_exists = F.col("known")
    conditions = {
        "missing group admin info": (role == "admin") & is_null,
        "missing sender info": (role == "sender") & ~is_null & ~user_exists,
        "missing receiver info": (role == "receiver") & ~is_null & ~user_exists,
        "norm receiver info": (role == "receiver") & user_exists,
    }
    totals = ref_counts.agg(
        *[
            _count_rows_where(condition).alias(label)
            for label, condition in conditions.items()
        ]
    )
    return totals.unpivot([], list(conditions), "info", "missing_info_count")


def _count_rows_where(condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col("row_count"))), F.lit(0))

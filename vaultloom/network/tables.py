"""Schemas and input file formats for the network's staging tables and the sandbox tables."""

from __future__ import annotations

from vaultloom.sources.partitioning import TieredPartitioning
from vaultloom.sources.records import Dialect
from vaultloom.sources.schema import Field, TableSpec

USERS = TableSpec(
    "users",
    (
        Field("id", "bigint", required=True),
        Field("chat_name", "string", max_length=200),
        Field("registration_dt", "timestamp_ntz"),
        Field("country", "string", max_length=200),
        Field("age", "bigint"),
    ),
    sort_by=("id",),
)

GROUPS = TableSpec(
    "groups",
    (
        Field("id", "bigint", required=True),
        Field("admin_id", "bigint"),
        Field("group_name", "string", max_length=100),
        Field("registration_dt", "timestamp_ntz"),
        Field("is_private", "boolean"),
    ),
    TieredPartitioning("registration_dt"),
    sort_by=("id", "admin_id"),
)

DIALOGS = TableSpec(
    "dialogs",
    (
        Field("message_id", "bigint", required=True),
        Field("message_ts", "timestamp_ntz"),
        Field("message_from", "bigint"),
        Field("message_to", "bigint"),
        Field("message", "string", max_length=1000),
        Field("message_group", "bigint"),
    ),
    TieredPartitioning("message_ts"),
    sort_by=("message_id",),
)

GROUP_LOG = TableSpec(
    "group_log",
    (
        Field("group_id", "bigint"),
        Field("user_id", "bigint"),
        Field("user_id_from", "bigint"),
        Field("event", "string", max_length=20),
        Field("event_datetime", "timestamp_ntz"),
    ),
    TieredPartitioning("event_datetime"),
    sort_by=("group_id", "user_id"),
)

# A delivery contains one directory of files per staging table, named after the table.
DELIVERY_DIALECTS = {
    USERS: Dialect(quoted=True, header=True),
    GROUPS: Dialect(quoted=True, header=True),
    DIALOGS: Dialect(quoted=True, header=True),
    GROUP_LOG: Dialect(header=True),
}

MEMBERS = TableSpec(
    "members",
    (
        Field("id", "bigint", required=True),
        Field("age", "bigint"),
        Field("gender", "string", max_length=8),
        Field("email", "string", max_length=256, enforce_length=True),
    ),
    sort_by=("id",),
)

NARROW_MEMBERS = TableSpec(
    "members_narrow",
    (
        Field("id", "bigint", required=True),
        Field("age", "bigint"),
        Field("gender", "string", max_length=1),
        Field("email", "string", max_length=50),
    ),
    sort_by=("id",),
)

MEMBER_INCREMENTS = MEMBERS.named("members_inc", Field("batch_no", "int"))

# Backfills go back this many months, so messages stay in daily partitions for that long.
BACKFILL_MONTHS = 4

MEMBER_DIALOGS = TableSpec(
    "member_dialogs",
    (
        Field("message_id", "bigint", required=True),
        Field("message_ts", "timestamp_ntz", required=True),
        Field("message_from", "bigint", required=True),
        Field("message_to", "bigint", required=True),
        Field("message", "string", max_length=1000),
        Field("message_type", "string", max_length=100),
    ),
    TieredPartitioning("message_ts", months=BACKFILL_MONTHS),
    sort_by=("message_from", "message_ts"),
)

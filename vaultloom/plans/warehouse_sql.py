"""Expected results of the warehouse-wide jobs, in DuckDB SQL."""

from __future__ import annotations

from vaultloom.plans.ingest_sql import DELIVERED_USER_IDS, STAGED
from vaultloom.plans.shared_sql import (
    MATCHED_LOG,
    PREVIOUS_DELIVERY_TIME,
    RUN_TIME,
    union_all,
)
from vaultloom.plans.vault_sql import HUBS, LINKS, TYPED_TABLES, hub_keys, linked_pairs


def _rows_by_load_sql(name: str, first_load: str, second_load: str) -> str:
    return f"""
    SELECT '{name}' AS table_name, first_id, second_id, min(load_dt) AS load_dt FROM (
        SELECT *, {PREVIOUS_DELIVERY_TIME} FROM {first_load} UNION ALL SELECT *, {RUN_TIME} FROM {second_load}
    ) AS loaded(first_id, second_id, load_dt) GROUP BY ALL"""


def _padded_hub_keys_sql(hub: str, tables: dict[str, str]) -> str:
    return f"(SELECT *, NULL::BIGINT FROM {hub_keys(hub, tables)})"


ROWS_BY_LOAD = union_all(
    [
        *[
            _rows_by_load_sql(
                hub,
                _padded_hub_keys_sql(hub, TYPED_TABLES),
                _padded_hub_keys_sql(hub, STAGED),
            )
            for hub in HUBS
        ],
        *[
            _rows_by_load_sql(
                link, linked_pairs(link), linked_pairs(link, TYPED_TABLES, STAGED)
            )
            for link in LINKS
        ],
    ]
)

# SQL predicate matching the rows that violate each constraint. Placeholders refer to one delivery's tables.
_VIOLATION_CONDITIONS = {
    ("users", "id", "primary_key"): "id IS NULL OR count(*) OVER (PARTITION BY id) > 1",
    (
        "groups",
        "id",
        "primary_key",
    ): "id IS NULL OR count(*) OVER (PARTITION BY id) > 1",
    (
        "dialogs",
        "message_id",
        "primary_key",
    ): "message_id IS NULL OR count(*) OVER (PARTITION BY message_id) > 1",
    ("groups", "admin_id", "foreign_key"): "admin_id NOT IN (SELECT id FROM {users})",
    (
        "dialogs",
        "message_from",
        "foreign_key",
    ): "message_from NOT IN (SELECT id FROM {users})",
    (
        "dialogs",
        "message_to",
        "foreign_key",
    ): "message_to NOT IN (SELECT id FROM {users})",
    (
        "dialogs",
        "message_group",
        "foreign_key",
    ): "message_group NOT IN (SELECT id FROM {groups})",
    ("group_log", "user_id", "foreign_key"): "user_id NOT IN (SELECT id FROM {users})",
    (
        "group_log",
        "user_id_from",
        "foreign_key",
    ): "user_id_from NOT IN (SELECT id FROM {users})",
    (
        "group_log",
        "group_id",
        "foreign_key",
    ): "group_id NOT IN (SELECT id FROM {groups})",
    ("users", "age", "check"): "age < 0",
    ("users", "chat_name", "check"): "length(chat_name) > 200",
    ("users", "country", "check"): "length(country) > 200",
    ("groups", "group_name", "check"): "length(group_name) > 100",
    ("groups", "is_private", "check"): "false",
    ("dialogs", "message", "check"): "length(message) > 1000",
}

CONSTRAINT_AUDITS = f"""
WITH {", ".join(f"staged_{name} AS MATERIALIZED {query}" for name, query in STAGED.items())}
""" + union_all(
    f"""SELECT {audit_time} AS audit_dt, '{table}' AS table_name, '{column}' AS column_name, '{kind}' AS kind,
        count(*) AS rows_checked, count(*) FILTER (broken) AS violating_rows, violating_rows = 0 AS passed
    FROM (SELECT {predicate.format(**tables)} AS broken FROM {tables[table]})"""
    for audit_time, tables in (
        (PREVIOUS_DELIVERY_TIME, TYPED_TABLES),
        (RUN_TIME, {name: f"staged_{name}" for name in STAGED}),
    )
    for (table, column, kind), predicate in _VIOLATION_CONDITIONS.items()
)

DAILY_ACTIVITY = f"""
WITH activity(happened_at, user_id, group_id, event) AS (
    SELECT event_datetime, user_id, group_id, event
    FROM (SELECT DISTINCT * FROM {MATCHED_LOG}) WHERE event IN ('add', 'leave')
    UNION ALL
    SELECT sent_at, message_from, message_group, 'message'
    FROM {linked_pairs("l_user_message")} AS senders
    JOIN (SELECT message_id, min(message_ts) AS sent_at FROM dialogs GROUP BY ALL) USING (message_id)
    LEFT JOIN {linked_pairs("l_groups_dialogs")} AS places USING (message_id)
), facts AS (
    SELECT happened_at::DATE AS activity_day, user_id, group_id, count(*) FILTER (event = 'add') AS adds,
        count(*) FILTER (event = 'leave') AS leaves, count(*) FILTER (event = 'message') AS messages
    FROM activity GROUP BY ALL
), people AS (
    SELECT id AS user_id, country, age FROM social_users
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY country NULLS LAST, age NULLS LAST) = 1
), places AS (
    SELECT id AS group_id, min(group_name) AS group_name, max(is_private) AS is_private FROM social_groups GROUP BY id
)
SELECT facts.*, country, age, group_name, is_private
FROM facts JOIN people USING (user_id) LEFT JOIN places USING (group_id)
"""

# Maps each table to (source relation, user ID column that triggers a delete, user ID columns that trigger an update).
_ERASURE_TARGETS = {
    "h_users": (hub_keys("h_users", TYPED_TABLES), "id", []),
    "s_user_socdem": ("social_users", "id", []),
    "s_user_chatinfo": ("social_users", "id", []),
    "l_user_message": (linked_pairs("l_user_message"), "message_from", []),
    "l_admins": (linked_pairs("l_admins"), "admin_id", []),
    "s_admins": (linked_pairs("l_admins"), "admin_id", []),
    "l_user_group_activity": (linked_pairs("l_user_group_activity"), "user_id", []),
    "s_auth_history": (MATCHED_LOG, "user_id", ["user_id_from"]),
    "s_dialog_info": (
        "dialogs WHERE message_id IS NOT NULL",
        "NULL",
        ["message_from", "message_to"],
    ),
}

ERASURE_COUNTS = f"""
WITH departed AS MATERIALIZED (SELECT id FROM social_users WHERE id NOT IN {DELIVERED_USER_IDS})
""" + union_all(
    f"""SELECT '{name}' AS table_name, count(*) AS rows_before, count(*) FILTER (goes) AS rows_deleted,
        count(*) FILTER (changes AND goes IS NOT TRUE) AS rows_changed, rows_before - rows_deleted AS rows_after
    FROM (
        SELECT {owner_column} IN (FROM departed) AS goes,
            {" OR ".join(["false", *[f"{column} IN (FROM departed)" for column in reference_columns]])} AS changes
        FROM {relation}
    )"""
    for name, (relation, owner_column, reference_columns) in _ERASURE_TARGETS.items()
)

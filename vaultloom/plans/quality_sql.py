"""DuckDB SQL equivalents of the data quality reports."""

from __future__ import annotations

from vaultloom.plans.shared_sql import GROUP_IDS, RUN_TIME, USER_IDS, union_all
from vaultloom.plans.vault_sql import LINKS, linked_pairs, linked_rows

_DATASETS = [
    ("users", "social_users", "id", "registration_dt"),
    ("groups", "social_groups", "id", "registration_dt"),
    ("dialogs", "dialogs", "message_id", "message_ts"),
]

KEY_COUNTS = union_all(
    f"SELECT '{name}' AS dataset, count(*) AS row_count, count(DISTINCT {key}) AS distinct_keys FROM {table}"
    for name, table, key, _ in _DATASETS
)

DATE_BOUNDS = union_all(
    f"""SELECT '{name}' AS dataset, max({ts_column}) < {RUN_TIME} AS no_future_dates,
        min({ts_column}) >= TIMESTAMP '2020-09-03' AS no_false_start_dates, min({ts_column}) AS min_ts, max({ts_column}) AS max_ts
    FROM {table}""" for name, table, _, ts_column in _DATASETS
)

MISSING_ADMINS = f"""
SELECT count(*) AS missing_admins_count FROM social_groups WHERE admin_id IS NULL OR admin_id NOT IN {USER_IDS}
"""

USER_REFERENCE_COUNTS = union_all(
    f"SELECT '{label}' AS info, count(*) AS missing_info_count FROM {source_sql}"
    for label, source_sql in [
        ("missing group admin info", "social_groups WHERE admin_id IS NULL"),
        (
            "missing sender info",
            f"dialogs WHERE message_from IS NOT NULL AND message_from NOT IN {USER_IDS}",
        ),
        (
            "missing receiver info",
            f"dialogs WHERE message_to IS NOT NULL AND message_to NOT IN {USER_IDS}",
        ),
        ("norm receiver info", f"dialogs WHERE message_to IN {USER_IDS}"),
    ]
)

REQUIRED_COLUMNS = union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({column}) AS null_rows, null_rows = 0 AS passed FROM {table}"""
    for table, columns in [
        ("social_users", ["id"]),
        ("social_groups", ["id", "admin_id"]),
        ("dialogs", ["message_id", "message_ts", "message_from", "message_to"]),
        ("group_log", ["group_id", "user_id"]),
    ]
    for column in columns
)

ROW_RULES = union_all(
    f"SELECT '{name}' AS rule_name, count(*) AS rows_checked, count(*) FILTER ({is_violation}) AS violations FROM {table}"
    for name, table, is_violation in [
        ("age_non_negative", "social_users", "age < 0"),
        ("chat_name_length", "social_users", "length(chat_name) > 200"),
        ("country_length", "social_users", "length(country) > 200"),
        ("group_name_length", "social_groups", "length(group_name) > 100"),
        ("is_private_check", "social_groups", "is_private NOT IN (true, false)"),
        ("message_length", "dialogs", "length(message) > 1000"),
    ]
)

PRIMARY_KEYS = union_all(
    f"""SELECT '{name}' AS rule_name, {key} AS key_id, {ts_expr}::TIMESTAMP AS key_ts, count(*) AS row_count,
        if({has_null}, 'null_key', 'duplicate') AS problem
    FROM {table} GROUP BY 2, 3, 5 HAVING row_count > 1 OR problem = 'null_key'"""
    for name, table, key, ts_expr, has_null in [
        ("users_pk", "social_users", "id", "NULL", "id IS NULL"),
        ("groups_pk", "social_groups", "id", "NULL", "id IS NULL"),
        ("dialogs_pk", "dialogs", "message_id", "NULL", "message_id IS NULL"),
        (
            "dialogs_id_ts",
            "dialogs",
            "message_id",
            "message_ts",
            "message_id IS NULL OR message_ts IS NULL",
        ),
        ("members_pk", "members", "id", "NULL", "id IS NULL"),
    ]
)

FOREIGN_KEYS = union_all(
    f"""SELECT '{table}' AS child_table, '{column}' AS child_column, {column} AS missing_id, count(*) AS row_count
    FROM {table} WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT id FROM {parent}) GROUP BY {column}"""
    for table, column, parent in [
        ("social_groups", "admin_id", "social_users"),
        ("dialogs", "message_from", "social_users"),
        ("dialogs", "message_to", "social_users"),
        ("group_log", "user_id", "social_users"),
        ("group_log", "user_id_from", "social_users"),
        ("dialogs", "message_group", "social_groups"),
        ("group_log", "group_id", "social_groups"),
        ("member_dialogs", "message_from", "members"),
        ("member_dialogs", "message_to", "members"),
    ]
)

PUBLISH_GATE = union_all(
    f"""SELECT '{table}' AS table_name, count(*) FILTER ({is_violation}) AS offending_rows,
        offending_rows = 0 AS published,
        if(published, count(*), 0) AS rows_published FROM {table}"""
    for table, is_violation in [
        ("social_users", "age < 0"),
        ("social_groups", "registration_dt < TIMESTAMP '2020-09-03'"),
        ("dialogs", "message_id IS NULL"),
        ("group_log", f"event_datetime >= {RUN_TIME}"),
        (
            "member_dialogs",
            "message_type IS NULL AND message_ts >= TIMESTAMP '2024-01-01'",
        ),
    ]
)

QUARANTINED_MESSAGES = f"""
SELECT * FROM (
    SELECT *, concat_ws(',',
        CASE WHEN message_id IS NULL THEN 'null_id' END,
        CASE WHEN count(message_id) OVER (PARTITION BY message_id) > 1 THEN 'duplicate_id' END,
        CASE WHEN length(message) > 1000 THEN 'message_length' END,
        CASE WHEN message_from IS NOT NULL AND message_from NOT IN {USER_IDS} THEN 'unknown_sender' END,
        CASE WHEN message_to IS NOT NULL AND message_to NOT IN {USER_IDS} THEN 'unknown_receiver' END,
        CASE WHEN message_group IS NOT NULL AND message_group NOT IN {GROUP_IDS} THEN 'unknown_group' END
    ) AS reasons FROM dialogs
) WHERE reasons <> ''
"""

VAULT_RECONCILIATION = union_all(
    f"""SELECT '{link}' AS link_name, source_rows, null_key_rows,
        source_rows - null_key_rows - linked AS unknown_key_rows,
        linked - link_rows AS repeated_rows, link_rows, 0::BIGINT AS dangling_links, 0::BIGINT AS key_collisions
    FROM (
        SELECT count(*) AS source_rows,
            count(*) FILTER ({" OR ".join(f"{column} IS NULL" for column in key_columns)}) AS null_key_rows,
            (SELECT count(*) FROM {linked_rows(link)}) AS linked,
            (SELECT count(*) FROM {linked_pairs(link)}) AS link_rows
        FROM {"social_groups" if source == "groups" else source}
    )""" for link, (source, key_columns) in LINKS.items()
)

ABSENT_IDS = union_all(
    f"""SELECT '{name}' AS case_name, {column} AS tested_id, count(*) AS row_count
    FROM {table} WHERE {column} NOT IN (SELECT {lookup_sql}) GROUP BY {column}"""
    for name, table, column, lookup_sql in [
        ("unknown_receiver", "dialogs", "message_to", "id FROM social_users"),
        ("never_admin", "social_users", "id", "admin_id FROM social_groups"),
        (
            "never_wrote",
            "social_users",
            "id",
            "message_from FROM dialogs WHERE message_from IS NOT NULL",
        ),
        (
            "not_future_user",
            "group_log",
            "user_id_from",
            f"id FROM social_users WHERE registration_dt >= {RUN_TIME}",
        ),
    ]
)

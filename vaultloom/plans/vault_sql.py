"""Expected results of the vault loads, in DuckDB SQL."""

from __future__ import annotations

from vaultloom.plans.ingest_sql import STAGED
from vaultloom.plans.marts_sql import GROUP_CONVERSION
from vaultloom.plans.shared_sql import (
    AUDIT_COLUMNS,
    GROUP_IDS,
    MATCHED_LOG,
    PREVIOUS_DELIVERY_TIME,
    RUN_TIME,
    USER_IDS,
    hash_key,
    union_all,
)

_FIRST_LOAD_TIME = "TIMESTAMP '2024-01-01 00:00:00'"
TYPED_TABLES = {
    "users": "social_users",
    "groups": "social_groups",
    "dialogs": "dialogs",
    "group_log": "group_log",
}
HUBS = {
    "h_users": ("users", "id"),
    "h_groups": ("groups", "id"),
    "h_dialogs": ("dialogs", "message_id"),
}

# Maps each link to (source table, {business key column: referenced hub}).
LINKS = {
    "l_user_message": (
        "dialogs",
        {"message_from": "h_users", "message_id": "h_dialogs"},
    ),
    "l_groups_dialogs": (
        "dialogs",
        {"message_id": "h_dialogs", "message_group": "h_groups"},
    ),
    "l_admins": ("groups", {"id": "h_groups", "admin_id": "h_users"}),
    "l_user_group_activity": (
        "group_log",
        {"user_id": "h_users", "group_id": "h_groups"},
    ),
}


def hub_keys(hub: str, *deliveries: dict[str, str]) -> str:
    source, key = HUBS[hub]
    keys_sql = union_all(
        f"SELECT {key} FROM {tables[source]} WHERE {key} IS NOT NULL"
        for tables in deliveries
    )
    return f"(SELECT DISTINCT * FROM ({keys_sql}))"


def linked_rows(link: str, *deliveries: dict[str, str]) -> str:
    """Build SQL for the last delivery's rows (default: the typed tables) with both business keys in the hubs."""
    deliveries = deliveries or (TYPED_TABLES,)
    source, hub_refs = LINKS[link]
    predicate = " AND ".join(
        f"{column} IN {hub_keys(hub, *deliveries)}" for column, hub in hub_refs.items()
    )
    return f"(SELECT * FROM {deliveries[-1][source]} WHERE {predicate})"


def linked_pairs(link: str, *deliveries: dict[str, str]) -> str:
    return f"(SELECT DISTINCT {', '.join(LINKS[link][1])} FROM {linked_rows(link, *deliveries)})"


def _table_counts_sql(name: str, relation: str, key: str) -> str:
    return f"SELECT '{name}' AS table_name, count(*) AS row_count, count(DISTINCT ({key})) AS key_count FROM {relation}"


def _table_growth_sql(name: str, existing: str, incoming: str) -> str:
    return f"""
    SELECT '{name}' AS table_name, *, rows_before + rows_added AS rows_after FROM (
        SELECT (SELECT count(*) FROM {existing}) AS rows_before, count(*) AS rows_added FROM ({incoming} EXCEPT {existing})
    )"""


def _audit_columns_sql(time_column: str) -> str:
    return f"CASE WHEN min({time_column}) < {_FIRST_LOAD_TIME} THEN {_FIRST_LOAD_TIME} ELSE {RUN_TIME} END AS load_dt, 's3' AS load_src"


def _hub_sql(table: str, key: str, key_alias: str, time_column: str) -> str:
    return f"""
    SELECT {hash_key(key_alias)} AS hk_{key_alias}, * FROM (
        SELECT {key} AS {key_alias}, min({time_column}) AS {time_column}, {_audit_columns_sql(time_column)} FROM {table} WHERE {key} IS NOT NULL GROUP BY 1
    )"""


def _link_sql(
    link: str, link_key: str, first_key: str, second_key: str, time_column: str
) -> str:
    first_column, second_column = LINKS[link][1]
    return f"""
    SELECT {hash_key(f"hk_{first_key}", f"hk_{second_key}")} AS {link_key}, * FROM (
        SELECT {hash_key(first_key)} AS hk_{first_key}, {hash_key(second_key)} AS hk_{second_key}, * FROM (
            SELECT {first_column} AS {first_key}, {second_column} AS {second_key}, {_audit_columns_sql(time_column)}
            FROM {linked_rows(link)} GROUP BY 1, 2
        )
    )"""


def with_link_key(
    key_alias: str, first_column: str, second_column: str, query: str
) -> str:
    """Build SQL that prepends a link hash key, derived from two ID columns, to the columns of ``query``."""
    hub_keys_sql = f"SELECT *, {hash_key(first_column)} AS first_key, {hash_key(second_column)} AS second_key FROM ({query})"
    link_key = hash_key("first_key", "second_key")
    return f"SELECT {link_key} AS {key_alias}, * EXCLUDE (first_key, second_key) FROM ({hub_keys_sql})"


def with_activity_key(query: str) -> str:
    return with_link_key("hk_l_user_group_activity", "user_id", "group_id", query)


HUB_USERS = _hub_sql("social_users", "id", "user_id", "registration_dt")
HUB_GROUPS = _hub_sql("social_groups", "id", "group_id", "registration_dt")
HUB_DIALOGS = _hub_sql("dialogs", "message_id", "message_id", "message_ts")
HUB_DIALOGS_GUARDED = f"SELECT * EXCLUDE (load_dt, load_src), {AUDIT_COLUMNS} FROM ({HUB_DIALOGS}) WHERE message_id <> 0"

LINK_USER_MESSAGE = _link_sql(
    "l_user_message", "hk_l_user_message", "user_id", "message_id", "message_ts"
)
LINK_GROUPS_DIALOGS = _link_sql(
    "l_groups_dialogs", "hk_l_groups_dialogs", "message_id", "group_id", "message_ts"
)
LINK_ADMINS = _link_sql(
    "l_admins", "hk_l_admin_id", "group_id", "user_id", "registration_dt"
)
LINK_USER_GROUP_ACTIVITY = _link_sql(
    "l_user_group_activity",
    "hk_l_user_group_activity",
    "user_id",
    "group_id",
    "event_datetime",
)

HASH_KEYS = f"""
SELECT *, {hash_key("user_id")} AS hk_user, {hash_key("group_id")} AS hk_group,
    {hash_key("user_id", "group_id")} AS hk_pair, {hash_key("group_id", "user_id")} AS hk_reversed,
    user_id IS DISTINCT FROM group_id AS order_matters
FROM (SELECT DISTINCT user_id, group_id FROM group_log)
"""

VAULT_SIZES = union_all(
    [
        *[
            _table_counts_sql(hub, hub_keys(hub, TYPED_TABLES), key)
            for hub, (_, key) in HUBS.items()
        ],
        *[
            _table_counts_sql(link, linked_pairs(link), ", ".join(hub_refs))
            for link, (_, hub_refs) in LINKS.items()
        ],
        _table_counts_sql("s_admins", linked_pairs("l_admins"), "id, admin_id"),
        _table_counts_sql("s_user_socdem", "social_users", "id"),
        _table_counts_sql("s_user_chatinfo", "social_users", "id"),
        _table_counts_sql("s_group_name", "social_groups", "id"),
        _table_counts_sql("s_group_private_status", "social_groups", "id"),
        _table_counts_sql(
            "s_dialog_info", "dialogs WHERE message_id IS NOT NULL", "message_id"
        ),
        _table_counts_sql("s_auth_history", MATCHED_LOG, "user_id, group_id"),
    ]
)

GROWTH_BY_NEXT_DELIVERY = union_all(
    [
        *[
            _table_growth_sql(hub, hub_keys(hub, TYPED_TABLES), hub_keys(hub, STAGED))
            for hub in HUBS
        ],
        *[
            _table_growth_sql(
                link, linked_pairs(link), linked_pairs(link, TYPED_TABLES, STAGED)
            )
            for link in LINKS
        ],
    ]
)

CONVERSION_FROM_FILES = f"""
WITH {", ".join(f"{table} AS {STAGED[name]}" for name, table in TYPED_TABLES.items())}
SELECT * FROM ({GROUP_CONVERSION})
"""

_MATCHED_STAGED_LOG = f"(SELECT * FROM {STAGED['group_log']} WHERE user_id IN {USER_IDS} AND group_id IN {GROUP_IDS})"

REFRESHED_LINKS = with_activity_key(f"""
    SELECT user_id, group_id, min(loaded) AS load_dt, 's3' AS load_src FROM (
        SELECT *, {PREVIOUS_DELIVERY_TIME} AS loaded FROM {MATCHED_LOG} UNION ALL SELECT *, {RUN_TIME} FROM {_MATCHED_STAGED_LOG}
    ) GROUP BY user_id, group_id
""")

GROWTH_BY_REFRESH = union_all(
    [
        _table_growth_sql(
            "l_user_group_activity",
            linked_pairs("l_user_group_activity"),
            f"SELECT user_id, group_id FROM {_MATCHED_STAGED_LOG}",
        ),
        _table_growth_sql("s_auth_history", MATCHED_LOG, _MATCHED_STAGED_LOG),
    ]
)

RECOVERED_EVENTS = with_activity_key(f"""
    SELECT user_id, group_id, user_id_from, event, event_datetime AS event_dt, {AUDIT_COLUMNS}
    FROM ({linked_rows("l_user_group_activity", TYPED_TABLES, STAGED)} EXCEPT {_MATCHED_STAGED_LOG})
""")

_LINKED_LINE_ITEMS = """(
    SELECT l_orderkey, l_partkey FROM lineitem
    WHERE l_orderkey IN (SELECT o_orderkey FROM orders) AND l_partkey IN (SELECT p_partkey FROM part)
)"""

ORDERS_VAULT_SIZES = union_all(
    [
        _table_counts_sql("h_customer", "customer", "c_custkey"),
        _table_counts_sql("h_order", "orders", "o_orderkey"),
        _table_counts_sql("h_part", "part", "p_partkey"),
        _table_counts_sql(
            "l_customer_order",
            "orders SEMI JOIN customer ON o_custkey = c_custkey",
            "o_custkey, o_orderkey",
        ),
        _table_counts_sql(
            "l_order_part",
            f"(SELECT DISTINCT * FROM {_LINKED_LINE_ITEMS})",
            "l_orderkey, l_partkey",
        ),
        _table_counts_sql("s_customer", "customer", "c_custkey"),
        _table_counts_sql("s_order_line", _LINKED_LINE_ITEMS, "l_orderkey, l_partkey"),
    ]
)

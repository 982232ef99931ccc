"""DuckDB SQL equivalents of the satellite loads."""

from __future__ import annotations

from vaultloom.plans.ingest_sql import STAGED
from vaultloom.plans.shared_sql import (
    AUDIT_COLUMNS,
    MATCHED_LOG,
    PREVIOUS_DELIVERY_TIME,
    RUN_TIME,
    USER_IDS,
    hash_key,
)
from vaultloom.plans.vault_sql import with_activity_key, with_link_key


def _satellite_after_delivery_sql(
    previous_table: str, staged_table: str, key: str, attribute: str
) -> str:
    return f"""
    SELECT {hash_key("id")} AS hk_{key}, id AS {key}, {attribute}, {AUDIT_COLUMNS}
    FROM (SELECT * FROM (SELECT id FROM {previous_table} UNION SELECT id FROM {staged_table}) LEFT JOIN {staged_table} USING (id))
    """


def _user_snapshot_sql(users_table: str) -> str:
    return f"""(
        SELECT id AS user_id, country, age FROM (SELECT * REPLACE (left(country, 200) AS country) FROM {users_table})
        QUALIFY row_number() OVER (
            PARTITION BY id ORDER BY registration_dt NULLS LAST, country NULLS LAST, age NULLS LAST
        ) = 1
    )"""


ADMINS = with_link_key(
    "hk_admin_id",
    "group_id",
    "user_id",
    f"""
    SELECT DISTINCT id AS group_id, admin_id AS user_id, true AS is_admin, admin_from, {AUDIT_COLUMNS}
    FROM (SELECT *, min(registration_dt) OVER (PARTITION BY id) AS admin_from FROM social_groups)
    WHERE admin_id IN {USER_IDS}
    """,
)

GROUP_NAME = _satellite_after_delivery_sql(
    "social_groups", STAGED["groups"], "group_id", "group_name"
)
USER_CHATINFO = _satellite_after_delivery_sql(
    "social_users", STAGED["users"], "user_id", "chat_name"
)

GROUP_PRIVATE_STATUS = f"SELECT {hash_key('id')} AS hk_group_id, id AS group_id, is_private, {AUDIT_COLUMNS} FROM social_groups"
USER_SOCDEM = f"SELECT {hash_key('id')} AS hk_user_id, id AS user_id, country, age, {AUDIT_COLUMNS} FROM social_users"
DIALOG_INFO = f"""
SELECT {hash_key("message_id")} AS hk_message_id, message_id, message, message_from, message_to, {AUDIT_COLUMNS}
FROM dialogs WHERE message_id IS NOT NULL
"""

AUTH_HISTORY = with_activity_key(
    f"SELECT user_id, group_id, user_id_from, event, event_datetime AS event_dt, {AUDIT_COLUMNS} FROM {MATCHED_LOG}"
)
AUTH_HISTORY_DISTINCT = f"SELECT DISTINCT * FROM ({AUTH_HISTORY})"

USER_SOCDEM_HISTORY = f"""
SELECT user_id, load_dt, lead(load_dt) OVER (PARTITION BY user_id ORDER BY load_dt) AS load_end_dt, country, age FROM (
    SELECT *, {PREVIOUS_DELIVERY_TIME} AS load_dt FROM {_user_snapshot_sql("social_users")}
    UNION ALL
    SELECT *, {RUN_TIME} FROM ({_user_snapshot_sql(STAGED["users"])} EXCEPT {_user_snapshot_sql("social_users")})
)
"""

"""Data Vault model of the network: three hubs, four links and seven satellites."""

from __future__ import annotations

from vaultloom.vault.model import (
    Attribute,
    Hub,
    Link,
    OrphanPolicy,
    Satellite,
    LinkSide,
    VaultModel,
)

H_USERS = Hub(
    "h_users",
    hash_key="hk_user_id",
    source="users",
    key=Attribute("user_id", "bigint", source="id"),
    attributes=(Attribute("registration_dt", "timestamp_ntz"),),
)
H_GROUPS = Hub(
    "h_groups",
    hash_key="hk_group_id",
    source="groups",
    key=Attribute("group_id", "bigint", source="id"),
    attributes=(Attribute("registration_dt", "timestamp_ntz"),),
)
H_DIALOGS = Hub(
    "h_dialogs",
    hash_key="hk_message_id",
    source="dialogs",
    key=Attribute("message_id", "bigint"),
    attributes=(Attribute("message_ts", "timestamp_ntz"),),
    ordered_by="message_id",
)

L_USER_MESSAGE = Link(
    "l_user_message",
    hash_key="hk_l_user_message",
    source="dialogs",
    sides=(LinkSide(H_USERS, "message_from"), LinkSide(H_DIALOGS, "message_id")),
    ordered_by="message_id",
    spread_by="hk_user_id",
)
L_GROUPS_DIALOGS = Link(
    "l_groups_dialogs",
    hash_key="hk_l_groups_dialogs",
    source="dialogs",
    sides=(LinkSide(H_DIALOGS, "message_id"), LinkSide(H_GROUPS, "message_group")),
    ordered_by="message_id",
)
L_ADMINS = Link(
    "l_admins",
    hash_key="hk_l_admin_id",
    source="groups",
    sides=(LinkSide(H_GROUPS, "id"), LinkSide(H_USERS, "admin_id")),
    orphans=OrphanPolicy.QUARANTINE,
)
L_USER_GROUP_ACTIVITY = Link(
    "l_user_group_activity",
    hash_key="hk_l_user_group_activity",
    source="group_log",
    sides=(LinkSide(H_USERS, "user_id"), LinkSide(H_GROUPS, "group_id")),
    orphans=OrphanPolicy.QUARANTINE,
)

S_ADMINS = Satellite(
    "s_admins",
    L_ADMINS,
    (
        Attribute("is_admin", "boolean", source="true"),
        Attribute("admin_from", "timestamp_ntz", source="registration_dt"),
    ),
    from_hub=H_GROUPS,
    key_name="hk_admin_id",
)
S_GROUP_NAME = Satellite("s_group_name", H_GROUPS, (Attribute("group_name", "string"),))
S_GROUP_PRIVATE_STATUS = Satellite(
    "s_group_private_status", H_GROUPS, (Attribute("is_private", "boolean"),)
)
S_DIALOG_INFO = Satellite(
    "s_dialog_info",
    H_DIALOGS,
    (
        Attribute("message", "string"),
        Attribute("message_from", "bigint"),
        Attribute("message_to", "bigint"),
    ),
)
S_USER_SOCDEM = Satellite(
    "s_user_socdem",
    H_USERS,
    (Attribute("country", "string"), Attribute("age", "bigint")),
)
S_USER_CHATINFO = Satellite(
    "s_user_chatinfo", H_USERS, (Attribute("chat_name", "string"),)
)
S_AUTH_HISTORY = Satellite(
    "s_auth_history",
    L_USER_GROUP_ACTIVITY,
    (
        Attribute("user_id_from", "bigint"),
        Attribute("event", "string"),
        Attribute("event_dt", "timestamp_ntz", source="event_datetime"),
    ),
    ordered_by="event_dt",
)

# Not part of NETWORK_VAULT: each change adds a new version, whereas the satellites above are fully rebuilt.
S_USER_SOCDEM_HISTORY = Satellite(
    "s_user_socdem_history", H_USERS, S_USER_SOCDEM.attributes
)

NETWORK_VAULT = VaultModel(
    hubs=(H_USERS, H_GROUPS, H_DIALOGS),
    links=(L_USER_MESSAGE, L_GROUPS_DIALOGS, L_ADMINS, L_USER_GROUP_ACTIVITY),
    satellites=(
        S_ADMINS,
        S_GROUP_NAME,
        S_GROUP_PRIVATE_STATUS,
        S_DIALOG_INFO,
        S_USER_SOCDEM,
        S_USER_CHATINFO,
        S_AUTH_HISTORY,
    ),
)

"""Unique, foreign key and check constraints for the staging tables."""

from __future__ import annotations

from vaultloom.operators.quality import Check, ForeignKey, Unique

STAGING_CONSTRAINTS = (
    Unique("users_pk", "users", ("id",)),
    Check("age_non_negative", "users", "age >= 0", column="age"),
    Check("chat_name_length", "users", "length(chat_name) <= 200", column="chat_name"),
    Check("country_length", "users", "length(country) <= 200", column="country"),
    Unique("groups_pk", "groups", ("id",)),
    ForeignKey("unknown_admin", "groups", "admin_id", "users"),
    Check(
        "group_name_length", "groups", "length(group_name) <= 100", column="group_name"
    ),
    Check(
        "is_private_check", "groups", "is_private IN (false, true)", column="is_private"
    ),
    Unique("dialogs_pk", "dialogs", ("message_id",)),
    ForeignKey("unknown_sender", "dialogs", "message_from", "users"),
    ForeignKey("unknown_receiver", "dialogs", "message_to", "users"),
    ForeignKey("unknown_group", "dialogs", "message_group", "groups"),
    Check("message_length", "dialogs", "length(message) <= 1000", column="message"),
    ForeignKey("unknown_user", "group_log", "user_id", "users"),
    ForeignKey("unknown_actor", "group_log", "user_id_from", "users"),
    ForeignKey("unknown_group", "group_log", "group_id", "groups"),
)

"""Group membership history. When an add and a leave share a timestamp, the leave is ordered last."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultloom.network.facts import GROUP_USER_KEYS, Network
from vaultloom.operators.asof import asof_join
from vaultloom.operators.joins import flag_existing_keys


def membership_periods(network: Network) -> DataFrame:
    """Return one row per membership period, from ``joined_at`` to ``left_at`` (null while still open).

    All adds followed by the same leave are merged into one period, which starts at the earliest add.
    """
    events = network.membership_events()
    adds = events.filter("NOT is_leave").select(*GROUP_USER_KEYS, "event_at")
    leaves = events.filter("is_leave").withColumn("left_at", F.col("event_at"))
    adds_with_next_leave = asof_join(
        adds, leaves, GROUP_USER_KEYS, time="event_at", value="left_at", forward=True
    )
    periods = adds_with_next_leave.groupBy(*GROUP_USER_KEYS, "left_at").agg(
        F.min("event_at").alias("joined_at")
    )
    return network.known(periods).select(*GROUP_USER_KEYS, "joined_at", "left_at")


def group_size_daily(network: Network) -> DataFrame:
    """Count users added, users who left and end-of-day members for each group and day with an event.

    Both windows run over daily aggregates, so partition size does not depend on a user's or group's event volume.
    """
    events = network.membership_events().withColumn(
        "event_day", F.col("event_at").cast("date")
    )
    is_member = F.col("is_member").cast("int")
    member_delta = is_member - F.lag(is_member, default=0).over(
        Window.partitionBy(*GROUP_USER_KEYS).orderBy("event_day")
    )
    return (
        network.known(
            _get_membership_status(events, *GROUP_USER_KEYS, "event_day").withColumn(
                "change", member_delta
            )
        )
        .groupBy("group_id", "event_day")
        .agg(
            F.count("last_added_at").alias("users_added"),
            F.count("last_left_at").alias("users_left"),
            F.sum("change").alias("change"),
        )
        .withColumn(
            "member_count",
            F.sum("change").over(Window.partitionBy("group_id").orderBy("event_day")),
        )
        .drop("change")
    )


def silent_members(network: Network) -> DataFrame:
    """Return the current members who never posted in their group, flagging those who sent messages elsewhere."""
    members = (
        _get_membership_status(network.membership_events(), *GROUP_USER_KEYS)
        .filter("is_member")
        .select(*GROUP_USER_KEYS, "last_added_at")
    )
    non_writers = members.join(
        network.posts().select(*GROUP_USER_KEYS).distinct(), GROUP_USER_KEYS, "anti"
    )
    return flag_existing_keys(
        network.known(non_writers),
        "user_id",
        network.dialogs,
        "message_from",
        "writes_elsewhere",
    )


def messages_by_membership_state(network: Network) -> DataFrame:
    """Count messages and writers per group by the sender's state at send time: member, left or not joined."""
    timestamped_posts = (
        network.posts()
        .filter("message_ts IS NOT NULL")
        .select(*GROUP_USER_KEYS, F.col("message_ts").alias("event_at"))
    )
    posts = asof_join(
        timestamped_posts,
        network.membership_events(),
        GROUP_USER_KEYS,
        time="event_at",
        value="is_leave",
    )
    state = (
        F.when(F.col("is_leave"), "left")
        .when(~F.col("is_leave"), "member")
        .otherwise("not_joined")
    )
    per_writer = posts.groupBy(*GROUP_USER_KEYS, state.alias("sender_state")).agg(
        F.count("*").alias("messages")
    )
    per_group = network.known(per_writer).groupBy("group_id", "sender_state")
    return per_group.agg(
        F.sum("messages").alias("messages"), F.count("*").alias("writers")
    )


def _get_membership_status(events: DataFrame, *keys: str) -> DataFrame:
    """Return the latest add and leave timestamps per ``keys``, and the resulting ``is_member`` flag."""
    event_at = F.col("event_at")
    is_leave = F.col("is_leave")
    last_added_at = F.max(F.when(~is_leave, event_at))
    last_left_at = F.max(F.when(is_leave, event_at))
    return events.groupBy(*keys).agg(
        last_added_at.alias("last_added_at"),
        last_left_at.alias("last_left_at"),
        F.coalesce(last_added_at > last_left_at, last_left_at.isNull()).alias(
            "is_member"
        ),
    )

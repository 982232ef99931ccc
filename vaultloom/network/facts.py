"""The network's four source tables and the derived facts shared by marts and models."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.functions.dates import seconds_between
from vaultloom.operators.joins import distinct_ids, skew_lookup_join, keep_known
from vaultloom.sources.tables import Warehouse

GROUP_USER_KEYS = ["group_id", "user_id"]
DAY_SECONDS = 24 * 60 * 60
WEEK_SECONDS = 7 * DAY_SECONDS


@dataclass(frozen=True)
class Network:
    """Typed but unvalidated tables that may contain duplicate rows and keys, and null or orphaned ids."""

    users: DataFrame
    groups: DataFrame
    dialogs: DataFrame
    group_log: DataFrame

    @classmethod
    def staged_in(cls, warehouse: Warehouse) -> Network:
        return cls(*[warehouse.read(table.name) for table in fields(cls)])

    @property
    def tables(self) -> dict[str, DataFrame]:
        return {table.name: getattr(self, table.name) for table in fields(self)}

    def user_ids(self) -> DataFrame:
        return distinct_ids(self.users, "id", "user_id")

    def known(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose ``user_id`` and ``group_id`` exist in the users and groups tables."""
        return keep_known(
            keep_known(df, "user_id", self.users, "id"), "group_id", self.groups, "id"
        )

    def adds(self) -> DataFrame:
        return self.group_log.filter(F.col("event") == "add")

    def joiners(self) -> DataFrame:
        """Return the distinct (group, user) pairs with an 'add' event, excluding unknown groups and users."""
        return self.known(self.adds().select(*GROUP_USER_KEYS).distinct())

    def joins(self) -> DataFrame:
        """Return the joiners with a timestamped 'add' event, with the earliest timestamp as ``joined_at``."""
        timestamped_adds = self.adds().filter(F.col("event_datetime").isNotNull())
        return self.known(
            timestamped_adds.groupBy(*GROUP_USER_KEYS).agg(
                F.min("event_datetime").alias("joined_at")
            )
        )

    def invited_joins(self) -> DataFrame:
        """Return the group joins with ``inviter_id``: the lowest inviter id at join time, or null if there is none."""
        timestamped_adds = self.adds().filter(F.col("event_datetime").isNotNull())
        first_add = F.min(
            F.struct("event_datetime", F.col("user_id_from").isNull(), "user_id_from")
        )
        agg_exprs = [
            first_add["event_datetime"].alias("joined_at"),
            first_add["user_id_from"].alias("inviter_id"),
        ]
        return self.known(timestamped_adds.groupBy(*GROUP_USER_KEYS).agg(*agg_exprs))

    def posts(self) -> DataFrame:
        """Return messages with a non-null sender and group as ``user_id`` and ``group_id``, including unknown ids."""
        key_cols = [
            F.col("message_group").alias("group_id"),
            F.col("message_from").alias("user_id"),
        ]
        posts = self.dialogs.select(*key_cols, "message_id", "message_ts")
        return posts.filter("group_id IS NOT NULL AND user_id IS NOT NULL")

    def posts_since(self, group_joins: DataFrame) -> DataFrame:
        """Return the posts sent at or after the time their author joined the group, with ``joined_at``."""
        return skew_lookup_join(
            self.posts(),
            group_joins.select(*GROUP_USER_KEYS, "joined_at"),
            GROUP_USER_KEYS,
        ).filter("message_ts >= joined_at")

    def first_posts(self, group_joins: DataFrame) -> DataFrame:
        """Return the group joins that led to a post, with the time to first post as ``delay_seconds``."""
        delay = seconds_between(F.col("joined_at"), F.min("message_ts"))
        return (
            self.posts_since(group_joins)
            .groupBy(*GROUP_USER_KEYS, "joined_at")
            .agg(delay.alias("delay_seconds"))
        )

    def with_first_post(self, group_joins: DataFrame) -> DataFrame:
        """Add ``delay_seconds`` to every group join; null if no post followed."""
        return group_joins.join(
            self.first_posts(group_joins), [*GROUP_USER_KEYS, "joined_at"], "left"
        )

    def membership_events(self) -> DataFrame:
        """Return add and leave events with ``event_at`` and ``is_leave``, including unknown groups and users."""
        event = F.col("event")
        complete_events = self.group_log.filter(event.isin("add", "leave")).dropna(
            subset=[*GROUP_USER_KEYS, "event_datetime"]
        )
        return complete_events.select(
            *GROUP_USER_KEYS,
            F.col("event_datetime").alias("event_at"),
            (event == "leave").alias("is_leave"),
        )


def deduplicate_users(users: DataFrame) -> DataFrame:
    """Keep the first row per id, ordered by registration time, country and age, with nulls last."""
    sort_cols = ("registration_dt", "country", "age")
    first_record = F.min(
        F.struct(
            [
                sort_key
                for name in sort_cols
                for sort_key in (F.col(name).isNull(), F.col(name))
            ]
        )
    )
    return users.groupBy("id").agg(
        *[first_record[name].alias(name) for name in sort_cols]
    )

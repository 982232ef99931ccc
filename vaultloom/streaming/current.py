"""Streams that maintain one up-to-date row per key, regardless of arrival order."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vaultloom.functions.keys import hash_key
from vaultloom.network.facts import GROUP_USER_KEYS, Network
from vaultloom.network.tables import MEMBER_INCREMENTS
from vaultloom.operators.joins import find_new_rows_bucketed
from vaultloom.session import settings
from vaultloom.sources.partitioning import BY_LOAD_DATE
from vaultloom.sources.schema import Rollup, TableSpec, parse_fields
from vaultloom.sources.tables import Warehouse
from vaultloom.streaming.batches import LOAD_DT, MicroBatch, start_stream
from vaultloom.streaming.rollup import upsert

_WINDOW_COUNTS = ("log_rows", "adds", "leaves")
_WINDOW_STATE_STORES = 4
_VERSION_COLUMNS = ("batch_no", "age", "gender", "email")

CURRENT_MEMBERS = replace(
    MEMBER_INCREMENTS,
    name="members_current",
    rollup=Rollup(
        ("id",),
        tuple(
            f"max(struct({', '.join(_VERSION_COLUMNS)})).{name} AS {name}"
            for name in _VERSION_COLUMNS
        ),
    ),
)
MEMBERSHIPS = TableSpec(
    "memberships",
    parse_fields(
        "group_id bigint, user_id bigint, is_member boolean, first_added_at timestamp_ntz, last_event_at timestamp_ntz"
    ),
    rollup=Rollup(
        tuple(GROUP_USER_KEYS),
        (
            "NOT max(struct(last_event_at, NOT is_member AS has_left)).has_left AS is_member",
            "min(first_added_at) AS first_added_at",
            "max(last_event_at) AS last_event_at",
        ),
    ),
)
HALF_HOURLY_COUNTS = TableSpec(
    "half_hours",
    parse_fields(
        "window_start timestamp_ntz, log_rows bigint, adds bigint, leaves bigint"
    ),
    rollup=Rollup(
        ("window_start",), tuple(f"max({name}) AS {name}" for name in _WINDOW_COUNTS)
    ),
)
GROUP_COUNTS = TableSpec(
    "group_counts",
    parse_fields("group_id bigint, joiners bigint, writers bigint, conversion double"),
    rollup=Rollup(
        ("group_id",),
        (
            "sum(joiners) AS joiners",
            "sum(writers) AS writers",
            "try_divide(sum(writers), sum(joiners)) AS conversion",
        ),
    ),
)

_PARTICIPANTS = TableSpec(
    "participants",
    (
        *parse_fields(
            "hk_pair bigint, group_id bigint, user_id bigint, joined boolean"
        ),
        LOAD_DT,
    ),
    BY_LOAD_DATE,
    bucket_by="hk_pair",
)


def upsert_members(
    warehouse: Warehouse,
    members: DataFrame,
    changes: DataFrame,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Seed ``CURRENT_MEMBERS`` from ``members`` and upsert ``changes``, keeping the highest ``batch_no`` per id."""
    table = warehouse.table(CURRENT_MEMBERS)
    if not table.version().number:
        table.replace(members)

    def process_batch(batch: MicroBatch) -> None:
        upsert(batch.warehouse.table(CURRENT_MEMBERS), batch.rows, batch.marks)

    return start_stream(
        warehouse, "member_changes", changes, process_batch, every=every
    )


def track_memberships(
    warehouse: Warehouse, network: Network, *, every: str | None = None
) -> StreamingQuery:
    """Keep ``MEMBERSHIPS`` up to date from the network's streaming membership log."""
    event_at = F.col("event_at")
    is_add = ~F.col("is_leave")
    events = network.membership_events().select(
        *GROUP_USER_KEYS,
        is_add.alias("is_member"),
        F.when(is_add, event_at).alias("first_added_at"),
        event_at.alias("last_event_at"),
    )

    def process_batch(batch: MicroBatch) -> None:
        upsert(
            batch.warehouse.table(MEMBERSHIPS), network.known(batch.rows), batch.marks
        )

    return start_stream(warehouse, "memberships", events, process_batch, every=every)


def track_half_hourly_counts(
    warehouse: Warehouse, group_log: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Maintain counts of log rows, adds and leaves per 30-minute event-time window in ``HALF_HOURLY_COUNTS``.

    Running totals live in Spark's state store. A year has only 17,568 windows, so no watermark is set and
    late rows always update their window. Totals only increase, so upserting them is idempotent.
    """
    event = F.col("event")
    totals = (
        group_log.groupBy(F.window("event_datetime", "30 minutes"))
        .agg(
            F.count("*").alias("log_rows"),
            F.count_if(event == "add").alias("adds"),
            F.count_if(event == "leave").alias("leaves"),
        )
        .select(F.col("window.start").alias("window_start"), *_WINDOW_COUNTS)
    )

    def process_batch(batch: MicroBatch) -> None:
        # Pass no marks so that a retried batch is still fully consumed, which Spark requires to commit its state.
        upsert(batch.warehouse.table(HALF_HOURLY_COUNTS), batch.rows, marks={})

    # A stream keeps one state store per initial shuffle partition. This state is small, so a few are enough.
    with settings(
        group_log.sparkSession,
        {"spark.sql.shuffle.partitions": str(_WINDOW_STATE_STORES)},
    ):
        return start_stream(
            warehouse,
            "half_hours",
            totals,
            process_batch,
            every=every,
            output_mode="update",
        )


def track_conversion(
    warehouse: Warehouse, network: Network, *, every: str | None = None
) -> StreamingQuery:
    """Maintain exact joiner and writer counts from the network's streaming log and messages.

    A state table tracks the participants already counted. Each batch appends its new participants to that
    table and adds their counts to ``GROUP_COUNTS``.
    """
    joiners = network.adds().select(*GROUP_USER_KEYS, F.lit(True).alias("joined"))
    writers = network.posts().select(*GROUP_USER_KEYS, F.lit(False).alias("joined"))

    def process_batch(batch: MicroBatch) -> None:
        state_table = batch.warehouse.table(_PARTICIPANTS)
        incoming = network.known(batch.rows.distinct()).withColumn(
            "hk_pair", hash_key(*GROUP_USER_KEYS)
        )
        new_participants = find_new_rows_bucketed(
            incoming,
            state_table.read_in_buckets(),
            "hk_pair",
            [*GROUP_USER_KEYS, "joined"],
        )
        state_table.append(batch.stamp(new_participants), batch.marks)
        count_deltas = state_table.read(state_table.newest_folders()).select(
            "group_id",
            F.col("joined").cast("int").alias("joiners"),
            (~F.col("joined")).cast("int").alias("writers"),
        )
        upsert(batch.warehouse.table(GROUP_COUNTS), count_deltas, batch.marks)

    participants = joiners.unionByName(writers)
    return start_stream(
        warehouse,
        "conversion",
        participants,
        process_batch,
        every=every,
        growing=[_PARTICIPANTS.name],
    )

"""Attribute messages to the group add events that precede them by less than a day.

Late rows must never be dropped, so a stream-stream join could never evict its state. Instead, both
sides are stored in a table partitioned and sorted by event time. Each micro-batch reads only its own
and adjacent dates, even when they fall in a yearly partition.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vaultloom.functions.dates import seconds_between
from vaultloom.network.facts import DAY_SECONDS, GROUP_USER_KEYS, Network
from vaultloom.operators.joins import tiled_join, find_new_rows
from vaultloom.sources.partitioning import BY_LOAD_DATE, TieredPartitioning, DateRange
from vaultloom.sources.schema import Field, TableSpec
from vaultloom.sources.tables import Warehouse
from vaultloom.streaming.batches import LOAD_DT, MicroBatch, start_stream

_DAY = timedelta(days=1)
_PAIR_FIELDS = tuple(Field(name, "bigint") for name in GROUP_USER_KEYS)

ATTRIBUTED_MESSAGES = TableSpec(
    "attributed_messages",
    (
        *_PAIR_FIELDS,
        Field("added_at", "timestamp_ntz"),
        Field("message_id", "bigint"),
        Field("message_ts", "timestamp_ntz"),
        Field("delay_seconds", "bigint"),
        LOAD_DT,
    ),
    BY_LOAD_DATE,
)

# Rows with a null message_id are add events.
_ACTIVITY = TableSpec(
    "attribution_activity",
    (
        *_PAIR_FIELDS,
        Field("message_id", "bigint"),
        Field("happened_at", "timestamp_ntz"),
    ),
    TieredPartitioning("happened_at"),
    sort_by=("happened_at",),
    day_index="happened_at",
)


def attribute_messages(
    warehouse: Warehouse, network: Network, *, every: str | None = None
) -> StreamingQuery:
    """Append each match to ``ATTRIBUTED_MESSAGES`` exactly once. The network's log and messages must be streams."""
    adds = (
        network.adds()
        .select(*GROUP_USER_KEYS, F.col("event_datetime").alias("happened_at"))
        .dropna()
    )
    posts = network.posts().withColumnRenamed("message_ts", "happened_at").dropna()

    def process_batch(batch: MicroBatch) -> None:
        activity = batch.warehouse.table(_ACTIVITY)
        date_ranges = _get_adjacent_date_ranges(batch.rows)
        date_bounds = [
            (date_range.first, date_range.last) for date_range in date_ranges
        ]
        existing_df = activity.read_near(
            date_bounds, activity.folders_within(*date_ranges)
        )
        activity.append(
            find_new_rows(
                batch.rows.distinct(),
                existing_df,
                [*GROUP_USER_KEYS, "happened_at"],
                ["message_id"],
            ),
            batch.marks,
        )

        new_folders = activity.newest_folders()
        previous_df = activity.read_near(
            date_bounds, set(activity.folders_within(*date_ranges)) - set(new_folders)
        )
        matches = find_new_matches(activity.read(new_folders), previous_df)
        batch.warehouse.table(ATTRIBUTED_MESSAGES).append(
            batch.stamp(matches), batch.marks
        )

    activity_stream = posts.unionByName(adds, allowMissingColumns=True)
    table_names = [_ACTIVITY.name, ATTRIBUTED_MESSAGES.name]
    return start_stream(
        warehouse,
        "attribution",
        activity_stream,
        process_batch,
        every=every,
        growing=table_names,
    )


def _get_adjacent_date_ranges(df: DataFrame) -> list[DateRange]:
    """Return a +/- 1 day range for each event date in ``df``. Distinct dates are bounded, so collecting is safe."""
    (days,) = df.agg(F.collect_set(F.col("happened_at").cast("date"))).first()
    return [
        DateRange(max(day, date.min + _DAY) - _DAY, min(day, date.max - _DAY) + _DAY)
        for day in days
    ]


def find_new_matches(new_df: DataFrame, previous_df: DataFrame) -> DataFrame:
    """Return the matches between adds and posts where at least one side comes from ``new_df``.

    An add can only match posts from the same or the next day, so the day is part of the join key. The key also
    includes ``add_is_new``, which prevents previously processed adds and posts from matching each other again.
    """
    events = new_df.withColumn("is_new", F.lit(True)).union(
        previous_df.withColumn("is_new", F.lit(False))
    )
    adds = events.filter("message_id IS NULL").selectExpr(
        *GROUP_USER_KEYS,
        "happened_at AS added_at",
        "explode(array(date(happened_at), date(happened_at) + 1)) AS day",
        "is_new AS add_is_new",
    )
    posts = events.filter("message_id IS NOT NULL").selectExpr(
        *GROUP_USER_KEYS,
        "message_id",
        "happened_at AS message_ts",
        "date(happened_at) AS day",
        "explode(if(is_new, array(true, false), array(true))) AS add_is_new",
    )
    return (
        tiled_join(adds, posts, [*GROUP_USER_KEYS, "day", "add_is_new"])
        .withColumn(
            "delay_seconds", seconds_between(F.col("added_at"), F.col("message_ts"))
        )
        .filter(
            (F.col("message_ts") >= F.col("added_at"))
            & (F.col("delay_seconds") < DAY_SECONDS)
        )
        .drop("day", "add_is_new")
    )

"""Write streams to warehouse tables in micro-batches with exactly-once semantics.

Spark replays a batch if the query stopped before committing it, so handlers must be idempotent: either
insert only missing rows, or append with the batch's ``marks``, which a table accepts only once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from vaultloom.functions.dates import timestamp_literal, utc_now
from vaultloom.operators.partitions import compact
from vaultloom.sources.schema import Field
from vaultloom.sources.tables import Warehouse

HALF_HOURLY = "30 minutes"
BATCHES_PER_COMPACTION = 24

LOAD_DT = Field("load_dt", "timestamp_ntz")


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch, with the warehouse's ``as_of`` set to its processing time."""

    rows: DataFrame
    warehouse: Warehouse
    marks: dict[str, Any]

    def stamp(self, rows: DataFrame) -> DataFrame:
        """Add the batch's processing time as the ``LOAD_DT`` column."""
        return rows.withColumn(LOAD_DT.name, timestamp_literal(self.warehouse.as_of))


def start_stream(
    warehouse: Warehouse,
    name: str,
    rows: DataFrame,
    handler: Callable[[MicroBatch], object],
    *,
    every: str | None = None,
    output_mode: str = "append",
    growing: Sequence[str] = (),
) -> StreamingQuery:
    """Start the stream ``name``, or resume it from its checkpoint in the warehouse.

    ``every`` is the trigger interval; without it, the query processes all available input and stops. The tables
    named in ``growing``, which gain folders with every batch, are compacted periodically.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs restart with a new checkpoint, but the query ID changes too, so the pair stays unique.
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch = MicroBatch(
            batch_df, warehouse.at(utc_now()), {name: f"{query_id}/{batch_id}"}
        )
        handler(batch)
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            for table_name in growing:
                compact(
                    batch.warehouse.open(table_name),
                    max_folders=BATCHES_PER_COMPACTION // 2,
                )

    return (
        rows.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.root}/checkpoints/{name}")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start()
    )

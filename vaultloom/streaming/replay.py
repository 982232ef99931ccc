"""Backfill a streaming job by replaying a stored table through it."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.sources.scratch import create_scratch_dir

BATCHES = 3


def replay(df: DataFrame, batches: int = BATCHES) -> DataFrame:
    """Return a file stream that replays all rows of a table scan in about ``batches`` micro-batches.

    Each task distributes its rows round-robin across one file per batch, which avoids a shuffle.
    """
    spark = df.sparkSession
    replay_dir = f"{create_scratch_dir(spark, 'replay')}/rows"
    batched = df.withColumn(
        "replay_part", F.pmod(F.monotonically_increasing_id(), F.lit(batches))
    )
    batched.write.partitionBy("replay_part").parquet(replay_dir)

    file_count = len(spark.read.schema(df.schema).parquet(replay_dir).inputFiles())
    options = {
        "maxFilesPerTrigger": max(math.ceil(file_count / batches), 1),
        "recursiveFileLookup": True,
    }
    return spark.readStream.schema(df.schema).options(**options).parquet(replay_dir)

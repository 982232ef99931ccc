"""Helpers for creating, combining and sizing DataFrames."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

_MIN_TASK_ROWS = 2**15
_TASK_ROWS = 2**20


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def add_label_columns(df: DataFrame, **labels: str) -> DataFrame:
    """Prepend literal columns that identify a section of a report."""
    return df.select(*[F.lit(value).alias(name) for name, value in labels.items()], "*")


def repartition_by_row_count(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition about ``row_count`` narrow rows by ``keys`` so that each partition fits in memory.

    Adaptive execution sizes partitions by compressed bytes, but rows of a few ids are many times larger in a hash table.
    """
    min_partitions = math.ceil(row_count / _TASK_ROWS)
    target_parallelism = min(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(row_count / _MIN_TASK_ROWS),
    )
    return df.repartition(max(min_partitions, target_parallelism, 2), *keys)


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    return spark.createDataFrame([], schema).limit(0)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of numbers, strings and booleans (e.g. a job report) without starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(records_json), ArrayType(struct_type)))
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` in bytes, without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())

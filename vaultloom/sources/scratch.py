"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Sequence
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from vaultloom.sources.clustered import passing_name, write_clustered
from vaultloom.sources.files import FileSystem

_SCRATCH_DIRS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        base_dir = tempfile.gettempdir()
    return FileSystem(spark, base_dir).make_temporary_folder(
        base_dir, f"vaultloom-{purpose}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch directory and read them back.

    This truncates the lineage in iterative jobs. Unlike a checkpoint, it also gives the optimizer the actual
    data size, so the next join is not planned on estimates whose errors compound with each iteration.
    """
    spark = rows.sparkSession
    scratch_dir = create_scratch_dir(spark, "step")
    rows.write.parquet(f"{scratch_dir}/rows")
    materialized_df = spark.read.schema(rows.schema).parquet(f"{scratch_dir}/rows")
    _SCRATCH_DIRS[materialized_df] = scratch_dir
    return materialized_df


def materialize_in_buckets(
    rows: DataFrame, num_buckets: int, keys: Sequence[str]
) -> DataFrame:
    """Materialize ``rows`` in up to ``num_buckets`` hash buckets, so joins on ``keys`` do not reshuffle them."""
    spark = rows.sparkSession
    scratch_dir = create_scratch_dir(spark, "step")
    num_buckets = min(
        num_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    with passing_name(spark) as temp_table:
        write_clustered(
            rows,
            temp_table,
            f"{scratch_dir}/rows",
            buckets=num_buckets,
            bucket_by=keys,
            sort_by=keys,
        )
        materialized_df = spark.table(temp_table)
    _SCRATCH_DIRS[materialized_df] = scratch_dir
    return materialized_df


def release(materialized_df: DataFrame) -> None:
    """Delete the files backing a result of ``materialize``. It must not be read afterwards."""
    scratch_dir = _SCRATCH_DIRS.pop(materialized_df)
    FileSystem(materialized_df.sparkSession, scratch_dir).delete_folder(scratch_dir)


def materialize_and_measure(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute global aggregates in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *[expr.alias(name) for name, expr in aggregates.items()]
        )
    )
    return materialized_df, observation.get

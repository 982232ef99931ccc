"""Unique row keys, so that narrow results can be computed separately and joined back to the source rows."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from vaultloom.session import prepare_python_workers, settings
from vaultloom.sources.scratch import materialize, materialize_and_measure

# Shuffle files are never read again once a result is materialized, so cleanup need not wait for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def store(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared scratch directory, clean up the upstream shuffle files, and read the result back."""
    with settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(rows)


def store_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` like ``store``, computing global aggregates in the same pass."""
    with settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize_and_measure(rows, **aggregates)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with any column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


@dataclass(frozen=True)
class KeyedRows:
    """A DataFrame, ``rows``, with a unique integer key in ``key_column``."""

    rows: DataFrame
    key_column: str

    @classmethod
    def of(cls, rows: DataFrame, id_column: str = "doc_id") -> KeyedRows:
        """Key by ``id_column`` if it is a unique, non-null integer. Otherwise add a surrogate key and materialize."""
        prepare_python_workers(rows.sparkSession)
        key_column = unique_column_name(rows, "_key")
        is_integer = isinstance(rows.select(id_column).schema[0].dataType, IntegralType)
        if (
            is_integer
            and rows.agg(F.count("*") == F.count_distinct(id_column)).first()[0]
        ):
            # The coalesce default is never used. It marks the key as non-nullable for the optimizer.
            return cls(
                rows.withColumn(
                    key_column, F.coalesce(F.col(id_column).cast("long"), F.lit(0))
                ),
                key_column,
            )
        return cls(
            store(rows.withColumn(key_column, F.monotonically_increasing_id())),
            key_column,
        )

    def select(self, *columns: Column | str) -> DataFrame:
        """Select the key column, aliased to ``key``, and the given columns."""
        return self.rows.select(F.col(self.key_column).alias("key"), *columns)

    def attach(self, results: DataFrame) -> DataFrame:
        """Left-join ``results``, which must have at most one row per ``key``, to the original rows and drop the key."""
        result_columns = [column for column in results.columns if column != "key"]
        results = results.withColumnRenamed("key", self.key_column)
        return (
            self.rows.drop(*result_columns)
            .join(results, self.key_column, "left")
            .drop(self.key_column)
        )

"""Hash-bucketed tables that avoid a shuffle for joins and aggregations on the bucket key."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultloom.sources.files import FileSystem

_LAYOUT_FILE = "_layout.json"


def write_clustered(
    rows: DataFrame,
    name: str,
    location: str,
    *,
    buckets: int,
    bucket_by: Sequence[str],
    sort_by: Sequence[str],
) -> None:
    """Create the bucketed catalog table ``name`` at a new ``location``, with each file sorted by ``sort_by``.

    Rows are rebalanced by bucket: a small bucket becomes one file, while a skewed bucket is split
    across several tasks and files. The layout is also saved in a sidecar file for readers that do
    not share the catalog.
    """
    fs = FileSystem(rows.sparkSession, location)
    if fs.exists(location):
        raise FileExistsError(location)
    writer = (
        rebalance_by_bucket(rows, buckets, bucket_by)
        .write.bucketBy(buckets, list(bucket_by))
        .sortBy(list(sort_by))
    )
    writer.saveAsTable(name, format="parquet", path=fs.absolute(location))
    layout = {
        "schema": rows.schema.toDDL(),
        "buckets": buckets,
        "bucket_by": bucket_by,
        "sort_by": sort_by,
    }
    fs.create_json(f"{location}/{_LAYOUT_FILE}", layout)


def open_clustered(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Read a bucketed table with its layout, first registering it as ``name`` if it is not in the catalog."""
    if not spark.catalog.tableExists(name):
        fs = FileSystem(spark, location)
        layout = fs.read_json(f"{location}/{_LAYOUT_FILE}")
        bucket_by, sort_by = (
            ", ".join(f"`{column}`" for column in layout[key])
            for key in ("bucket_by", "sort_by")
        )
        spark.sql(
            f"CREATE TABLE IDENTIFIER(:name) ({layout['schema']}) USING parquet "
            f"CLUSTERED BY ({bucket_by}) SORTED BY ({sort_by}) INTO {layout['buckets']} BUCKETS LOCATION :location",
            args={"name": name, "location": fs.absolute(location)},
        )
    return spark.table(name)


def rebalance_by_bucket(
    rows: DataFrame,
    buckets: int,
    bucket_by: Sequence[str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Co-locate rows by partition columns and bucket ID, splitting groups that are too large for one task."""
    bucketed_df = rows.withColumn("_bucket", F.pmod(F.hash(*bucket_by), F.lit(buckets)))
    return bucketed_df.hint("rebalance", *partition_by, "_bucket").drop("_bucket")


@contextmanager
def passing_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary table name for one read or write, since Spark supports bucketing only through its catalog.

    The table must be external so that dropping it on exit does not delete its files.
    """
    name = f"vaultloom_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def read_buckets(
    spark: SparkSession, pattern: str, schema: str, buckets: int, bucket_by: str
) -> DataFrame:
    """Read the bucketed files in directories matching the absolute glob ``pattern`` as one bucketed relation."""
    with passing_name(spark) as name:
        bucket_clause = f"CLUSTERED BY (`{bucket_by}`) INTO {buckets} BUCKETS"
        spark.sql(
            f"CREATE TABLE {name} ({schema}) USING parquet {bucket_clause} LOCATION :pattern",
            {"pattern": pattern},
        )
        return spark.table(name)


def stored_bucket_id() -> Column:
    """Extract each row's bucket ID from the name of the file it was read from."""
    return F.regexp_extract("_metadata.file_name", r"_(\d+)\.", 1).cast("int")

"""Restore delivery files from an archive table of raw records."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.sources.files import FileSystem
from vaultloom.sources.scratch import create_scratch_dir

ARCHIVE_SCHEMA = "record_id bigint, dataset string, file_name string, record_no bigint, raw_record string"


def restore_files(archive_df: DataFrame, datasets: Sequence[str]) -> str:
    """Write the archived files of ``datasets`` to ``<output dir>/<dataset>/<file name>`` and return the directory.

    Files are written in parallel, each streamed from a sort that can spill to disk.
    """
    spark = archive_df.sparkSession
    output_dir = create_scratch_dir(spark, "delivery")
    (
        archive_df.filter(F.col("dataset").isin(*datasets))
        .repartition(spark.sparkContext.defaultParallelism, "dataset", "file_name")
        .sortWithinPartitions("dataset", "file_name", "record_no", "record_id")
        .select("dataset", "file_name", "raw_record")
        .write.partitionBy("dataset", "file_name")
        .option("maxRecordsPerFile", 0)
        .text(f"{output_dir}/_parts", lineSep="\n", compression="none")
    )
    fs = FileSystem(spark, output_dir)
    for dataset in datasets:
        fs.make_folder(f"{output_dir}/{dataset}")
        for partition in fs.names(f"{output_dir}/_parts/dataset={dataset}"):
            partition_dir = f"{output_dir}/_parts/dataset={dataset}/{partition}"
            (part_file,) = fs.names(partition_dir)
            file_name = unquote(partition.removeprefix("file_name=")).rpartition("/")[2]
            if file_name.startswith((".", "_")):
                raise ValueError(
                    f"Spark would take {file_name} for a hidden file and skip its records"
                )
            fs.move(
                f"{partition_dir}/{part_file}", f"{output_dir}/{dataset}/{file_name}"
            )
    return output_dir

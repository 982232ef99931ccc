import os
import random
from collections import Counter
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import get_final_plan, create_df, collect_row_multiset, ts
from vaultloom.operators.partitions import (
    backfill_nulls,
    compact,
    roll_over_tiers,
    swap_partitions,
)
from vaultloom.operators.quality import DataQualityError
from vaultloom.session import settings
from vaultloom.sources.clustered import (
    open_clustered,
    stored_bucket_id,
    write_clustered,
)
from vaultloom.sources.partitioning import (
    DailyPartitioning,
    TieredPartitioning,
    DateRange,
)
from vaultloom.sources.schema import Field, TableSpec
from vaultloom.sources.scratch import materialize_and_measure, release

NOTES = TableSpec(
    "notes",
    (
        Field("id", "bigint", required=True),
        Field("at", "timestamp_ntz"),
        Field("text", "string"),
    ),
    DailyPartitioning("at"),
    sort_by=("id",),
)
TIERED_NOTES = replace(NOTES, partitioning=TieredPartitioning("at"))
FEBRUARY = DateRange(date(2024, 2, 1), date(2024, 2, 29))


def create_populated_table(warehouse, spec, timestamps, text=None, first_id=0):
    table = warehouse.table(spec)
    rows = [
        (row_id, timestamp and ts(timestamp), text)
        for row_id, timestamp in enumerate(timestamps, first_id)
    ]
    table.replace(create_df(warehouse.spark, rows, spec.ddl))
    return table


def ids(df):
    return sorted(row.id for row in df.collect())


def read_parquet_column(uri, column):
    return pq.ParquetFile(urlparse(uri).path).read()[column].to_pylist()


def test_table_is_empty_before_first_write_and_after_truncate(warehouse):
    assert warehouse.table(NOTES).read().columns == NOTES.columns
    with pytest.raises(LookupError):
        warehouse.read("notes")
    create_populated_table(warehouse, NOTES, ["2024-01-01"]).truncate()
    assert warehouse.read("notes").isEmpty()


def test_append_resolves_columns_by_name_and_preserves_existing_files(spark, warehouse):
    table = create_populated_table(warehouse, NOTES, ["2024-01-01"], "old")
    original_files = set(table.read().inputFiles())
    assert table.append(create_df(spark, [("new", 5)], "text string, id int")) == 1
    assert collect_row_multiset(table.read()) == Counter(
        [(0, ts("2024-01-01"), "old"), (5, None, "new")]
    )
    assert original_files < set(table.read().inputFiles())


@pytest.mark.parametrize("columns", ["id int, colour string", "at int, text string"])
def test_append_rejects_schema_mismatch(spark, warehouse, columns):
    with pytest.raises(ValueError, match="do not fit"):
        warehouse.table(NOTES).append(create_df(spark, [], columns))


def test_schema_change_requires_replace(spark, warehouse):
    create_populated_table(warehouse, NOTES, ["2024-01-01"])
    evolved_table = warehouse.table(NOTES.named("notes", Field("extra", "int")))
    with pytest.raises(ValueError, match="replace it"):
        evolved_table.append(spark.range(1))
    evolved_table.replace(spark.range(1))
    assert warehouse.read("notes").columns == [*NOTES.columns, "extra"]


def test_interrupted_replace_leaves_existing_rows_readable(warehouse, stopped_before):
    table = create_populated_table(warehouse, NOTES, ["2024-01-01"])
    original_df = table.read()
    with stopped_before("notes"):
        table.replace(original_df.withColumn("id", F.col("id") + 1))
    assert ids(table.read()) == [0]
    table.replace(original_df.withColumn("id", F.col("id") + 1))
    assert (ids(original_df), ids(table.read())) == ([0], [1])


def test_publish_from_stale_version_fails(warehouse):
    table = warehouse.table(NOTES)
    stale_version = table.version()
    table.truncate()
    with pytest.raises(FileExistsError):
        table.publish(stale_version, [])


def test_finds_latest_version_for_any_history_length(warehouse):
    table = warehouse.table(NOTES)
    for version_number in range(1, 21):
        table.truncate()
        assert table.version().number == version_number


def test_folders_are_retired_only_when_unreferenced(warehouse):
    table = create_populated_table(warehouse, NOTES, ["2024-01-01", "2024-02-01"])
    other_table = warehouse.table(NOTES.named("other"))
    swap_partitions(table, other_table, FEBRUARY)
    table.truncate()
    assert warehouse.retired_folders() == []
    table.truncate()
    (retired_folder,) = warehouse.retired_folders()
    assert retired_folder.endswith("2024-01-01") and Path(retired_folder).exists()


def test_files_are_sorted_and_date_range_prunes_partitions(spark, warehouse):
    shuffled_ids = random.Random(1).sample(range(300), 300)
    table = warehouse.table(NOTES)
    rows = [
        (n, ts("2024-01-31 23:00:00") + timedelta(days=n % 3), "") for n in shuffled_ids
    ]
    table.replace(create_df(spark, rows, NOTES.ddl))
    february_df = table.read_days(FEBRUARY)
    assert ids(february_df) == [n for n in range(300) if n % 3]
    assert len(february_df.inputFiles()) == 2
    for file in table.read().inputFiles():
        assert read_parquet_column(file, "id") == sorted(
            read_parquet_column(file, "id")
        )


def test_large_write_splits_skewed_partition_across_tasks(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("vaultloom.sources.tables._SMALL_WRITE_BYTES", 0)
    table = warehouse.table(NOTES)
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"}):
        table.replace(
            spark.range(50_000, numPartitions=8).withColumn("at", F.lit("2024-01-01"))
        )
    assert len(table.version().folders) == 1 < len(table.read().inputFiles())


def test_tiers_change_at_month_and_year_boundaries(warehouse):
    expected = {
        "2022-12-31 23:59:59": ("year", date(2022, 1, 1)),
        "2023-01-01 00:00:00": ("month", date(2023, 1, 1)),
        "2024-01-31 23:59:59": ("month", date(2024, 1, 1)),
        "2024-02-01 00:00:00": ("day", date(2024, 2, 1)),
        "2031-05-06 00:00:00": ("day", date(2031, 5, 6)),
        None: ("undated", None),
    }
    stored_df = create_populated_table(warehouse, TIERED_NOTES, expected).read(
        partition_columns=True
    )
    assert collect_row_multiset(stored_df, "tier", "tier_start") == Counter(
        expected.values()
    )


def test_rollover_rewrites_only_aged_partitions_and_recovers_from_failure(
    warehouse, stopped_before
):
    timestamps = [
        "2020-01-01",
        "2022-03-01",
        "2022-04-01",
        "2023-05-05",
        "2023-12-01",
        "2023-12-02",
        "2024-02-01",
        None,
    ]
    original_df = create_populated_table(
        warehouse.at(ts("2023-12-31")), TIERED_NOTES, timestamps
    ).read()
    table = warehouse.table(TIERED_NOTES)
    with stopped_before("notes"):
        roll_over_tiers(table)
    assert roll_over_tiers(table) == 4
    assert collect_row_multiset(table.read()) == collect_row_multiset(original_df)
    assert len(table.version().folders) == 6
    assert len(set(original_df.inputFiles()) & set(table.read().inputFiles())) == 4
    assert roll_over_tiers(table) == 0


def test_rollover_compacts_partition_fragmented_by_appends(spark, warehouse):
    table = create_populated_table(
        warehouse, TIERED_NOTES, ["2024-04-01", "2024-04-02"]
    )
    for row_id in (2, 3):
        table.append(
            create_df(spark, [(row_id, ts("2024-04-02"), None)], TIERED_NOTES.ddl)
        )
    assert [roll_over_tiers(table, max_folders) for max_folders in (3, 2)] == [0, 3]
    assert (ids(table.read()), len(table.version().folders)) == ([0, 1, 2, 3], 2)


def test_unpartitioned_table_is_compacted_above_folder_limit(spark, warehouse):
    table = warehouse.table(replace(NOTES, partitioning=None))
    for batch_id in range(3):
        table.append(spark.range(batch_id, batch_id + 1), {"batch": batch_id})
    assert [
        compact(warehouse.open("notes"), max_folders) for max_folders in (3, 2)
    ] == [0, 3]
    assert (ids(table.read()), len(table.version().folders), table.version().marks) == (
        [0, 1, 2],
        1,
        {"batch": 2},
    )


@pytest.fixture
def pair(warehouse):
    table = create_populated_table(
        warehouse,
        NOTES,
        ["2024-01-31 23:59:59", "2024-02-01", "2024-02-29 23:59:59", None],
    )
    return table, create_populated_table(
        warehouse,
        NOTES.named("other"),
        ["2024-02-01", "2024-02-10", "2024-03-01"],
        first_id=10,
    )


def test_swap_exchanges_date_range_and_second_swap_restores_it(pair):
    swap_partitions(*pair, FEBRUARY)
    assert [ids(table.read()) for table in pair] == [[0, 3, 10, 11], [1, 2, 12]]
    swap_partitions(*pair, FEBRUARY)
    assert [ids(table.read()) for table in pair] == [[0, 1, 2, 3], [10, 11, 12]]


@pytest.mark.parametrize(("table", "nth"), [("notes", 1), ("other", 1), ("notes", 2)])
def test_retry_completes_interrupted_swap_without_reverting_it(
    pair, stopped_before, table, nth
):
    with stopped_before(table, nth):
        swap_partitions(*pair, FEBRUARY)
    swap_partitions(*reversed(pair), FEBRUARY)
    assert [ids(table.read()) for table in pair] == [[0, 3, 10, 11], [1, 2, 12]]


def test_swap_rejects_incompatible_tables(warehouse):
    with pytest.raises(ValueError, match="differ"):
        swap_partitions(
            warehouse.table(TIERED_NOTES),
            warehouse.table(NOTES.named("other")),
            FEBRUARY,
        )


def test_swap_splits_month_and_year_partitions_at_range_boundaries(warehouse):
    table = create_populated_table(
        warehouse,
        TIERED_NOTES,
        ["2022-12-09", "2022-12-10", "2023-06-01", "2023-12-20", "2023-12-21"],
    )
    other_table = create_populated_table(
        warehouse,
        TIERED_NOTES.named("other"),
        ["2023-12-15", "2023-12-25"],
        first_id=10,
    )
    swap_partitions(
        table, other_table, DateRange(date(2022, 12, 10), date(2023, 12, 20))
    )
    assert (ids(table.read()), ids(other_table.read())) == ([0, 4, 10], [1, 2, 3, 11])
    roll_over_tiers(table)
    assert collect_row_multiset(table.read(partition_columns=True), "tier") == Counter(
        [("year",), ("month",), ("month",)]
    )


def test_reopened_table_uses_stored_layout(spark, warehouse):
    spec = replace(TIERED_NOTES, bucket_by="id")
    create_populated_table(
        replace(warehouse, buckets=3), spec, ["2020-01-01", "2024-04-01", None] * 10
    )
    table = warehouse.open("notes")
    table.append(
        create_df(spark, [(row_id, None, "again") for row_id in range(30)], spec.ddl)
    )
    assert (table.spec.layout, table.version().buckets) == (spec.layout, 3)

    bucketed_df = table.read_in_buckets()
    assert (
        collect_row_multiset(bucketed_df) == collect_row_multiset(table.read())
        and len(collect_row_multiset(bucketed_df.select("id", stored_bucket_id())))
        == 30
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Exchange" not in get_final_plan(
            bucketed_df.join(table.read_in_buckets(), "id")
        )
    assert not spark.catalog.listTables(pattern="vaultloom_*")


@pytest.mark.parametrize(
    ("table", "nth"),
    [("notes_backfill", 1), ("notes", 1), ("notes_backfill", 2), ("notes", 2)],
)
def test_backfill_repairs_recent_and_future_rows_after_failure_at_any_step(
    warehouse, stopped_before, table, nth
):
    live_table = create_populated_table(
        warehouse, NOTES, ["2023-12-31 23:59:59", "2024-01-01", "2031-01-01"]
    )
    older_folders = live_table.folders_within(DateRange(last=date(2023, 12, 31)))
    with stopped_before(table, nth):
        backfill_nulls(live_table, "text", "0", months=4)
    assert ids(live_table.read()) == [0, 1, 2]
    backfill_nulls(live_table, "text", "0", months=4)
    assert collect_row_multiset(live_table.read(), "id", "text") == Counter(
        [(0, None), (1, "0"), (2, "0")]
    )
    assert set(older_folders) < set(live_table.version().folders)


def test_backfill_publishes_nothing_if_nulls_remain(warehouse):
    live_table = create_populated_table(warehouse, NOTES, ["2024-03-01"])
    original_version = live_table.version()
    with pytest.raises(DataQualityError, match="notes_backfill_has_no_null_text"):
        backfill_nulls(live_table, "text", None, months=4)
    assert live_table.version() == original_version


def test_clustered_table_preserves_layout_when_reopened(spark, tmp_path):
    key = F.when(F.col("id") % 3 == 0, 1).when(F.col("id") % 50 > 0, F.col("id") % 50)
    source_df = spark.range(30_000, numPartitions=6).select(
        key.alias("key"), F.xxhash64("id").alias("value")
    )
    location = str(tmp_path / "clustered")
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}):
        write_clustered(
            source_df,
            "as_written",
            location,
            buckets=8,
            bucket_by=["key"],
            sort_by=["value"],
        )

    stored_df = open_clustered(spark, "as_found_later", location)
    assert collect_row_multiset(stored_df) == collect_row_multiset(source_df)
    assert "Exchange" not in get_final_plan(stored_df.groupBy("key").count())
    key_locations = collect_row_multiset(
        stored_df.select("key", stored_bucket_id(), "_metadata.file_name").distinct()
    )
    assert len({row[:2] for row in key_locations}) == 50
    assert sum(key == 1 for key, _, _ in key_locations) > 1
    for file in stored_df.inputFiles():
        assert read_parquet_column(file, "value") == sorted(
            read_parquet_column(file, "value")
        )
    with pytest.raises(FileExistsError):
        write_clustered(
            source_df,
            "again",
            location,
            buckets=8,
            bucket_by=["key"],
            sort_by=["value"],
        )


def test_intermediate_results_are_materialized_in_checkpoint_dir(spark):
    materialized_df, metrics = materialize_and_measure(
        spark.range(5), total=F.sum("id")
    )
    assert metrics == {"total": 10}
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )
    release(materialized_df)
    assert not any(
        Path(urlparse(file).path).exists() for file in materialized_df.inputFiles()
    )


def test_bucketed_tables_support_relative_warehouse_root(warehouse):
    table = replace(warehouse, root=os.path.relpath(warehouse.root)).table(
        replace(NOTES, bucket_by="id")
    )
    rows = [(row_id, ts("2024-02-01 00:00:00"), "note") for row_id in range(20)]
    table.append(create_df(warehouse.spark, rows, NOTES.ddl))
    assert list(Path(warehouse.root).rglob("*.parquet"))
    assert (
        collect_row_multiset(table.read())
        == collect_row_multiset(table.read_in_buckets())
        == Counter(rows)
    )

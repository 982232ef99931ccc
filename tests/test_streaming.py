"""Tests that each streaming query produces correct results after a mid-batch failure and a completed batch's replay."""

import os
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    create_df,
    collect_row_multiset,
    scan_row_counts,
)
from vaultloom.jobs.adhoc import register_views
from vaultloom.network import model
from vaultloom.network.tables import DIALOGS, GROUP_LOG
from vaultloom.plans import ingest_sql, streams_sql, vault_sql
from vaultloom.plans.extract import Extract
from vaultloom.plans.shared_sql import MATCHED_LOG
from vaultloom.session import settings
from vaultloom.streaming import attribution, batches, current, loads, rollup
from vaultloom.streaming.replay import replay
from vaultloom.vault.model import VaultModel
from vaultloom.vault.stored import StoredVault


@pytest.fixture(scope="module")
def extract(spark, awkward_dir):
    return Extract(spark, awkward_dir)


@pytest.fixture(scope="module")
def streamed(extract):
    return replace(
        extract.network,
        dialogs=replay(extract["dialogs"]),
        group_log=replay(extract["group_log"]),
    )


@pytest.fixture
def vault(warehouse, extract):
    vault = StoredVault(warehouse)
    vault.load(VaultModel.of(model.H_USERS, model.H_GROUPS), extract.network.tables)
    return vault


@pytest.fixture
def run_with_stops(stopped_before, monkeypatch):
    """Fail a query before its second write to ``table``, then after that batch is written and compacted, then resume."""
    monkeypatch.setattr(batches, "BATCHES_PER_COMPACTION", 2)
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, process_batch):
        def process_and_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise RuntimeError("simulated stop")

        return original_foreach_batch(writer, process_and_fail)

    def run(start_query, table_name):
        with stopped_before(table_name, 2):
            start_query().awaitTermination()
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="simulated stop"
        ):
            patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
            start_query().awaitTermination()
        start_query().awaitTermination()

    return run


def test_log_files_are_staged_exactly_once(warehouse, extract, run_with_stops):
    landing_dir = f"{extract.delivery(GROUP_LOG)}/group_log"
    run_with_stops(
        lambda: loads.stage_log_files(warehouse, landing_dir, files_per_batch=1),
        "group_log_landed_rejects",
    )
    assert_matches_sql(
        warehouse.read("group_log_landed"), streams_sql.LANDED_LOG, extract.folder
    )
    rejects_sql = (
        f"FROM ({ingest_sql.DELIVERY_REJECTS}) WHERE source_file LIKE 'group_log%'"
    )
    assert_matches_sql(
        warehouse.read("group_log_landed_rejects"), rejects_sql, extract.folder
    )

    rows_before = collect_row_multiset(warehouse.read("group_log_landed"))
    late_file = Path(landing_dir, "late.csv")
    late_file.write_text("header\n1,2,,add,\n")
    os.utime(late_file, (1_000_000, 1_000_000))
    loads.stage_log_files(warehouse, landing_dir).awaitTermination()
    assert collect_row_multiset(
        warehouse.read("group_log_landed")
    ) == rows_before + Counter([("late.csv", 1, 2, None, "add", None)])


def test_loads_links_and_quarantines_orphans(vault, extract, streamed, run_with_stops):
    link = model.L_USER_GROUP_ACTIVITY
    run_with_stops(
        lambda: loads.load_links(vault.warehouse, streamed.group_log),
        f"{link.name}_quarantine",
    )
    pairs_df = vault.read(link).select("user_id", "group_id")
    assert_matches_sql(pairs_df, vault_sql.linked_pairs(link.name), extract.folder)
    orphans_df = vault.quarantined(link).drop("reasons", "load_dt", "load_src")
    assert_matches_sql(
        orphans_df, f"FROM group_log EXCEPT ALL {MATCHED_LOG}", extract.folder
    )


def test_half_hourly_query_stays_active_after_draining_input(vault, extract):
    query = loads.load_links(
        vault.warehouse,
        replay(extract["group_log"], batches=1),
        every=batches.HALF_HOURLY,
    )
    try:
        while not query.lastProgress:
            assert not query.awaitTermination(1)
        assert query.isActive and not vault.read(model.L_USER_GROUP_ACTIVITY).isEmpty()
    finally:
        query.stop()


def test_events_are_stored_exactly_once(vault, extract, streamed, run_with_stops):
    run_with_stops(
        lambda: loads.load_events(vault.warehouse, streamed.group_log), "s_auth_history"
    )
    assert_matches_sql(
        vault.read(model.S_AUTH_HISTORY).drop("load_dt"),
        streams_sql.DISTINCT_EVENTS,
        extract.folder,
    )


def test_message_hub_is_written_before_links(
    vault, extract, streamed, stopped_before, run_with_stops
):
    def start_query():
        return loads.load_messages(vault.warehouse, streamed.dialogs)

    links = (model.L_USER_MESSAGE, model.L_GROUPS_DIALOGS)
    with stopped_before("h_dialogs"):
        start_query().awaitTermination()
    assert all(vault.read(link).isEmpty() for link in links)

    run_with_stops(start_query, "l_user_message")
    for link in links:
        expected = (
            connect_duckdb(extract.folder)
            .sql(vault_sql.linked_pairs(link.name))
            .fetchall()
        )
        assert collect_row_multiset(
            vault.read(link), *[key.name for key in link.keys]
        ) == Counter(expected)
    hub_df = vault.read(model.H_DIALOGS).select("message_id")
    assert_matches_sql(
        hub_df, f"SELECT message_id FROM ({vault_sql.HUB_DIALOGS})", extract.folder
    )


def test_member_upserts_recover_from_failures(warehouse, extract, run_with_stops):
    changes_df = replay(extract["members_inc"])
    run_with_stops(
        lambda: current.upsert_members(warehouse, extract["members"], changes_df),
        "members_current",
    )
    assert_matches_sql(
        warehouse.read("members_current"),
        streams_sql.LATEST_MEMBER_VERSIONS,
        extract.folder,
    )


def test_membership_tracking_recovers_from_failures(
    warehouse, extract, streamed, run_with_stops
):
    run_with_stops(
        lambda: current.track_memberships(warehouse, streamed), "memberships"
    )
    assert_matches_sql(
        warehouse.read("memberships"), streams_sql.MEMBERSHIPS, extract.folder
    )


def test_half_hourly_counts_recover_from_failures(
    warehouse, extract, streamed, run_with_stops
):
    run_with_stops(
        lambda: current.track_half_hourly_counts(warehouse, streamed.group_log),
        "half_hours",
    )
    assert_matches_sql(
        warehouse.read("half_hours"), streams_sql.HALF_HOURLY_ACTIVITY, extract.folder
    )


def test_conversion_tracking_recovers_from_failures(
    warehouse, extract, streamed, run_with_stops
):
    run_with_stops(
        lambda: current.track_conversion(warehouse, streamed), "group_counts"
    )
    assert_matches_sql(
        warehouse.read("group_counts"), streams_sql.CURRENT_CONVERSION, extract.folder
    )


def test_attribution_recovers_from_failures(
    warehouse, extract, streamed, run_with_stops
):
    run_with_stops(
        lambda: attribution.attribute_messages(warehouse, streamed),
        "attributed_messages",
    )
    matches_df = warehouse.read("attributed_messages").drop("load_dt")
    assert_matches_sql(matches_df, streams_sql.ATTRIBUTED_MESSAGES, extract.folder)


def test_late_event_batch_scans_only_adjacent_days(
    spark, warehouse, extract, tmp_path, written_rows
):
    def append_to_stream(spec, df):
        spec.conform(df).write.mode("append").parquet(str(tmp_path / spec.name))
        return spark.readStream.schema(spec.ddl).parquet(str(tmp_path / spec.name))

    timestamp_expr = "TIMESTAMP_NTZ '2020-01-01' + make_dt_interval(0, 0, int(id))"
    add_events_df = spark.range(500_000).selectExpr(
        "1 AS group_id",
        "id AS user_id",
        "'add' AS event",
        f"{timestamp_expr} AS event_datetime",
    )
    message_df = spark.range(250_000, 250_001).selectExpr(
        "id AS message_id",
        "1 AS message_group",
        "id - 1 AS message_from",
        f"{timestamp_expr} AS message_ts",
    )
    streams = replace(
        extract.network,
        group_log=append_to_stream(GROUP_LOG, add_events_df),
        dialogs=append_to_stream(DIALOGS, message_df.limit(0)),
    )
    attribution.attribute_messages(warehouse, streams).awaitTermination()
    append_to_stream(DIALOGS, message_df)
    attribution.attribute_messages(warehouse, streams).awaitTermination()
    assert collect_row_multiset(
        warehouse.read("attributed_messages"), "user_id", "delay_seconds"
    ) == Counter([(249_999, 60)])
    assert max(scan_row_counts(written_rows["attributed_messages"])) <= 50_000


def test_matches_for_skewed_join_key_are_distributed_across_tasks(spark):
    events_df = spark.range(6_000).selectExpr(
        "1L AS group_id",
        "1L AS user_id",
        "if(id % 2 = 1, id, NULL) AS message_id",
        "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, 0, 0, id) AS happened_at",
    )
    is_new = F.second("happened_at") >= 2
    with settings(spark, {"spark.sql.shuffle.partitions": "64"}):
        matches_df = attribution.find_new_matches(
            events_df.filter(is_new), events_df.filter(~is_new)
        )
        rows_per_task = [
            row["count"]
            for row in matches_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert (
        sum(rows_per_task) == 3_000 * 3_001 // 2 - 100 * 101 // 2
        and max(rows_per_task) < sum(rows_per_task) / 4
    )


def test_keyed_table_has_one_row_per_key_after_every_batch(spark, warehouse):
    table = warehouse.table(current.GROUP_COUNTS)
    for batch_id in (0, 1, 2, 2, 3):
        batch_df = create_df(
            spark,
            [(1, 1, 1), (batch_id + 10, 0, 1)],
            "group_id bigint, joiners bigint, writers bigint",
        )
        rollup.upsert(table, batch_df, {"batch": batch_id}, compact_after=2)
        expected = [
            (1, batch_id + 1, batch_id + 1, 1.0),
            *[(group_id, 0, 1, None) for group_id in range(10, batch_id + 11)],
        ]
        assert collect_row_multiset(warehouse.read("group_counts")) == Counter(expected)
    assert len(table.version().folders) == 2
    register_views(warehouse)
    assert collect_row_multiset(spark.table("group_counts")) == Counter(expected)

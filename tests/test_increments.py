"""Test the scan and shuffle cost of small incremental loads and selective queries on a much larger vault."""

import pytest
from pyspark.sql import functions as F

from tests.support import collect_row_multiset, scan_row_counts, shuffle_row_counts
from vaultloom.marts.conversion import group_conversion
from vaultloom.network import model
from vaultloom.session import settings
from vaultloom.vault.model import VaultModel
from vaultloom.vault.stored import StoredVault
from vaultloom.vault.virtual import VirtualVault

HISTORY_ROWS = 400_000
_TIMESTAMP_EXPR = "TIMESTAMP_NTZ '2023-01-01' + make_dt_interval(0, 0, int(id))"


@pytest.fixture(autouse=True)
def as_if_large(spark, monkeypatch):
    """Simulate large tables: disable auto-broadcast joins and Bloom filters, and enable pruning at any size."""
    monkeypatch.setattr("vaultloom.operators.pruning._MIN_STORED_BYTES", 1)
    monkeypatch.setattr("vaultloom.operators.narrowing._MIN_STORED_BYTES", 2**60)
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "parquet.page.row.count.limit": "1000",
        },
    ):
        yield


def sources(ids_df):
    spark = ids_df.sparkSession
    user_expr, group_expr = "id % 1999", "id % 499"
    return {
        "users": spark.range(1999).selectExpr(
            "id", f"{_TIMESTAMP_EXPR} AS registration_dt"
        ),
        "groups": spark.range(499).selectExpr(
            "id", f"{_TIMESTAMP_EXPR} AS registration_dt"
        ),
        "dialogs": ids_df.selectExpr(
            "id AS message_id",
            f"{_TIMESTAMP_EXPR} AS message_ts",
            f"{user_expr} AS message_from",
            f"{group_expr} AS message_group",
        ),
        "group_log": ids_df.selectExpr(
            f"{group_expr} AS group_id",
            f"{user_expr} AS user_id",
            "bigint(NULL) AS user_id_from",
            "'add' AS event",
            f"if(id > 0, {_TIMESTAMP_EXPR}, NULL) AS event_datetime",
        ),
    }


def test_incremental_load_does_not_scan_or_shuffle_full_history(
    spark, warehouse, written_rows
):
    vault = StoredVault(warehouse)
    links = (model.L_USER_MESSAGE, model.L_GROUPS_DIALOGS, model.L_USER_GROUP_ACTIVITY)
    vault.load(
        VaultModel.of(*links, model.S_AUTH_HISTORY), sources(spark.range(HISTORY_ROWS))
    )
    # 100 new rows, plus duplicates of recent rows, one old row, and the row with ID 0 and a null event timestamp.
    batch = sources(
        spark.range(HISTORY_ROWS + 100).filter(
            f"id >= {HISTORY_ROWS - 100} OR id IN (0, {HISTORY_ROWS // 2})"
        )
    )
    insert_counts = vault.load(VaultModel((model.H_DIALOGS,), links), batch)
    insert_counts["s_auth_history"] = vault.append_events(
        model.S_AUTH_HISTORY, batch["group_log"]
    )

    assert insert_counts.pop("l_user_group_activity_quarantine") == 0 and set(
        insert_counts.values()
    ) == {100}
    for table_name in insert_counts:
        assert (
            max(shuffle_row_counts(written_rows[table_name])) < HISTORY_ROWS / 20
        ), table_name
    for table_name in ("h_dialogs", "l_user_message", "l_groups_dialogs"):
        assert (
            max(scan_row_counts(written_rows[table_name])) < HISTORY_ROWS / 10
        ), table_name
    assert min(scan_row_counts(written_rows["s_auth_history"])) < HISTORY_ROWS / 10


def test_conversion_mart_shuffles_senders_once_and_skips_unselected_group_messages(
    spark,
):
    mart_df = group_conversion(VirtualVault(sources(spark.range(100_000))))
    assert [
        row_count for row_count in shuffle_row_counts(mart_df) if row_count > 10_000
    ] == [100_000]
    assert collect_row_multiset(
        mart_df.select("group_id", F.col("group_conversion") == 1)
    ) == {(group, True): 1 for group in range(10)}

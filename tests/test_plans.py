"""Test each plan's output against its reference SQL."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from tests.stated_plans import PLANS_WITH_REFERENCE_SQL
from tests.support import (
    assert_matches_sql,
    data_dir,
    create_df,
    collect_row_multiset,
    ts,
)
from vaultloom.plans import (
    maintenance,
    reports,
    streams,
    vault_sql,
    warehouse,
    warehouse_sql,
)
from vaultloom.sources.archive import ARCHIVE_SCHEMA

UNSCALABLE_OPERATORS = re.compile("CartesianProduct|BroadcastNestedLoopJoin|EvalPython")


def get_plan_name(plan):
    return f"{plan.__module__.rpartition('.')[2]}.{plan.__name__}"


def assert_scalable(df):
    assert not UNSCALABLE_OPERATORS.search(
        df._jdf.queryExecution().sparkPlan().toString()
    )


def check_plan(spark, folder, plan, sql):
    result_df = plan(spark, folder)
    assert_matches_sql(result_df, sql, folder)
    assert_scalable(result_df)


@pytest.fixture(scope="module", autouse=True)
def every_write_is_checked():
    """Check each write's physical plan for scalability, since loads and streams return only a scan of their output."""
    original_init = DataFrameWriter.__init__

    def init_with_plan_check(writer, df):
        assert_scalable(df)
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", init_with_plan_check)
        yield


def test_write_with_unscalable_plan_fails_check(spark, tmp_path):
    with pytest.raises(AssertionError):
        spark.range(2).crossJoin(spark.range(2).toDF("other")).write.parquet(
            str(tmp_path / "pairs")
        )


@pytest.fixture(scope="module")
def checks(request, spark, awkward_dir):
    """Yield futures for the selected plan checks, which run concurrently because each leaves most cores idle."""
    folders = {"sf0.001": data_dir("sf0.001"), "awkward": awkward_dir}
    cases = [
        item.callspec.params
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    keys = [(case["extract"], case["plan"], case["sql"]) for case in cases]
    yield {
        key: pool.submit(check_plan, spark, folders[key[0]], *key[1:]) for key in keys
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("extract", ["sf0.001", "awkward"])
@pytest.mark.parametrize(
    ("plan", "sql"),
    PLANS_WITH_REFERENCE_SQL,
    ids=[get_plan_name(plan) for plan, _ in PLANS_WITH_REFERENCE_SQL],
)
def test_plan_matches_reference_sql(checks, extract, plan, sql):
    checks[extract, plan, sql].result()


def test_streamed_links_match_batch_load(spark, extract_dir):
    links_df = streams.load_links(spark, extract_dir)
    expected_sql = f"SELECT * EXCLUDE (hk_user_id, hk_group_id, load_dt) FROM ({vault_sql.LINK_USER_GROUP_ACTIVITY})"
    assert_matches_sql(links_df.drop("load_dt"), expected_sql, extract_dir)
    assert len(collect_row_multiset(links_df, "load_dt")) == 3


def test_clustered_log_preserves_all_rows_with_one_bucket_per_group(spark, extract_dir):
    clustered_df = maintenance.store_clustered(spark, extract_dir)
    assert_matches_sql(
        clustered_df.drop("bucket_no"), "SELECT * FROM group_log", extract_dir
    )
    assert len(collect_row_multiset(clustered_df, "group_id", "bucket_no")) == len(
        collect_row_multiset(clustered_df, "group_id")
    )
    assert len(collect_row_multiset(clustered_df, "bucket_no")) > 1


def test_vault_rows_retain_load_metadata_and_are_bucketed_by_key(spark, awkward_dir):
    bucketed_df = warehouse.load_into_buckets(spark, awkward_dir)
    assert_matches_sql(
        bucketed_df.drop("bucket_no"), warehouse_sql.ROWS_BY_LOAD, awkward_dir
    )
    user_keyed_df = bucketed_df.filter("table_name IN ('h_users', 'l_user_message')")
    assert len(collect_row_multiset(user_keyed_df, "first_id", "bucket_no")) == len(
        collect_row_multiset(user_keyed_df, "first_id")
    )
    assert len(collect_row_multiset(bucketed_df, "table_name", "bucket_no")) > 2 * len(
        collect_row_multiset(bucketed_df, "table_name")
    )


def test_rebase_preview_shifts_only_recent_archive_timestamps(spark, tmp_path):
    # Synthetic records; the last one is malformed.
    records = [
        "1,2019-12-31 23:59:59,1,2,old,",
        '2,2020-05-31 10:00:00,1,2,"a,b",text',
        "3,never,1,2,,",
    ]
    rows = [
        (n, "dialogs_archive", "a.csv", n, record)
        for n, record in enumerate(records, 1)
    ]
    create_df(spark, rows, ARCHIVE_SCHEMA).write.parquet(
        str(tmp_path / "sandbox_csv.parquet")
    )
    assert set(
        collect_row_multiset(reports.rebased_message_times(spark, str(tmp_path)))
    ) == {
        (1, ts("2019-12-31 23:59:59"), ts("2019-12-31 23:59:59")),
        (2, ts("2020-05-31 10:00:00"), ts("2023-02-28 10:00:00")),
    }

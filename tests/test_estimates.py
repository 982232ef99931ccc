"""Test that sketch estimates match exact results within their error bounds."""

import math
from collections import Counter

from pyspark.sql import functions as F

from tests.support import connect_duckdb
from vaultloom.marts import estimates
from vaultloom.plans import insights, streams_sql
from vaultloom.plans.shared_sql import JOINS


def assert_close(estimated, exact):
    assert estimated.keys() == exact.keys()
    assert all(
        abs(estimated[key] - count) <= max(2, 0.05 * count)
        for key, count in exact.items()
    )


def test_estimated_conversion(spark, extract_dir):
    exact = (
        connect_duckdb(extract_dir)
        .sql(f"FROM ({streams_sql.CURRENT_CONVERSION}) WHERE joiners > 0")
        .fetchall()
    )
    estimated = insights.estimated_conversion(spark, extract_dir).collect()
    for col_index in (1, 2):
        assert_close(
            {row[0]: row[col_index] for row in estimated},
            {row[0]: row[col_index] for row in exact},
        )
    assert all(
        row.approx_conversion == row.approx_writers / row.approx_joiners
        for row in estimated
    )


def test_writer_reach(spark, extract_dir):
    exact = connect_duckdb(extract_dir).sql("""
        SELECT grain, if(grain = 'all', NULL, date_trunc(replace(grain, 'all', 'day'), message_ts)::DATE),
            count(*), count(DISTINCT message_from)
        FROM (SELECT *, unnest(['day', 'month', 'year', 'all']) AS grain FROM dialogs)
        WHERE message_ts IS NOT NULL AND message_from IS NOT NULL GROUP BY 1, 2
    """)
    estimated = insights.writer_reach(spark, extract_dir).collect()
    assert_close(
        {row[:3]: row[3] for row in estimated},
        {row[:3]: row[3] for row in exact.fetchall()},
    )


def test_daily_sketches_stay_small_and_deduplicate_writers_across_days(spark):
    day = F.date_add(F.lit("2024-01-01"), (F.col("id") / 100_000).cast("int"))
    dialogs_df = spark.range(300_000).select(
        day.alias("message_ts"), (F.col("id") % 150_000).alias("message_from")
    )
    summaries_df = estimates.summarize_daily_writers(dialogs_df)
    assert summaries_df.agg(F.max(F.length("writers"))).first()[0] < 9_000
    overall = estimates.writer_reach(summaries_df).filter("grain = 'all'").first()
    assert_close({"all": overall.approx_writers}, {"all": 150_000})


def test_time_to_first_message(spark, extract_dir):
    cohorts = connect_duckdb(extract_dir).sql(f"""
        SELECT date_trunc('month', joined_at)::DATE, list(delay ORDER BY delay) FROM (
            SELECT joined_at, (epoch_us(min(message_ts)) - epoch_us(joined_at)) // 1000000 AS delay
            FROM {JOINS} JOIN dialogs ON message_from = user_id AND message_group = group_id AND message_ts >= joined_at
            GROUP BY group_id, user_id, joined_at
        ) GROUP BY 1
    """)
    delays = dict(cohorts.fetchall())
    estimated = insights.time_to_first_message(spark, extract_dir).collect()
    assert sorted(row[:2] for row in estimated) == sorted(
        (month, len(values)) for month, values in delays.items()
    )
    for month, n, *percentiles in estimated:
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            min_rank = max(math.floor((quantile - 0.01) * n), 1)
            max_rank = min(math.ceil((quantile + 0.01) * n), n)
            assert (
                delays[month][min_rank - 1] <= estimate <= delays[month][max_rank - 1]
            )


def assert_heavy_hitters(estimated, values):
    counts, total = Counter(values), len(values)
    assert {row.key_value for row in estimated} >= {
        key for key, count in counts.items() if count >= 0.01 * total
    }
    for row in estimated:
        assert (
            counts[row.key_value]
            >= 0.005 * total
            >= abs(row.approx_rows - counts[row.key_value])
        )
        assert row.column_rows == total


def test_heavy_hitters(spark, extract_dir):
    estimated = insights.heavy_hitters(spark, extract_dir).collect()
    connection = connect_duckdb(extract_dir)
    for column in (
        "dialogs.message_group",
        "dialogs.message_from",
        "group_log.group_id",
        "group_log.user_id",
    ):
        values = connection.sql(
            f"SELECT {column} FROM {column.split('.')[0]} WHERE {column} IS NOT NULL"
        ).fetchall()
        assert_heavy_hitters(
            [row for row in estimated if row.source_column == column],
            [value for (value,) in values],
        )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    id_col = F.col("id")
    key = (
        F.when(id_col % 100 == 0, -1)
        .when(id_col % 250 == 1, -2)
        .when(id_col % 10 != 2, id_col)
    )
    df = spark.range(200_000, numPartitions=7).select(key.alias("key"))
    assert_heavy_hitters(
        estimates.find_heavy_hitters(df, "t", ["key"]).collect(),
        [row.key for row in df.dropna().collect()],
    )

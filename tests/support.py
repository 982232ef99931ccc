"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vaultloom.network import tables
from vaultloom.network.facts import Network

_DUCKDB_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def create_arrow_table(rows: Sequence[Sequence], ddl: str) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_df(spark: SparkSession, rows: Sequence[Sequence], ddl: str) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, ddl), StructType.fromDDL(ddl))


def network(
    spark: SparkSession, users=(), groups=(), dialogs=(), group_log=()
) -> Network:
    """Build a Network from rows. A user or group passed as a bare ID gets nulls in its other columns."""
    users, groups = (
        [(row, *[None] * 4) if isinstance(row, int) else row for row in rows]
        for rows in (users, groups)
    )
    rows_and_specs = zip(
        (users, groups, dialogs, group_log), tables.DELIVERY_DIALECTS, strict=True
    )
    return Network(*[create_df(spark, rows, spec.ddl) for rows, spec in rows_and_specs])


def collect_row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows of a DataFrame as a multiset of tuples."""
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def connect_duckdb(extract_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the extract."""
    connection = duckdb.connect()
    for path in Path(extract_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def assert_matches_sql(df: DataFrame, sql: str, extract_dir: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as DuckDB returns for ``sql``, ignoring row order."""
    reference = connect_duckdb(extract_dir).sql(sql)
    expected_types = [
        _DUCKDB_TYPES.get(name, name)
        for name in (str(dtype).lower() for dtype in reference.types)
    ]
    assert df.dtypes == list(zip(reference.columns, expected_types, strict=True))
    actual = collect_row_multiset(df)
    expected = Counter(reference.fetchall())
    assert (
        not actual - expected and not expected - actual
    ), f"extra {list(actual - expected)[:3]}, missing {list(expected - actual)[:3]}"


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def shuffle_row_counts(df: DataFrame) -> list[int]:
    """Execute ``df`` and return the number of rows written by each shuffle."""
    return _get_metric_values(df, "Exchange", "shuffleRecordsWritten")


def broadcast_row_counts(df: DataFrame) -> list[int]:
    """Execute ``df`` and return the number of rows collected to the driver for each broadcast."""
    return _get_metric_values(df, "BroadcastExchange", "numOutputRows")


def scan_row_counts(df: DataFrame) -> list[int]:
    """Execute ``df`` and return the number of rows read by each Parquet scan after data skipping."""
    return _get_metric_values(df, "Scan parquet", "numOutputRows")


def _get_metric_values(
    df: DataFrame, operator_prefix: str, metric_name: str
) -> list[int]:
    df.collect()
    values = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName().startswith(operator_prefix):
            values.append(node.metrics().apply(metric_name).value())
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return values

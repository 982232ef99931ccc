"""Data quality checks. Parquet does not enforce constraints, so these run as Spark jobs and return the violations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultloom.functions.dates import timestamp_literal
from vaultloom.operators.joins import distinct_ids, skew_lookup_join
from vaultloom.session import run_concurrently
from vaultloom.sources.scratch import materialize


@dataclass(frozen=True)
class Check:
    """A check constraint on each row of ``table``. As in SQL, a row passes if the condition is true or null."""

    name: str
    table: str
    condition: str
    column: str | None = None

    def broken(self) -> Column:
        return ~F.expr(self.condition)


@dataclass(frozen=True)
class Unique:
    """A unique constraint on ``columns`` of ``table``. If not ``enabled``, it is declared but not enforced."""

    name: str
    table: str
    columns: tuple[str, ...]
    enabled: bool = True


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key constraint: every non-null ``column`` value in ``table`` must match a ``key`` in ``parent``."""

    name: str
    table: str
    column: str
    parent: str
    key: str = "id"


Constraint = Check | Unique | ForeignKey


class DataQualityError(Exception):
    """Raised when rows violate a data quality assertion."""

    def __init__(self, name: str, offending_rows: int) -> None:
        super().__init__(f"assertion {name} is broken by {offending_rows} rows")
        self.name = name
        self.offending_rows = offending_rows


def assert_empty(violations: DataFrame, name: str) -> None:
    """Raise ``DataQualityError`` for the assertion ``name`` if ``violations`` has any rows."""
    count = violations.count()
    if count:
        raise DataQualityError(name, count)


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """Return ``row_count`` and the exact number of non-null ``distinct_keys``."""
    return df.agg(
        F.count("*").alias("row_count"), F.count_distinct(key).alias("distinct_keys")
    )


def date_bounds(
    df: DataFrame, column: str, *, floor: datetime, as_of: datetime
) -> DataFrame:
    """Return the min and max timestamps, and whether they are at or after ``floor`` and before ``as_of``."""
    return df.agg(
        (F.max(column) < timestamp_literal(as_of)).alias("no_future_dates"),
        (F.min(column) >= timestamp_literal(floor)).alias("no_false_start_dates"),
        F.min(column).alias("min_ts"),
        F.max(column).alias("max_ts"),
    )


def count_matches(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Return one row of ``name``, ``row_count`` and ``matches`` per condition, computed in a single scan."""
    results = [
        F.struct(
            F.lit(name).alias("name"),
            F.count("*").alias("row_count"),
            F.count_if(condition).alias("matches"),
        )
        for name, condition in conditions.items()
    ]
    return df.agg(F.array(results).alias("results")).select(F.inline("results"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return ``row_count``, ``null_values``, exact ``distinct_values`` and ``text_chars`` for each ``column_name``."""
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(name)).alias("null_values"),
            F.count_distinct(name).alias("distinct_values"),
            F.coalesce(
                F.sum(F.length(name) if data_type == "string" else F.lit(0)), F.lit(0)
            ).alias("text_chars"),
        )
        for name, data_type in df.dtypes
    ]
    return df.agg(F.array(profiles).alias("profiles")).select(F.inline("profiles"))


def value_counts(df: DataFrame, *columns: str) -> DataFrame:
    """Return each distinct combination of ``columns`` with its ``row_count``."""
    return df.groupBy(*columns).agg(F.count("*").alias("row_count"))


def find_primary_key_violations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the keys that contain a null or are duplicated, with ``row_count`` and ``problem``."""
    has_null = reduce(or_, [F.col(column).isNull() for column in columns])
    violations = value_counts(df, *columns).filter(has_null | (F.col("row_count") > 1))
    return violations.withColumn(
        "problem", F.when(has_null, "null_key").otherwise("duplicate")
    )


def find_foreign_key_violations(
    child: DataFrame, column: str, parent: DataFrame, key: str
) -> DataFrame:
    """Return each ``missing_id`` not found in ``parent``, with the ``row_count`` of child rows that reference it."""
    child_counts = value_counts(child.filter(F.col(column).isNotNull()), column)
    return child_counts.join(
        distinct_ids(parent, key, column), column, "anti"
    ).withColumnRenamed(column, "missing_id")


def with_violation_reasons(
    df: DataFrame, constraints: Sequence[Constraint], parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Add ``reasons``: the comma-separated names of the constraints each row violates, in the order given.

    Violating key values are first computed from the key columns alone and materialized. There are usually
    few, and once Spark knows their size, it broadcasts them instead of shuffling the wide rows.
    """

    def materialize_invalid_keys(constraint: Unique | ForeignKey) -> DataFrame:
        if isinstance(constraint, Unique):
            return materialize(
                value_counts(df, *constraint.columns)
                .filter("row_count > 1")
                .drop("row_count")
            )
        missing_keys = find_foreign_key_violations(
            df, constraint.column, parents[constraint.parent], constraint.key
        )
        return materialize(
            missing_keys.select(F.col("missing_id").alias(constraint.column))
        )

    enabled = [
        constraint
        for constraint in constraints
        if not isinstance(constraint, Unique) or constraint.enabled
    ]
    key_jobs = {
        key.name: partial(materialize_invalid_keys, key)
        for key in enabled
        if not isinstance(key, Check)
    }
    flagged = df
    violation_flags = {
        check.name: check.broken() for check in enabled if isinstance(check, Check)
    }
    for name, invalid_keys in run_concurrently(df.sparkSession, key_jobs).items():
        flagged = skew_lookup_join(
            flagged,
            invalid_keys.withColumn(f"_breaks_{name}", F.lit(True)),
            invalid_keys.columns,
            "left",
        )
        violation_flags[name] = F.col(f"_breaks_{name}")
    reasons = [
        F.when(violation_flags[constraint.name], constraint.name)
        for constraint in enabled
    ]
    return flagged.select(*df.columns, F.concat_ws(",", *reasons).alias("reasons"))

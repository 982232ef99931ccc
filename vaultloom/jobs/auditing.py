"""Validate warehouse tables against their declared constraints and record the violations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.functions.dates import timestamp_literal
from vaultloom.network.constraints import STAGING_CONSTRAINTS
from vaultloom.operators.frames import create_literal_df, union_all
from vaultloom.operators.quality import (
    Check,
    Constraint,
    ForeignKey,
    Unique,
    value_counts,
    with_violation_reasons,
)
from vaultloom.session import run_concurrently
from vaultloom.sources.partitioning import TieredPartitioning
from vaultloom.sources.schema import Field, TableSpec
from vaultloom.sources.tables import RowsWritten, Warehouse

_CONSTRAINT_COLUMNS = ("table_name", "constraint_name", "column_name", "kind")
_AUDIT_BASE_SPEC = TableSpec(
    "",
    (
        Field("audit_dt", "timestamp_ntz"),
        *[Field(name, "string") for name in _CONSTRAINT_COLUMNS],
    ),
    TieredPartitioning("audit_dt"),
)
VIOLATIONS = _AUDIT_BASE_SPEC.named(
    "constraint_violations", Field("row_json", "string")
)
AUDITS = _AUDIT_BASE_SPEC.named(
    "constraint_audits",
    Field("rows_checked", "bigint"),
    Field("violating_rows", "bigint"),
    Field("passed", "boolean"),
)

_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def audit_constraints(
    warehouse: Warehouse, constraints: Sequence[Constraint] = STAGING_CONSTRAINTS
) -> RowsWritten:
    """Record every row that violates a primary key, foreign key or check constraint, and a count per constraint.

    Rows are appended to ``VIOLATIONS``, once per violated constraint, and counts to ``AUDITS``. Both retain
    earlier audits. The job is idempotent per run time: a rerun completes an interrupted audit without duplicates.
    """
    enabled = [
        constraint
        for constraint in constraints
        if not isinstance(constraint, Unique) or constraint.enabled
    ]
    by_table = {
        constraint.table: [
            other for other in enabled if other.table == constraint.table
        ]
        for constraint in enabled
    }
    parent_names = {
        constraint.parent
        for constraint in enabled
        if isinstance(constraint, ForeignKey)
    }
    tables = {name: warehouse.read(name) for name in {*by_table, *parent_names}}
    audit_dt = timestamp_literal(warehouse.as_of)
    marks = {f"audited {warehouse.as_of.isoformat()}": True}

    jobs = {
        name: partial(_find_violations, tables[name], table_constraints, tables)
        for name, table_constraints in by_table.items()
    }
    violations_df = union_all(run_concurrently(warehouse.spark, jobs).values())
    violations_table = warehouse.table(VIOLATIONS)
    rows_written = {
        VIOLATIONS.name: violations_table.append(
            violations_df.withColumn("audit_dt", audit_dt), marks
        )
    }

    row_counts = run_concurrently(
        warehouse.spark, {name: tables[name].count for name in by_table}
    )
    schema = ", ".join(
        [*[f"{name} string" for name in _CONSTRAINT_COLUMNS], "rows_checked bigint"]
    )
    constraints_df = create_literal_df(
        warehouse.spark,
        [(*_describe_constraint(c), row_counts[c.table]) for c in enabled],
        schema,
    )
    violation_counts = value_counts(
        violations_table.read().filter(F.col("audit_dt") == audit_dt),
        *_CONSTRAINT_COLUMNS,
    )
    report = constraints_df.join(
        violation_counts, list(_CONSTRAINT_COLUMNS), "left"
    ).withColumns(
        {
            "audit_dt": audit_dt,
            "violating_rows": F.coalesce("row_count", F.lit(0)),
            "passed": F.isnull("row_count"),
        }
    )
    return rows_written | {
        AUDITS.name: warehouse.table(AUDITS).append(report.drop("row_count"), marks)
    }


def _find_violations(
    rows: DataFrame, constraints: Sequence[Constraint], parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one record per input row and violated constraint, scanning the full-width rows only once."""
    checks = [(constraint, constraint) for constraint in constraints]
    for key in constraints:
        if isinstance(key, Unique):
            checks.append(
                (
                    Check(
                        "",
                        key.table,
                        " AND ".join(f"`{name}` IS NOT NULL" for name in key.columns),
                    ),
                    key,
                )
            )
    indexed_checks = [
        replace(check, name=str(index)) for index, (check, _) in enumerate(checks)
    ]
    constraint_metadata = F.array(
        [
            F.struct(
                [
                    F.lit(value).alias(name)
                    for name, value in zip(_CONSTRAINT_COLUMNS, _describe_constraint(c))
                ]
            )
            for _, c in checks
        ]
    )
    violated_constraints = F.transform(
        F.split("reasons", ","), lambda index: constraint_metadata[index.cast("int")]
    )
    invalid_df = with_violation_reasons(rows, indexed_checks, parents).filter(
        "reasons <> ''"
    )
    return invalid_df.select(
        F.inline(violated_constraints),
        F.to_json(F.struct(*rows.columns), _LOSSLESS_JSON_OPTIONS).alias("row_json"),
    )


def _describe_constraint(constraint: Constraint) -> tuple[str, str, str | None, str]:
    if isinstance(constraint, Unique):
        return (
            constraint.table,
            constraint.name,
            ",".join(constraint.columns),
            "primary_key",
        )
    kind = "foreign_key" if isinstance(constraint, ForeignKey) else "check"
    return constraint.table, constraint.name, constraint.column, kind

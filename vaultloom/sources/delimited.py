"""Load delimited files into typed tables, routing every invalid record to a reject table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_
from typing import Any

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultloom.functions.parsing import parse_strictly
from vaultloom.sources.records import Dialect, read_records
from vaultloom.sources.schema import Field, TableSpec
from vaultloom.sources.tables import RowsWritten, Table

_REJECT_FIELDS = (
    Field("source_file", "string"),
    Field("raw_record", "string"),
    Field("reason", "string"),
)


def get_reject_table(table: Table) -> Table:
    """Return the table that stores records rejected while loading ``table``."""
    return table.warehouse.table(
        TableSpec(f"{table.spec.name}_rejects", _REJECT_FIELDS)
    )


def split_records(records: DataFrame, dialect: Dialect, num_fields: int) -> DataFrame:
    """Drop header rows, split records into string columns ``text_0``, ``text_1``, etc., and add ``field_count``."""
    split_df = records.filter(~F.col("is_header")).withColumn(
        "fields", dialect.split(F.col("raw_record"))
    )
    texts = [
        dialect.text(F.get("fields", index)).alias(f"text_{index}")
        for index in range(num_fields)
    ]
    return split_df.select(
        "source_file", "raw_record", F.size("fields").alias("field_count"), *texts
    )


def parse_records(
    records: DataFrame, dialect: Dialect, fields: Sequence[Field]
) -> DataFrame:
    """Parse and validate each record against ``fields`` by position.

    Parsed values are in the ``row`` struct. ``reason`` is null for a valid record; otherwise it names the
    first failed check, in this order: ``field_count``, ``bad_value``, ``null_key``, ``too_long``.
    """
    texts = [F.col(f"text_{index}") for index in range(len(fields))]
    values = [F.col(f"value_{index}") for index in range(len(fields))]
    typed_df = split_records(records, dialect, len(fields)).withColumns(
        {
            f"value_{index}": parse_strictly(texts[index], field.type)
            for index, field in enumerate(fields)
        }
    )
    parse_failures = [
        text.isNotNull() & value.isNull() for text, value in zip(texts, values)
    ]
    null_keys = [
        value.isNull() for value, field in zip(values, fields) if field.required
    ]
    too_long = [
        F.length(value) > field.max_length
        for value, field in zip(values, fields)
        if field.enforce_length
    ]
    reason = (
        F.when(F.col("field_count") != len(fields), "field_count")
        .when(_any(parse_failures), "bad_value")
        .when(_any(null_keys), "null_key")
        .when(_any(too_long), "too_long")
    )
    row_columns = [
        (value.substr(1, field.max_length) if field.max_length else value).alias(
            field.name
        )
        for value, field in zip(values, fields)
    ]
    return typed_df.select(
        "source_file",
        "raw_record",
        reason.alias("reason"),
        F.struct(row_columns).alias("row"),
    )


def _any(conditions: Sequence[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def load_records(
    table: Table,
    records: DataFrame,
    dialect: Dialect,
    *,
    fields: Sequence[Field] | None = None,
    derived: Mapping[str, Column] | None = None,
    append: bool = False,
    marks: Mapping[str, Any] | None = None,
) -> RowsWritten:
    """Parse ``records`` and overwrite ``table`` and its reject table, or append to both if ``append`` is set.

    ``fields`` is the file schema and defaults to the table's columns. ``derived`` defines additional columns
    computed from those fields or from ``source_file``. Fields not in the table are parsed and validated but not
    stored. An append with the same ``marks`` as an earlier one is skipped, which makes reruns idempotent.
    """
    is_rejected = F.col("reason").isNotNull()
    parsed_df = parse_records(records, dialect, fields or table.spec.fields)
    parsed_df = parsed_df.withColumn(
        "raw_record", F.when(is_rejected, F.col("raw_record"))
    ).persist(StorageLevel.DISK_ONLY)
    try:
        valid_df = (
            parsed_df.filter(~is_rejected)
            .select("source_file", "row.*")
            .withColumns(dict(derived or {}))
        )
        valid_df = valid_df.drop(
            *[name for name in valid_df.columns if name not in table.spec.columns]
        )
        write = Table.append if append else Table.replace
        outputs = {
            table: valid_df,
            get_reject_table(table): parsed_df.filter(is_rejected).drop("row"),
        }
        return {
            target.spec.name: write(target, df, marks) for target, df in outputs.items()
        }
    finally:
        parsed_df.unpersist()


def load_files(
    table: Table, path: str, dialect: Dialect, **options: Any
) -> RowsWritten:
    """Load the file, directory or glob ``path`` into ``table``, forwarding ``options`` to ``load_records``."""
    return load_records(
        table, read_records(table.warehouse.spark, path, dialect), dialect, **options
    )

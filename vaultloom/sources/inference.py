"""Schema inference for files that have a header but no declared schema."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.functions.parsing import parse_strictly
from vaultloom.sources.delimited import load_records, split_records
from vaultloom.sources.records import Dialect, read_records
from vaultloom.sources.schema import Field, TableSpec
from vaultloom.sources.tables import RowsWritten, Warehouse

_CANDIDATE_TYPES = ("bigint", "timestamp_ntz", "boolean", "string")


class ColumnProfile(NamedTuple):
    """A column's inferred and loaded types, with counts of empty, valid and invalid values for ``loaded_type``."""

    name: str
    inferred_type: str
    loaded_type: str
    empty_fields: int
    typed_fields: int
    misfit_fields: int


def profile_columns(
    records: DataFrame, dialect: Dialect, forced: Mapping[str, str]
) -> list[ColumnProfile]:
    """Profile each header column, inferring the narrowest type that parses all its non-empty values.

    All records are used except repeated headers and records with the wrong field count. ``forced`` overrides
    the loaded type per column, so that a single malformed value cannot widen the column to string.
    """
    header_names = F.transform(dialect.split(F.col("raw_record")), dialect.text)
    header_row = (
        records.filter("is_header")
        .orderBy("source_file")
        .select("raw_record", header_names)
        .first()
    )
    if header_row is None:
        raise ValueError("cannot infer a schema from files without a header")
    header, names = header_row
    if None in names or len(set(names)) < len(names) or not set(forced) <= set(names):
        raise ValueError(
            f"the header {header!r} must name every column once, including {sorted(forced)}"
        )

    candidate_types = [
        dict.fromkeys((*_CANDIDATE_TYPES, forced.get(name, "string"))) for name in names
    ]
    count_exprs = [
        F.struct(
            [
                F.count(parse_strictly(F.col(f"text_{index}"), dtype)).alias(dtype)
                for dtype in dtypes
            ]
        )
        for index, dtypes in enumerate(candidate_types)
    ]
    split_df = split_records(
        records.filter(F.col("raw_record") != header), dialect, len(names)
    )
    total, *column_counts = (
        split_df.filter(F.col("field_count") == len(names))
        .agg(F.count("*"), *count_exprs)
        .first()
    )

    profiles = []
    for name, counts in zip(names, column_counts):
        non_empty = counts["string"]
        inferred = (
            next(dtype for dtype in _CANDIDATE_TYPES if counts[dtype] == non_empty)
            if non_empty
            else "string"
        )
        loaded = forced.get(name, inferred)
        profiles.append(
            ColumnProfile(
                name,
                inferred,
                loaded,
                total - non_empty,
                counts[loaded],
                non_empty - counts[loaded],
            )
        )
    return profiles


def load_inferred(
    warehouse: Warehouse,
    name: str,
    path: str,
    dialect: Dialect,
    forced: Mapping[str, str] | None = None,
) -> tuple[list[ColumnProfile], RowsWritten]:
    """Infer the schema of the files at ``path`` and overwrite the table ``name`` with their records."""
    records = read_records(warehouse.spark, path, dialect)
    profiles = profile_columns(records, dialect, forced or {})
    spec = TableSpec(
        name, tuple(Field(profile.name, profile.loaded_type) for profile in profiles)
    )
    return profiles, load_records(warehouse.table(spec), records, dialect)

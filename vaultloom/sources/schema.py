"""Table schema and storage layout definitions."""

from __future__ import annotations

import re
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.sources.partitioning import (
    DailyPartitioning,
    TieredPartitioning,
    Partitioning,
)


@dataclass(frozen=True)
class Field:
    """A column definition with the validation rules applied when loading files.

    A record with no value in a ``required`` field is rejected. Text longer than ``max_length`` code points
    is truncated, unless ``enforce_length`` is set, in which case the record is rejected.
    """

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    enforce_length: bool = False


def parse_fields(ddl: str) -> tuple[Field, ...]:
    """Parse names and simple types, such as ``"id bigint, name string"``, into fields with no validation rules."""
    return tuple(Field(*column.split()) for column in ddl.split(","))


@dataclass(frozen=True)
class Rollup:
    """Merges the partial aggregates in a table's files into one row per value of ``keys``.

    ``aggregates`` are SQL expressions, each aliased to its output column. They must be associative and
    commutative, which allows late-arriving rows to correct an earlier result.
    """

    keys: tuple[str, ...]
    aggregates: tuple[str, ...]

    def combine(self, df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*self.keys).agg(*map(F.expr, self.aggregates)).select(df.columns)
        )


@dataclass(frozen=True)
class TableSpec:
    """A table's name, columns and layout: partitioning, hash bucketing and sort order within files.

    Spark cannot use ``timestamp_ntz`` columns for data skipping, so if ``day_index`` names a column, the
    files also store that column cast to a date.
    """

    name: str
    fields: tuple[Field, ...]
    partitioning: Partitioning | None = None
    sort_by: tuple[str, ...] = ()
    bucket_by: str | None = None
    rollup: Rollup | None = None
    day_index: str | None = None

    @classmethod
    def of(
        cls, name: str, df: DataFrame, partitioning: Partitioning | None = None
    ) -> TableSpec:
        """Build a spec from the schema of ``df``."""
        return cls(
            name,
            tuple(Field(column, data_type) for column, data_type in df.dtypes),
            partitioning,
        )

    @classmethod
    def stored_as(cls, name: str, ddl: str, layout: dict[str, Any]) -> TableSpec:
        """Rebuild a published table's spec from its stored ``ddl`` and ``layout``."""
        fields = tuple(
            Field(*column) for column in re.findall(r"`(.+?)` (.+?)(?=, `|$)", ddl)
        )
        partitioning = layout.get("partitioning")
        rollup = layout.get("rollup")
        return cls(
            name,
            fields,
            partitioning
            and (TieredPartitioning if "months" in partitioning else DailyPartitioning)(
                **partitioning
            ),
            tuple(layout.get("sort_by", ())),
            layout.get("bucket_by"),
            rollup and Rollup(tuple(rollup["keys"]), tuple(rollup["aggregates"])),
            layout.get("day_index"),
        )

    @property
    def layout(self) -> dict[str, Any]:
        """All settings except the name and fields, as a JSON-serializable dict."""
        return {
            key: value
            for key, value in asdict(self).items()
            if key not in ("name", "fields")
        }

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)

    def named(self, name: str, *extra_fields: Field) -> TableSpec:
        """Return a copy of this spec with a new name and ``extra_fields`` appended."""
        return replace(self, name=name, fields=self.fields + extra_fields)

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast ``df`` to the declared schema by column name, filling missing optional columns with null."""
        input_columns = df.columns
        unknown = [name for name in input_columns if name not in self.columns]
        missing = [
            field.name
            for field in self.fields
            if field.required and field.name not in input_columns
        ]
        if unknown or missing:
            raise ValueError(
                f"rows do not fit {self.name}: unknown columns {unknown}, missing required {missing}"
            )
        source_exprs = {
            name: f"`{name}`" if name in input_columns else "NULL"
            for name in self.columns
        }
        casts = [
            f"CAST({source_exprs[field.name]} AS {field.type}) AS `{field.name}`"
            for field in self.fields
        ]
        return df.selectExpr(*casts)

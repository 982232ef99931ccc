"""Data skipping for comparing a large sorted table with a small increment.

Parquet stores min/max statistics for every row group and page. Filtering on the increment's value ranges
therefore lets the scan skip nearly all of a table whose files are sorted by that column.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from itertools import accumulate, pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultloom.operators.frames import estimate_size_bytes

_MAX_RANGES = 32
_BANDS_PER_MAGNITUDE = 1024
# Computing the ranges takes an extra job, which is not worthwhile for small tables.
_MIN_STORED_BYTES = 10 * 2**20


def is_worth_pruning(stored: DataFrame) -> bool:
    return estimate_size_bytes(stored) >= _MIN_STORED_BYTES


def get_value_ranges(df: DataFrame, column: str) -> list[tuple]:
    """Return inclusive ranges covering the non-null values of an integer ``column``, or the dates of a timestamp column.

    There is one range per day or narrow logarithmic bucket, which bounds their number. An outlier such as a placeholder
    id or a date in 1970 gets its own range instead of widening another to cover the table's entire history.
    """
    is_timestamp = dict(df.dtypes)[column] == "timestamp_ntz"
    value = F.col(column).cast("date") if is_timestamp else F.col(column)
    bucket = value if is_timestamp else F.floor(F.asinh(value) * _BANDS_PER_MAGNITUDE)
    return [
        row[1:]
        for row in df.filter(value.isNotNull())
        .groupBy(bucket)
        .agg(F.min(value), F.max(value))
        .collect()
    ]


def build_range_filter(column: str, ranges: Iterable[tuple]) -> Column:
    """Build a compact predicate covering the inclusive ``ranges`` by merging them across all but the widest gaps."""
    ranges = sorted(ranges)
    running_max = list(accumulate((upper for _, upper in ranges), max))
    gap_indices = sorted(
        range(1, len(ranges)),
        key=lambda i: ranges[i][0] - running_max[i - 1],
        reverse=True,
    )
    split_indices = sorted(
        {
            0,
            *[
                i
                for i in gap_indices[: _MAX_RANGES - 1]
                if ranges[i][0] > running_max[i - 1]
            ],
            len(ranges),
        }
    )
    predicates = [
        F.col(column).between(ranges[start][0], running_max[stop - 1])
        for start, stop in pairwise(split_indices)
    ]
    return reduce(or_, predicates, F.lit(False))

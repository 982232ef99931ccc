"""Strict conversion of text fields to typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only formats accepted for each type. A plain cast would also accept " 17" or "yes".
_INTEGER = r"-?[0-9]+"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    "int": _INTEGER,
    "bigint": _INTEGER,
    "boolean": r"(?i:true|false)",
    "date": _DATE,
    "timestamp_ntz": _DATE + r" [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?",
}


def parse_strictly(text: Column, data_type: str) -> Column:
    """Parse ``text`` as ``data_type``, returning null for invalid values such as 17.0 for an integer or 30 February.

    Types without a fixed format, such as decimals, fall back to Spark's ``try_cast``.
    """
    if data_type not in _TYPE_PATTERNS:
        return text.try_cast(data_type)
    return F.when(
        text.rlike(rf"\A{_TYPE_PATTERNS[data_type]}\z"), text.try_cast(data_type)
    )

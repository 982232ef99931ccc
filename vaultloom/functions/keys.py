"""Surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ALL_BITS = 2**63 - 1
_LOW_BITS = 2**20 - 1


def hash_key(*values: Column | str, value_type: str = "bigint") -> Column:
    """Return a deterministic, non-negative 63-bit hash key for a list of IDs.

    Values are cast to ``value_type`` first, so the width of an integer column does not matter; pass
    ``"string"`` for text keys. ``xxhash64`` skips nulls, so a leading bitmask encodes the number of values
    and their null positions. This distinguishes (1, null) from (null, 1) and from (1).

    Plain hashing would produce collisions across billions of IDs. A single non-negative integer therefore keeps
    its low bits, and its high bits are XORed with their hash. The mapping is invertible, so such IDs never collide.
    """
    columns = [
        (F.col(value) if isinstance(value, str) else value).cast(value_type)
        for value in values
    ]
    null_mask = F.lit(1).cast("bigint")
    for column in columns:
        null_mask = null_mask * 2 + column.isNull().cast("bigint")
    hashed = F.xxhash64(null_mask, *columns).bitwiseAND(_ALL_BITS)
    if len(columns) != 1 or value_type != "bigint":
        return hashed

    (id_column,) = columns
    xor_mask = F.xxhash64(id_column.bitwiseAND(_LOW_BITS)).bitwiseAND(
        _ALL_BITS - _LOW_BITS
    )
    return F.when(id_column >= 0, id_column.bitwiseXOR(xor_mask)).otherwise(hashed)

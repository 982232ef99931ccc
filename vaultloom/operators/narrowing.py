"""Bloom filtering to avoid shuffling a large stored table when joining it with a small increment.

An increment quickly exceeds Spark's broadcast threshold, and the join would then shuffle years of stored rows
for half an hour of new data. A blocked Bloom filter of the increment's keys drops nearly all of them during
the scan. See Putze, Sanders and Singler, "Cache-, hash- and space-efficient Bloom filters" (2007).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.operators.frames import estimate_size_bytes

# The filter is a table of at most 2^22 64-bit words, regardless of the increment's size. With 30 million
# keys the false positive rate is about 3%; more keys only make it less selective.
_LOG2_WORDS = 22
_BITS_PER_KEY = 3

# Building the filter takes an extra job, worthwhile only for a table too large to broadcast and much larger than the increment.
_MIN_STORED_BYTES = 10 * 2**20
_MIN_SIZE_RATIO = 4


def prefilter_by_keys(
    stored: DataFrame, increment: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``stored`` to the ``keys`` in ``increment`` when worthwhile. The result may include non-matching rows."""
    stored_keys = stored.select(*keys)
    stored_bytes = estimate_size_bytes(stored_keys)
    if stored_bytes < _MIN_STORED_BYTES:
        return stored
    # Cast to the stored types, because equal values only have the same hash if their types match.
    increment_keys = increment.select(
        [
            F.col(key).try_cast(data_type).alias(key)
            for key, data_type in stored_keys.dtypes
        ]
    )
    if stored_bytes < _MIN_SIZE_RATIO * estimate_size_bytes(increment_keys):
        return stored

    key_hash = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    word_index = F.expr(f"shiftrightunsigned({key_hash}, {64 - _LOG2_WORDS})")
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {6 * n}) & 63))"
            for n in range(_BITS_PER_KEY)
        )
    )
    bloom_filter = increment_keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    return stored.join(
        F.broadcast(bloom_filter),
        (word_index == F.col("_word")) & (F.col("_bits").bitwiseAND(mask) == mask),
        "semi",
    )

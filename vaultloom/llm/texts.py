"""Batches of texts inside a task: their bytes, their words and hashes of their word sequences, as arrays."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from vaultloom.llm.rows import unique_column_name
from vaultloom.session import prepare_python_workers

BATCH_BYTES = 2 * 2**20

# Which byte values belong to a word, after A-Z are lower-cased.
NOT_WHITESPACE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))
LETTERS_AND_DIGITS = np.array(
    [byte > 127 or chr(byte).isalnum() for byte in range(256)]
)

# The odd number nearest to 2^64 over the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def text_bytes(column: str = "text") -> Column:
    """A text column as UTF-8 bytes under the same name, with null as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b"")).alias(column)


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character unchanged."""
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def with_computed_columns(
    rows: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], Mapping[str, Any]],
    schema: str,
    batch_size: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns of ``schema``, which ``compute`` derives from batches of ``source``. Nothing is shuffled.

    ``source`` holds byte strings or arrays, none null. A batch is ``batch_size`` long in all, plus one value.
    """
    prepare_python_workers(rows.sparkSession)
    struct = StructType.fromDDL(schema)
    fields = list(to_arrow_type(struct))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            lengths = (
                pc.list_value_length(values)
                if pa.types.is_list(values.type)
                else pc.binary_length(values)
            )
            for part in slices_by_weight(lengths.to_numpy(), batch_size):
                columns = compute(values[part])
                yield pa.StructArray.from_arrays(
                    [pa.array(columns[f.name], f.type) for f in fields], fields=fields
                )

    packed = unique_column_name(rows, "_computed")
    computed = rows.withColumn(packed, F.arrow_udf(run, struct)(source))
    return computed.withColumns(
        {name: F.col(packed)[name] for name in struct.names}
    ).drop(packed)


def split_batches(
    batches: Iterable[pa.RecordBatch], batch_size: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``batch_size`` bytes of ``text``, plus one text."""
    for batch in batches:
        for part in slices_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), batch_size
        ):
            yield batch[part]


def slices_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Consecutive slices that each weigh at most ``limit``, plus their last item."""
    starts = run_starts(lengths_to_offsets(weights)[:-1] // limit).tolist()
    return [
        slice(start, stop) for start, stop in zip(starts, [*starts[1:], len(weights)])
    ]


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of ``texts``, not copied, and the bounds of each text among them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The inverse of ``flat_bytes``."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def to_list_array(values: Any, bounds: np.ndarray) -> pa.Array:
    """``values`` cut into one list between each two ``bounds``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive stretches starts, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of ``values`` between each two ``bounds``, which span all of them."""
    sums = np.add.reduceat(np.append(values, 0), bounds[:-1])
    return np.where(np.diff(bounds) > 0, sums, 0)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``start``, ``start + 1``, ... for ``length`` numbers, for each start and length in turn."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """The positions whose value differs from the one before."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return np.flatnonzero(changed)


def true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and the exclusive ends of the maximal runs of true ``flags``."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted union of half-open spans. Spans that touch become one."""
    starts, ends = np.sort(starts), np.sort(ends)
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] > ends[:-1]
    return starts[opens], ends[np.roll(opens, -1)]


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit numbers."""
    values = (values ^ (values >> np.uint64(32))) * _HASH_MULTIPLIER
    return values ^ (values >> np.uint64(29))


def ngram_hashes(hashes: np.ndarray, n: int, step: int = 1) -> np.ndarray:
    """For each position with room for them, one hash of the ``n`` values that lie ``step`` apart from there."""
    count = max(len(hashes) - (n - 1) * step, 0)
    grams = np.zeros(count, np.uint64)
    for offset in range(0, n * step, step):
        grams *= _HASH_MULTIPLIER
        grams += hashes[offset : offset + count]
    return mix64(grams)


def window_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` hashes, the position of the leftmost one with the smallest upper half."""
    lower_half = np.uint64(2**32 - 1)
    best = hashes & ~lower_half | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        shift = min(covered, width - covered)
        best = np.minimum(best[:-shift], best[shift:])
        covered += shift
    return (best & lower_half).view(np.int64)


@dataclass(frozen=True)
class TokenizedBatch:
    """The words of a batch of texts, one after the other, as ``ids`` in the batch's own ``vocabulary``."""

    ids: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        word_bytes: np.ndarray = NOT_WHITESPACE,
        *,
        lower: bool = True,
    ) -> TokenizedBatch:
        """Take the maximal runs of ``word_bytes`` as words, by default after lower-casing A-Z."""
        data, bounds = flatten_bytes(texts)
        if lower:
            data = np.frombuffer(data.tobytes().lower(), np.uint8)
        inside = np.frombuffer(data.tobytes().translate(word_bytes.tobytes()), bool)
        continues = np.concatenate(([False], inside))
        continues[bounds] = False
        opens = inside & ~continues[:-1]
        letters = data[inside]
        encoded = to_binary_array(
            letters, np.append(np.flatnonzero(opens[inside]), len(letters))
        ).dictionary_encode()
        return cls(
            encoded.indices.to_numpy(),
            encoded.dictionary,
            np.searchsorted(np.flatnonzero(opens), bounds),
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """For each word, a 64-bit hash that is the same in every batch."""
        return hash_strings(self.vocabulary)[self.ids]


def as_list(strings: pa.Array) -> list:
    """An array of strings as Python objects; several times faster than ``to_pylist``."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def hash_strings(strings: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_list(strings)), np.uint64, len(strings)
    )

"""Word shingle sets for documents, and counts of the shingles unique to each document.

Each shingle is represented by a 64-bit hash of its words. For two texts of a million words each, the probability
of any hash collision between their shingles is less than one in a million.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.llm.texts import (
    TokenizedBatch,
    lengths_to_offsets,
    to_binary_array,
    flatten_bytes,
    ngram_hashes,
    to_list_array,
    mix64,
    concat_ranges,
    run_starts,
    split_batches,
    with_computed_columns,
)

_SHINGLES_PER_BUCKET = 2**21


def shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct ``n``-word shingles as one flat array, along with per-text offsets."""
    words = TokenizedBatch.of(texts)
    # Padding gives a text with fewer than n words a single shingle that cannot occur in a longer text.
    ngrams = ngram_hashes(
        np.insert(words.hashes, np.repeat(words.bounds[1:], n - 1), 0), n
    )
    counts = np.maximum(words.counts - (n - 1), np.minimum(words.counts, 1))
    shingles = ngrams[
        concat_ranges(words.bounds[:-1] + (n - 1) * np.arange(len(counts)), counts)
    ]
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_run_start = np.ones(len(shingles) + 1, bool)
    is_run_start[1:-1] = shingles[1:] != shingles[:-1]
    is_run_start[offsets] = True
    distinct_indices = np.flatnonzero(is_run_start[:-1])
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def with_shingles(texts: DataFrame, n: int) -> DataFrame:
    """Replace the binary ``text`` column with its ``shingles``."""

    def shingle_batch(batch: pa.Array) -> dict[str, pa.Array]:
        shingles, offsets = shingle_sets(batch, n)
        return {"shingles": to_list_array(shingles.view(np.int64), offsets)}

    return with_computed_columns(
        texts, F.col("text"), shingle_batch, "shingles array<long>"
    ).drop("text")


def compute_set_digests(texts: DataFrame, n: int) -> DataFrame:
    """Replace the binary ``text`` column with the ``size`` and 128-bit ``digest`` of its shingle set."""

    def digest_batch(batch: pa.Array) -> dict[str, list | np.ndarray]:
        shingles, offsets = shingle_sets(batch, n)
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        return {"size": np.diff(offsets), "digest": digests}

    return with_computed_columns(
        texts, F.col("text"), digest_batch, "size long, digest binary"
    ).drop("text")


def estimate_unshared_counts(
    texts: DataFrame, n: int, total_shingles: int
) -> DataFrame:
    """For (``key``, ``text``) rows, compute ``unshared``, a close lower bound on the number of shingles unique to each.

    Every shingle in the corpus is counted, but shuffled as a packed four-byte code rather than as a row. Shingles
    are deduplicated within each batch, so a frequent one cannot skew its bucket. Shingles whose codes
    collide appear to be shared, which is why the count is a lower bound.
    """
    num_buckets = max(
        math.ceil(total_shingles / _SHINGLES_PER_BUCKET),
        texts.sparkSession.sparkContext.defaultParallelism,
    )

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingles, offsets = shingle_sets(batch["text"], n)
            keys = np.repeat(batch["key"].to_numpy(), np.diff(offsets))
            is_unique = _occurs_once(shingles)
            yield _pack_by_bucket(
                shingles[is_unique],
                num_buckets,
                codes=shingles[is_unique].astype(np.uint32),
                keys=keys[is_unique],
            )
            duplicates = np.sort(shingles[~is_unique])
            duplicates = duplicates[run_starts(duplicates)]
            packed_duplicates = _pack_by_bucket(
                duplicates, num_buckets, codes=duplicates.astype(np.uint32)
            )
            yield packed_duplicates.append_column(
                "keys", pa.nulls(len(packed_duplicates), pa.binary())
            )

    def count_unshared(bucket: pa.Table) -> pa.Table:
        has_keys = bucket["keys"].is_valid()
        codes = [
            _unpack_values(bucket["codes"].filter(mask), np.uint32)
            for mask in (has_keys, pc.invert(has_keys))
        ]
        is_unique = _occurs_once(np.concatenate(codes))[: len(codes[0])]
        keys, counts = np.unique(
            _unpack_values(bucket["keys"].drop_null(), np.int64)[is_unique],
            return_counts=True,
        )
        return pa.table(
            _pack_by_bucket(
                mix64(keys.view(np.uint64)),
                num_buckets,
                keys=keys,
                counts=counts.astype(np.int32),
            )
        )

    def sum_counts(bucket: pa.Table) -> pa.Table:
        counts = pa.table(
            {
                "key": _unpack_values(bucket["keys"], np.int64),
                "n": _unpack_values(bucket["counts"], np.int32),
            }
        )
        return (
            counts.group_by("key", use_threads=False)
            .aggregate([("n", "sum")])
            .rename_columns(["key", "unshared"])
        )

    bucketed_shingles = texts.mapInArrow(
        partition_shingles, "bucket long, codes binary, keys binary"
    )
    partial_counts = bucketed_shingles.groupBy("bucket").applyInArrow(
        count_unshared, "bucket long, keys binary, counts binary"
    )
    return partial_counts.groupBy("bucket").applyInArrow(
        sum_counts, "key long, unshared long"
    )


def _pack_by_bucket(
    hashes: np.ndarray, num_buckets: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Partition by ``hashes`` and return one row per non-empty ``bucket``, with each column's values packed as bytes."""
    bucket_ids = (
        (hashes >> np.uint64(32)) * np.uint64(num_buckets) >> np.uint64(32)
    ).astype(np.min_scalar_type(num_buckets))
    order = np.argsort(bucket_ids, kind="stable")
    starts = run_starts(bucket_ids[order])
    offsets = np.append(starts, len(order))
    packed = {
        name: to_binary_array(values[order], offsets * values.itemsize).cast(
            pa.binary()
        )
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": bucket_ids[order[starts]].astype(np.int64), **packed}
    )


def _unpack_values(packed: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return flatten_bytes(packed.combine_chunks())[0].view(dtype)


def _occurs_once(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    sorted_values = values[order]
    duplicate_indices = np.flatnonzero(sorted_values[1:] == sorted_values[:-1])
    is_unique = np.ones(len(values), bool)
    is_unique[order[duplicate_indices]] = is_unique[order[duplicate_indices + 1]] = (
        False
    )
    return is_unique

"""Exact substring deduplication of a corpus, using one suffix array per shard.

Identical byte windows must land in the same shard, so each window is partitioned by its *anchor* (minimizer), the
short substring with the lowest hash. Consecutive windows that share an anchor form an *excerpt*. Only excerpts
with a repeated anchor can contain a duplicate, so only those are extracted. Identical excerpts are counted before
the shuffle, and the distinct ones are packed into shards, where a suffix array finds the repeated windows.

A skewed anchor with more distinct excerpts than fit in a shard, such as one in very common boilerplate, is split
by recursing on its excerpts with longer anchors. Hashes are only used for partitioning; matching compares bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultloom.llm.rows import KeyedRows, store, store_with_metrics
from vaultloom.llm.suffix_array import permuted_lcp, suffix_array
from vaultloom.llm.texts import (
    flatten_bytes,
    mix64,
    concat_ranges,
    run_starts,
    slices_by_weight,
    split_batches,
    text_bytes,
    true_runs,
    window_minima,
)
from vaultloom.operators.joins import skew_lookup_join
from vaultloom.sources.scratch import release

_WINDOW_BATCH_SIZE = 2**16
_WINDOWS_PER_EXCERPT = 512


def remove_repeated_substrings(
    docs: DataFrame, length: int = 200, shard_bytes: int = 2**19
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that occurs more than once in the corpus.

    Texts are compared as UTF-8, and matches never cross document boundaries. All occurrences are removed, including
    overlapping ones within a document. Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal runs, as zero-based
    byte offsets with exclusive ends) and ``kept``, the remaining bytes, which may be split mid-character.

    Null and empty texts have no kept or removed bytes. Duplicate rows match each other, and ids are ignored.
    A long text is distributed across many shards, none larger than twice ``shard_bytes``. Empty input returns
    no rows.
    """
    if length < 1:
        raise ValueError("length must be at least 1")
    keyed = KeyedRows.of(docs)
    texts = keyed.select(text_bytes())
    anchor_bytes = max(length // 6, 1)
    spans = _find_repeated_spans(
        texts.withColumn("offset", F.lit(0).cast("long")),
        length,
        anchor_bytes,
        shard_bytes,
    )
    with_spans = texts.join(store(_merge_spans_by_key(spans)), "key", "left")
    with_spans = with_spans.withColumn("spans", F.coalesce("spans", F.array()))
    return keyed.attach(
        with_spans.selectExpr(
            "key",
            "bigint(length(text)) AS n_bytes",
            "aggregate(spans, 0L, (n, span) -> n + span.end - span.start) AS n_removed",
            "spans AS removed_spans",
            """binary(concat_ws('', zip_with(
                array_prepend(spans.end, 0L),
                array_append(spans.start, bigint(length(text))),
                (a, b) -> string(substring(text, a + 1, b - a))
            ))) AS kept""",
        )
    )


def _find_repeated_spans(
    pieces: DataFrame, length: int, anchor_bytes: int, shard_bytes: int
) -> DataFrame:
    """Return (``key``, ``start``, ``end``) spans covering exactly the repeated windows in ``pieces``.

    Each piece is a ``text`` segment of document ``key`` starting at ``offset``. No window belongs to two pieces.
    """
    excerpts = store(_excerpts(pieces, length, anchor_bytes))
    repeated_anchors = (
        excerpts.groupBy("anchor")
        .agg(F.sum("anchors").alias("anchors"))
        .filter("anchors > 1")
    )
    candidates = store(
        skew_lookup_join(excerpts.drop("anchors"), repeated_anchors, "anchor", "semi")
    )
    release(excerpts)

    ranges = candidates.groupBy("key", "offset").agg(
        F.collect_list(F.struct("anchor", "start", "end")).alias("wanted")
    )
    candidate_texts = pieces.join(ranges, ["key", "offset"]).selectExpr(
        "key",
        """inline(transform(wanted, e -> struct(
            e.anchor AS anchor, e.start AS offset, substring(text, e.start - offset + 1, e.end - e.start) AS text
        )))""",
    )
    # Deduplicate identical excerpts; any occurrence can serve as the representative.
    deduped = store(
        candidate_texts.groupBy("anchor", "text").agg(
            F.first("key").alias("key"),
            F.first("offset").alias("offset"),
            F.count("*").alias("copies"),
        )
    )
    singletons = deduped.filter("copies = 1").selectExpr("key", "offset AS start")
    spans = candidates.join(singletons, ["key", "start"], "anti").select(
        "key", "start", "end"
    )

    sizes = deduped.groupBy("anchor").agg(F.sum(F.length("text")).alias("bytes"))
    skewed_anchors, metrics = store_with_metrics(
        sizes.filter(F.col("bytes") > shard_bytes), anchors=F.count("*")
    )
    if metrics["anchors"] and anchor_bytes < length:
        overflow = store(
            skew_lookup_join(deduped, skewed_anchors, "anchor", "semi").select(
                "key", "offset", "text"
            )
        )
        spans = spans.union(
            _find_repeated_spans(
                overflow, length, length - (length - anchor_bytes) // 3, shard_bytes
            )
        )
        deduped = skew_lookup_join(deduped, skewed_anchors, "anchor", "anti")
    return spans.union(_search_shards(deduped, length, shard_bytes))


def _excerpts(pieces: DataFrame, length: int, anchor_bytes: int) -> DataFrame:
    """Return each excerpt's ``anchor``, ``start`` and ``end``. ``anchors`` is 2 if the anchor repeats within it."""

    def find_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            data, text_offsets = flatten_bytes(batch["text"])
            keys = batch["key"].to_numpy()
            doc_offsets = batch["offset"].to_numpy()
            for start in range(0, len(data) - length + 1, _WINDOW_BATCH_SIZE):
                hashes = _hash_byte_windows(
                    data[start : start + _WINDOW_BATCH_SIZE + length - 1], anchor_bytes
                )
                anchor_positions = window_minima(hashes, length - anchor_bytes + 1)
                anchors = hashes[anchor_positions]
                local_offsets = text_offsets - start
                first, last, piece_idx = _window_runs(anchors, local_offsets, length)
                shift = doc_offsets[piece_idx] - local_offsets[piece_idx]
                yield pa.record_batch(
                    {
                        "key": keys[piece_idx],
                        "offset": doc_offsets[piece_idx],
                        "anchor": anchors[first].view(np.int64),
                        "start": first + shift,
                        "end": last + shift + length,
                        "anchors": 1
                        + (anchor_positions[first] != anchor_positions[last]),
                    }
                )

    return pieces.mapInArrow(
        find_excerpts,
        "key long, offset long, anchor long, start long, end long, anchors long",
    )


def _hash_byte_windows(data: np.ndarray, size: int) -> np.ndarray:
    """Hash every sliding window of ``size`` bytes by repeatedly doubling the hashed width."""
    hashes, width = data.astype(np.uint64), 1
    for multiplier in mix64(np.arange(1, 33, dtype=np.uint64))[
        : (size - 1).bit_length()
    ] | np.uint64(1):
        shift = min(width, size - width)
        hashes = hashes[:-shift] * multiplier + hashes[shift:]
        width = width + shift
    return mix64(hashes)


def _window_runs(
    anchors: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first window, last window and piece index of each run of windows sharing an anchor and piece."""
    edges = np.concatenate((offsets, offsets - length + 1))
    first = np.union1d(run_starts(anchors), edges[(edges > 0) & (edges < len(anchors))])
    n_splits = (np.diff(first, append=len(anchors)) - 1) // _WINDOWS_PER_EXCERPT + 1
    first = np.repeat(first, n_splits) + _WINDOWS_PER_EXCERPT * concat_ranges(
        np.zeros_like(n_splits), n_splits
    )
    last = np.append(first[1:], len(anchors)) - 1
    piece_idx = np.searchsorted(offsets, first, "right") - 1
    in_bounds = first + length <= offsets[piece_idx + 1]
    return first[in_bounds], last[in_bounds], piece_idx[in_bounds]


def _search_shards(excerpts: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_shards(batches, shard_bytes):
            data, offsets = flatten_bytes(shard["text"].combine_chunks())
            # Insert a separator after each excerpt so that runs of windows do not merge across excerpts.
            starts, stops = true_runs(
                np.insert(
                    find_repeated_windows(data, offsets, length), offsets[1:], False
                )
            )
            padded_offsets = offsets + np.arange(len(offsets))
            row_idx = np.searchsorted(padded_offsets, starts, "right") - 1
            shift = shard["offset"].to_numpy()[row_idx] - padded_offsets[row_idx]
            yield pa.record_batch(
                {
                    "key": shard["key"].to_numpy()[row_idx],
                    "start": starts + shift,
                    "end": stops + shift + length - 1,
                }
            )

    # Skip anchors whose excerpts are all known duplicates.
    unresolved = excerpts.withColumn(
        "fewest", F.min("copies").over(Window.partitionBy("anchor"))
    ).filter("fewest = 1")
    sorted_excerpts = unresolved.select(
        "anchor", "key", "offset", "text"
    ).sortWithinPartitions("anchor")
    return sorted_excerpts.mapInArrow(
        search_partition, "key long, start long, end long"
    )


def _iter_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.Table]:
    """Group excerpts already sorted by anchor into shards of about ``shard_bytes``, never splitting an anchor."""
    pending: list[pa.Table] = []
    for batch in filter(len, batches):
        table = pa.concat_tables([*pending, pa.table(batch)])
        starts = run_starts(table["anchor"].to_numpy())
        sizes = np.add.reduceat(
            pc.binary_length(table["text"]).to_numpy(), starts, dtype=np.int64
        )
        offsets = np.append(starts, len(table))
        shards = [
            table[offsets[part.start] : offsets[part.stop]]
            for part in slices_by_weight(sizes, shard_bytes)
        ]
        yield from shards[:-1]
        pending = shards[-1:]
    yield from pending


def find_repeated_windows(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of positions that start a repeated ``length``-byte window, ignoring any that cross ``offsets``."""
    suffixes = suffix_array(data)
    # Suffixes that start with the same window are adjacent in the suffix array, so they get the same window id.
    window_ids = np.cumsum(
        (permuted_lcp(data, suffixes) < length)[suffixes], dtype=np.int32
    )
    in_bounds = np.zeros(len(data), bool)
    in_bounds[concat_ranges(offsets[:-1], (np.diff(offsets) - length + 1).clip(0))] = (
        True
    )
    is_valid = in_bounds[suffixes]
    suffixes = suffixes[is_valid]
    window_ids = window_ids[is_valid]
    duplicate_idx = np.flatnonzero(window_ids[1:] == window_ids[:-1])
    is_repeated = np.zeros(len(data), bool)
    is_repeated[suffixes[duplicate_idx]] = is_repeated[suffixes[duplicate_idx + 1]] = (
        True
    )
    return is_repeated


def _merge_spans_by_key(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``spans`` into one sorted array per ``key``."""
    window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    with_run_starts = spans.withColumn(
        "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    )
    with_run_ids = with_run_starts.withColumn("run", F.count_if("opens").over(window))
    merged = with_run_ids.groupBy("key", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )

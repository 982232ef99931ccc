"""Detect benchmark contamination in training documents using winnowing.

The minimum k-gram hash in each window of words is selected as its fingerprint. The selection depends only on the
words in the window, so a window shared by a document and a benchmark item always yields the same fingerprint in
both. Each fingerprint match is then extended word by word in both directions to find the exact spans and discard
false positives. See Schleimer, Wilkerson and Aiken, "Winnowing" (2003).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.llm.rows import KeyedRows, store, store_with_metrics
from vaultloom.llm.texts import (
    LETTERS_AND_DIGITS,
    TokenizedBatch,
    ngram_hashes,
    to_list_array,
    merge_spans,
    concat_ranges,
    run_starts,
    slices_by_weight,
    split_batches,
    segment_sums,
    text_bytes,
    window_minima,
    with_computed_columns,
)
from vaultloom.operators.joins import skew_lookup_join

_MATCH_SCHEMA = "n_words long, n_hit long, hit_spans array<struct<start: long, end: long>>, item_ids array<string>"
_ROW_BYTES = 32
_SEED_BATCH_SIZE = 2**19


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    broadcast_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Flag the words in each document covered by a match of ``window`` consecutive words from a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``; an item shorter than ``window`` is a single window. Words are runs of
    ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Adds ``n_words``, ``n_hit``, ``hit_spans``
    (zero-based word offsets, end exclusive), ``item_ids`` (distinct, as sorted strings) and ``contaminated``, which
    is true if at least one word, and at least ``min_percent`` percent of all words, are matched.

    A benchmark of up to ``broadcast_bytes`` is broadcast, which avoids shuffling the documents. A larger one is
    joined to the documents on fingerprints, with the same result.

    Null and empty texts have no words, in either input. Each document row is evaluated independently and in full.
    Duplicate items count once, and an item with a null id still matches but is omitted from ``item_ids``. An empty
    benchmark matches nothing, and empty ``docs`` returns no rows.
    """
    items, metrics = store_with_metrics(
        benchmark.select(
            F.col("item_id").cast("string"),
            text_bytes(),
            F.monotonically_increasing_id().alias("key"),
        ),
        size=F.sum(
            F.length("text")
            + F.coalesce(F.octet_length("item_id"), F.lit(0))
            + _ROW_BYTES
        ),
    )
    match_fn = (
        _match_broadcast
        if (metrics["size"] or 0) <= broadcast_bytes
        else _match_shuffle_join
    )
    matches = match_fn(docs, items, window)
    return matches.withColumn(
        "contaminated", F.expr(f"n_hit > 0 AND 100 * n_hit >= {min_percent} * n_words")
    )


def _match_broadcast(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    rows = [(row.item_id, bytes(row.text)) for row in items.collect()]
    index = docs.sparkSession.sparkContext.broadcast(_ItemIndex(rows, window))
    return with_computed_columns(
        docs, text_bytes(), lambda texts: index.value.match(texts), _MATCH_SCHEMA
    )


def _match_shuffle_join(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Join each document to the candidate items that share a fingerprint with it, then extend the matches."""
    keyed = KeyedRows.of(docs)
    texts = keyed.select(text_bytes())
    item_fingerprints = store(
        _compute_fingerprints(items, range(1, window + 1), window).withColumnRenamed(
            "key", "item"
        )
    )
    spans = [row.span for row in item_fingerprints.select("span").distinct().collect()]
    pairs = skew_lookup_join(
        _compute_fingerprints(texts, spans), item_fingerprints, ["span", "fingerprint"]
    )
    candidates = skew_lookup_join(
        pairs.select("key", "item").distinct(),
        items.withColumnRenamed("key", "item"),
        "item",
    )
    candidates = candidates.groupBy("key").agg(
        F.collect_list(F.struct("item_id", "text")).alias("items")
    )

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            rows = {
                (item["item_id"], item["text"])
                for item in batch["items"].flatten().to_pylist()
            }
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    **_ItemIndex(list(rows), window).match(batch["text"]),
                }
            )

    return keyed.attach(
        texts.join(candidates, "key", "left").mapInArrow(
            match_batches, f"key long, {_MATCH_SCHEMA}"
        )
    )


def _compute_fingerprints(
    texts: DataFrame, spans: Sequence[int], item_window: int | None = None
) -> DataFrame:
    """Return each text's distinct fingerprints for every window size in ``spans``, or for an item only its own size."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = TokenizedBatch.of(batch["text"], LETTERS_AND_DIGITS)
            for span in spans:
                positions, fingerprints = (
                    _winnow_items(words, span, item_window)
                    if item_window
                    else winnow(words, span)
                )
                keys = batch["key"].to_numpy()[words.owners[positions]]
                table = pa.table(
                    {
                        "key": keys,
                        "span": np.full(len(keys), span),
                        "fingerprint": fingerprints.view(np.int64),
                    }
                )
                yield from table.group_by(
                    table.column_names, use_threads=False
                ).aggregate([]).to_batches()

    return texts.select("key", "text").mapInArrow(
        fingerprint_batches, "key long, span long, fingerprint long"
    )


def winnow(words: TokenizedBatch, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of k-grams selected so that every ``span``-word window of a text contains one."""
    k = span // 2 + 1
    kgram_hashes = ngram_hashes(words.hashes, k)
    positions = window_minima(kgram_hashes, span - k + 1)
    positions = positions[words.owners[: len(positions)] == words.owners[span - 1 :]]
    positions = positions[run_starts(positions)]
    return positions, kgram_hashes[positions]


def _winnow_items(
    words: TokenizedBatch, span: int, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Apply ``winnow`` and keep the fingerprints of items whose window size is ``span``."""
    positions, fingerprints = winnow(words, span)
    matches_span = np.minimum(words.counts, window)[words.owners[positions]] == span
    return positions[matches_span], fingerprints[matches_span]


class _ItemIndex:
    """Fingerprint index over (id, text) benchmark items, built lazily in the process that first uses it."""

    def __init__(self, items: Sequence[tuple[str | None, bytes]], window: int) -> None:
        self._texts = [text for _, text in items]
        self._window = window
        self._names = sorted({item_id for item_id, _ in items if item_id is not None})
        id_to_code = {item_id: code for code, item_id in enumerate(self._names)}
        self._name_numbers = np.array(
            [id_to_code.get(item_id, -1) for item_id, _ in items], np.int64
        )

    @cached_property
    def _words(self) -> TokenizedBatch:
        return TokenizedBatch.of(
            pa.array(self._texts, pa.large_binary()), LETTERS_AND_DIGITS
        )

    @cached_property
    def _seeds(self) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """Fingerprint positions and hashes for each window size, sorted by hash."""
        seeds = {}
        for span in set(np.minimum(self._words.counts, self._window).tolist()) - {0}:
            positions, fingerprints = _winnow_items(self._words, span, self._window)
            order = np.argsort(fingerprints, kind="stable")
            order = order[
                self._in_new_surroundings(positions[order], fingerprints[order], span)
            ]
            seeds[span] = positions[order], fingerprints[order]
        return seeds

    def _in_new_surroundings(
        self, positions: np.ndarray, fingerprints: np.ndarray, span: int
    ) -> np.ndarray:
        """Return a mask that is False for seeds repeated in the same context within an item, as they add no matches."""
        words = self._words
        item_idx = self._words.owners[positions]
        is_new = np.ones(len(positions), bool)
        seen = set()
        for i in (
            np.flatnonzero(
                (fingerprints[1:] == fingerprints[:-1])
                & (item_idx[1:] == item_idx[:-1])
            )
            + 1
        ):
            word_ids = words.ids[
                words.bounds[item_idx[i]] : words.bounds[item_idx[i] + 1]
            ]
            pos = positions[i]
            pos -= words.bounds[item_idx[i]]
            context = (
                item_idx[i],
                word_ids[max(pos - span, 0) : pos].tobytes(),
                word_ids[pos : pos + span].tobytes(),
            )
            is_new[i] = context not in seen
            seen.add(context)
        return is_new

    def match(self, texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        words = TokenizedBatch.of(texts, LETTERS_AND_DIGITS)
        num_ids = max(len(self._names), 1)
        starts = ends = doc_item_keys = np.empty(0, np.int64)
        for hit_starts, hit_ends, item_idx in self._hits(words):
            # Offset each position by its document index so that spans from adjacent documents are not merged.
            doc_idx = words.owners[hit_starts]
            id_codes = self._name_numbers[item_idx]
            starts, ends = merge_spans(
                np.append(starts, hit_starts + doc_idx),
                np.append(ends, hit_ends + doc_idx),
            )
            doc_item_keys = np.union1d(
                doc_item_keys, (doc_idx * num_ids + id_codes)[id_codes >= 0]
            )

        doc_offsets = words.bounds + np.arange(len(words.bounds))
        span_bounds = np.searchsorted(starts, doc_offsets)
        shift = np.repeat(doc_offsets[:-1], np.diff(span_bounds))
        item_ids = pa.array(
            [self._names[code] for code in (doc_item_keys % num_ids).tolist()],
            pa.string(),
        )
        spans = pa.StructArray.from_arrays(
            [starts - shift, ends - shift], ["start", "end"]
        )
        return {
            "n_words": words.counts,
            "n_hit": segment_sums(ends - starts, span_bounds),
            "hit_spans": to_list_array(spans, span_bounds),
            "item_ids": to_list_array(
                item_ids,
                np.searchsorted(doc_item_keys, np.arange(len(doc_offsets)) * num_ids),
            ),
        }

    def _hits(
        self, words: TokenizedBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield starts, ends and item indices of matches at least one window long, covering every shared window."""
        items = self._words
        mapped_ids = (
            pc.index_in(words.vocabulary, items.vocabulary)
            .fill_null(-1)
            .to_numpy()[words.ids]
        )
        for span, (seed_positions, seed_fingerprints) in self._seeds.items():
            positions, fingerprints = winnow(words, span)
            first_seed = np.searchsorted(seed_fingerprints, fingerprints)
            seed_counts = (
                np.searchsorted(seed_fingerprints, fingerprints, "right") - first_seed
            )
            for chunk in slices_by_weight(seed_counts, _SEED_BATCH_SIZE):
                doc_pos = np.repeat(positions[chunk], seed_counts[chunk])
                item_pos = seed_positions[
                    concat_ranges(first_seed[chunk], seed_counts[chunk])
                ]
                doc_idx = words.owners[doc_pos]
                item_idx = items.owners[item_pos]
                max_left = np.minimum(
                    doc_pos - words.bounds[doc_idx], item_pos - items.bounds[item_idx]
                ).clip(max=span)
                max_right = np.minimum(
                    words.bounds[doc_idx + 1] - doc_pos,
                    items.bounds[item_idx + 1] - item_pos,
                ).clip(max=span)
                left_lengths = _match_lengths(
                    mapped_ids, doc_pos - 1, items.ids, item_pos - 1, max_left, -1
                )
                right_lengths = _match_lengths(
                    mapped_ids, doc_pos, items.ids, item_pos, max_right, 1
                )
                is_hit = left_lengths + right_lengths >= span
                yield (doc_pos - left_lengths)[is_hit], (doc_pos + right_lengths)[
                    is_hit
                ], item_idx[is_hit]


def _match_lengths(
    left: np.ndarray,
    left_starts: np.ndarray,
    right: np.ndarray,
    right_starts: np.ndarray,
    max_lengths: np.ndarray,
    step: int,
) -> np.ndarray:
    """Count consecutive equal elements from each pair of start positions in direction ``step``, up to ``max_lengths``."""
    lengths = np.zeros(len(max_lengths), np.int64)
    active = np.flatnonzero(max_lengths > 0)
    while len(active):
        offsets = lengths[active] * step
        active = active[
            left[left_starts[active] + offsets] == right[right_starts[active] + offsets]
        ]
        lengths[active] += 1
        active = active[lengths[active] < max_lengths[active]]
    return lengths

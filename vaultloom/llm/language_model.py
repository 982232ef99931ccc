"""Scoring documents with a log-bilinear language model that is trained on the corpus.

Tokens are the words between ASCII white space, with A-Z lower-cased, and one end token per text. The network
predicts a token's *symbol*: the commonest words are symbols of their own, and the others share one with the
words of the same ending. Within a symbol, a word's share is its count plus one, and one more share is set aside
for unseen words. The probabilities thus sum to one over the whole vocabulary, however large that grows.

The exact word counts stay in a table. Only the words that make up more than a fixed share of the corpus are
broadcast; the others are joined, and for that very reason none of them is a hot key.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.llm.log_bilinear import LogBilinear
from vaultloom.llm.rows import KeyedRows, store, store_with_metrics
from vaultloom.llm.texts import (
    TokenizedBatch,
    to_list_array,
    concat_ranges,
    split_batches,
    segment_sums,
    text_bytes,
    with_computed_columns,
)
from vaultloom.operators.joins import skew_lookup_join
from vaultloom.session import prepare_python_workers

_END, _OTHER, _FIRST_WORD = 0, 1, 2
_SUFFIX_BYTES = 2
# Limits on the number and byte length of the words whose counts are broadcast.
_COMMON_WORDS = 2**21
_COMMON_WORD_BYTES = 32
_COUNT_BATCH_ROWS = 2**20


@dataclass(frozen=True)
class SymbolTable:
    """Maps tokens to symbol ids: the end token, a fallback, and one per entry in ``words`` and ``endings``."""

    words: pa.Array
    endings: pa.Array

    def of(self, vocabulary: pa.Array) -> np.ndarray:
        word_symbols = pc.add(pc.index_in(vocabulary, self.words), _FIRST_WORD)
        suffix_idx = pc.index_in(
            pc.binary_slice(vocabulary, -_SUFFIX_BYTES, 2**31), self.endings
        )
        return (
            pc.coalesce(
                word_symbols, pc.add(suffix_idx, _FIRST_WORD + len(self.words)), _OTHER
            )
            .to_numpy()
            .astype(np.int32)
        )

    def examples(
        self, words: TokenizedBatch, context: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's context symbols and target symbol. Texts are left-padded with end symbols."""
        padded = np.insert(
            self.of(words.vocabulary)[words.ids], np.repeat(words.bounds, context), _END
        )
        starts = concat_ranges(
            words.bounds[:-1] + context * np.arange(len(words.counts)), words.counts + 1
        )
        return (
            np.lib.stride_tricks.sliding_window_view(padded, context)[starts],
            padded[starts + context],
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model and its corpus statistics.

    ``counts`` holds the ``count`` of each ``word`` in the training texts. The end token is stored as the empty word.
    """

    counts: DataFrame
    texts: int
    tokens: int
    types: int
    symbols: SymbolTable
    shares: np.ndarray
    network: LogBilinear

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` and ``score``.

        ``score`` is the log10 probability of the full text under this model; ``base_score`` is the same under an
        add-one smoothed unigram model. Null, empty and blank texts are scored as a single end token. Rows are
        scored independently, so ids, ties and duplicates have no effect. Empty input returns no rows.
        """
        keyed = KeyedRows.of(docs)
        smoothed_total = self.tokens + self.types + 1
        partial_scores = store(self._score_common(keyed.select(text_bytes())))
        rare_counts = skew_lookup_join(
            partial_scores.selectExpr("key", "explode(rare) AS word"),
            self.counts,
            "word",
        )
        rare_counts = rare_counts.groupBy("key").agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("count") + 1)).alias("rare_counts"),
        )
        log_counts = F.col("log_counts") + F.coalesce("rare_counts", F.lit(0.0))
        return keyed.attach(
            partial_scores.join(rare_counts, "key", "left").select(
                "key",
                "n_tokens",
                (F.col("common") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
                (log_counts - F.col("n_tokens") * math.log10(smoothed_total)).alias(
                    "base_score"
                ),
                (log_counts + F.col("log_per_share")).alias("score"),
            )
        )

    def _score_common(self, texts: DataFrame) -> DataFrame:
        """Compute partial scores from broadcast data, and list each text's ``rare`` words for a later count lookup."""
        is_common = (F.col("count") > self.tokens / _COMMON_WORDS) & (
            F.length("word") <= _COMMON_WORD_BYTES
        )
        common_counts = self.counts.filter(is_common).toArrow().combine_chunks()
        model_bc = texts.sparkSession.sparkContext.broadcast(
            (common_counts, self.symbols, self.shares, self.network)
        )
        n_end_tokens = self.texts

        def score_batch(batch: pa.Array) -> dict[str, np.ndarray | pa.Array]:
            lookup, symbols, symbol_counts, network = model_bc.value
            words = TokenizedBatch.of(batch)
            counts = (
                lookup["count"]
                .take(pc.index_in(words.vocabulary, lookup["word"]))
                .fill_null(0)
                .to_numpy()
            )
            rare_positions = np.flatnonzero((counts == 0)[words.ids])
            rare_offsets = np.searchsorted(rare_positions, words.bounds)
            contexts, targets = symbols.examples(words, network.context)
            log_prob_per_count = (
                network.log_probabilities(contexts, targets) / math.log(10)
                - np.log10(symbol_counts)[targets]
            )
            return {
                "n_tokens": words.counts + 1,
                "common": words.counts - np.diff(rare_offsets) + (n_end_tokens > 0),
                "log_counts": segment_sums(
                    np.log10(counts + 1)[words.ids], words.bounds
                )
                + math.log10(n_end_tokens + 1),
                "log_per_share": segment_sums(
                    log_prob_per_count, words.bounds + np.arange(len(words.bounds))
                ),
                "rare": to_list_array(
                    words.vocabulary.cast(pa.binary()).take(words.ids[rare_positions]),
                    rare_offsets,
                ),
            }

        schema = "n_tokens long, common long, log_counts double, log_per_share double, rare array<binary>"
        return with_computed_columns(texts, F.col("text"), score_batch, schema).drop(
            "text"
        )


def train_language_model(
    docs: DataFrame,
    words: int = 256,
    endings: int = 254,
    context: int = 3,
    width: int = 16,
    rounds: int = 2,
) -> LanguageModel:
    """Train a language model on every token in the ``text`` column; other columns are ignored.

    The top ``words`` words and top ``endings`` suffixes become symbols, with embeddings of dimension ``width``.
    Each prediction uses the previous ``context`` tokens. Scoring time grows with the number of symbols. Texts are
    split by hash across ``rounds`` training rounds. In each round, every task trains on its partition starting
    from the shared weights, and the resulting weights are averaged.

    A null or empty text counts as one end token, and rows are not deduplicated. Empty input gives a uniform
    distribution over symbols.
    """
    prepare_python_workers(docs.sparkSession)
    texts = docs.select(text_bytes())
    counts, metrics = store_with_metrics(
        _count_words(texts),
        texts=F.sum(F.when(F.length("word") == 0, F.col("count"))),
        tokens=F.sum("count"),
        types=F.count("*"),
    )
    n_texts, n_tokens, n_types = (
        metrics[name] or 0 for name in ("texts", "tokens", "types")
    )

    vocabulary = counts.filter(F.length("word") > 0).withColumn(
        "share", F.col("count") + 1
    )
    top_words, top_word_counts = _collect_top_words(
        vocabulary.filter(F.length("word") <= _COMMON_WORD_BYTES), words
    )
    other_words = vocabulary.filter(~F.col("word").isin(top_words.to_pylist()))
    by_suffix = other_words.groupBy(
        F.substring("word", -_SUFFIX_BYTES, _SUFFIX_BYTES).alias("word")
    )
    suffixes, suffix_counts = _collect_top_words(
        by_suffix.agg((F.sum("share") + 1).alias("share")), endings
    )

    symbol_counts = np.array(
        [n_texts + 1, 0, *top_word_counts, *suffix_counts], np.float64
    )
    symbol_counts[_OTHER] = (
        max(n_tokens + n_types + len(suffixes) - symbol_counts.sum(), 0) + 1
    )
    network = LogBilinear(symbol_counts / symbol_counts.sum(), context, width)
    model = LanguageModel(
        counts,
        n_texts,
        n_tokens,
        n_types,
        SymbolTable(top_words, suffixes),
        symbol_counts,
        network,
    )
    for round_idx in range(rounds):
        round_texts = texts.filter(
            F.pmod(F.xxhash64("text"), F.lit(rounds)) == round_idx
        )
        model = replace(
            model,
            network=_train_round(round_texts, model.symbols, model.network, round_idx),
        )
    return model


def _count_words(texts: DataFrame) -> DataFrame:
    """Return the ``count`` of each ``word``, pre-aggregating in bounded batches before the shuffle."""

    def merge_counts(partial_counts: list[pa.Table]) -> list[pa.RecordBatch]:
        sums = (
            pa.concat_tables(partial_counts)
            .group_by("word", use_threads=False)
            .aggregate([("count", "sum")])
        )
        return sums.rename_columns(["word", "count"]).to_batches()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts: list[pa.Table] = []
        for batch in split_batches(batches):
            words = TokenizedBatch.of(batch["text"])
            vocab = pa.concat_arrays(
                [words.vocabulary.cast(pa.binary()), pa.array([b""])]
            )
            partial_counts.append(
                pa.table(
                    {
                        "word": vocab,
                        "count": np.append(np.bincount(words.ids), len(batch)),
                    }
                )
            )
            if sum(map(len, partial_counts)) >= _COUNT_BATCH_ROWS:
                yield from merge_counts(partial_counts)
                partial_counts = []
        if partial_counts:
            yield from merge_counts(partial_counts)

    return (
        texts.mapInArrow(count_partition, "word binary, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def _collect_top_words(rows: DataFrame, n: int) -> tuple[pa.Array, list[int]]:
    top_rows = rows.orderBy(F.desc("share"), "word").limit(n).collect()
    return pa.array([bytes(row.word) for row in top_rows], pa.large_binary()), [
        row.share for row in top_rows
    ]


def _train_round(
    texts: DataFrame, symbols: SymbolTable, start: LogBilinear, round_idx: int
) -> LogBilinear:
    """Train a copy of ``start`` on each partition and average the models, weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = start.with_weights(start.weights)
        n_tokens = 0
        rng = np.random.default_rng([round_idx, TaskContext.get().partitionId()])
        for batch in split_batches(batches):
            contexts, targets = symbols.examples(
                TokenizedBatch.of(batch["text"]), network.context
            )
            network.learn(contexts, targets, rng)
            n_tokens += len(targets)
        if n_tokens:
            yield pa.record_batch({"tokens": [n_tokens], "weights": [network.weights]})

    partition_weights = texts.mapInArrow(
        train_partition, "tokens long, weights array<float>"
    )
    by_parameter = partition_weights.selectExpr(
        "tokens", "posexplode(weights) AS (cell, weight)"
    ).groupBy("cell")
    means = (
        by_parameter.agg(F.expr("sum(double(weight) * tokens) / sum(tokens) AS weight"))
        .toArrow()
        .sort_by("cell")
    )
    return start.with_weights(means["weight"].to_numpy()) if len(means) else start

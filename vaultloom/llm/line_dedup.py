"""Deduplicate multi-line passages with content-defined chunking, using Spark built-in functions.

A rolling hash is computed over each text's line hashes, and chunk boundaries are placed at its local minima.
Boundaries depend only on nearby lines, so a passage is chunked the same way wherever it appears, except at
its edges. See Bjørner, Blass and Gurevich, "Content-dependent chunking for differential
compression, the local maximum approach" (2010).

Only chunks with duplicate hashes are compared byte by byte. The comparison is an aggregation, so even a chunk
found in a third of all documents is reduced to one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultloom.llm.rows import KeyedRows, store
from vaultloom.operators.joins import skew_lookup_join


def remove_repeated_chunks(
    docs: DataFrame, window: int = 2, radius: int = 1, *, keep_first: bool = True
) -> DataFrame:
    """Remove duplicate chunks of two or more lines from ``text``, within and across documents.

    The first occurrence, ordered by ``doc_id`` and then position, is kept unless ``keep_first`` is false. See
    ``line_chunks`` for ``window`` and ``radius``. Adds ``n_lines`` (before removal), ``n_removed_lines`` and
    ``removed_chunks``, the removed line ranges (zero-based, end-exclusive).

    Every row is returned. Null and empty texts have zero lines and are left unchanged. Single-line texts and
    blank chunks are also preserved; a text with all its lines removed becomes empty. If ids tie, only one row
    counts as first; null ids sort last. Runtime is linear in text length. Empty input returns no rows.
    """
    keyed = KeyedRows.of(docs)
    texts = keyed.select("text")
    chunks = store(line_chunks(texts, window, radius).filter("end - start > 1"))
    duplicate_hashes = chunks.groupBy("hash").count().filter("count > 1")
    candidates = store(skew_lookup_join(chunks, duplicate_hashes, "hash", "semi"))

    # Both joins read the same two columns of texts, so Spark reuses the shuffle.
    retained = _find_retained_candidates(
        texts, keyed.select("doc_id"), candidates, keep_first
    )
    removed = candidates.join(retained, ["key", "start"], "anti")
    removed = removed.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )
    texts_with_spans = texts.join(removed, "key", "left").withColumn(
        "lines", _split_lines()
    )
    removed_chunks = F.coalesce("spans", F.array())
    cleaned = texts_with_spans.select(
        "key",
        F.when(F.col("spans").isNull(), F.col("text"))
        .otherwise(_text_between_spans())
        .alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.aggregate(
            removed_chunks,
            F.lit(0).cast("long"),
            lambda acc, span: acc + span.end - span.start,
        ).alias("n_removed_lines"),
        removed_chunks.alias("removed_chunks"),
    )
    return keyed.attach(cleaned)


def line_chunks(texts: DataFrame, window: int = 2, radius: int = 1) -> DataFrame:
    """Split (``key``, ``text``) rows into chunks with ``key``, ``start`` line, exclusive ``end`` and ``hash``.

    The rolling hash at a line break covers the next ``window`` lines. A break is a chunk boundary if its hash is
    the minimum within ``radius`` breaks on both sides. Chunks therefore average ``2 * radius + 1`` lines, and have
    more than ``radius`` lines unless the whole text is too short.
    """
    if window < 1 or radius < 1:
        raise ValueError("window and radius must be at least 1")
    is_local_min = " AND ".join(
        f"h < get(rolled, i + {offset})"
        for offset in range(-radius, radius + 1)
        if offset
    )
    is_boundary = f"i > {radius} AND {is_local_min}"
    return (
        texts.select(
            "key",
            F.transform(_split_lines(), lambda line: F.xxhash64(line)).alias("hashes"),
        )
        .withColumn(
            "rolled",
            F.expr(
                f"transform(hashes, (h, i) -> xxhash64(slice(hashes, i + 1, {window})))"
            ),
        )
        .withColumn(
            "cuts",
            F.expr(
                f"array_compact(transform(rolled, (h, i) -> if({is_boundary}, i, NULL)))"
            ),
        )
        .selectExpr(
            "key",
            """inline(zip_with(
                array_prepend(cuts, 0),
                array_append(cuts, size(hashes)),
                (a, b) -> named_struct('start', a, 'end', b, 'hash', xxhash64(slice(hashes, a + 1, b - a)))
            ))""",
        )
        .filter("end > start")
    )


def _find_retained_candidates(
    texts: DataFrame, ids: DataFrame, candidates: DataFrame, keep_first: bool
) -> DataFrame:
    """Compare candidate chunks byte by byte and return the (``key``, ``start``) of those to keep."""
    candidate_spans = candidates.groupBy("key").agg(
        F.collect_list(F.struct("start", "end", "hash")).alias("spans")
    )
    occurrences = (
        texts.join(candidate_spans.join(ids, "key"), "key")
        .withColumn("lines", _split_lines())
        .selectExpr(
            "key",
            "doc_id",
            """inline(transform(spans, s -> struct(
                s.start AS start, s.hash AS hash, array_join(slice(lines, s.start + 1, s.end - s.start), '\n') AS chunk
            )))""",
        )
    )
    # Give each blank chunk a unique grouping key so it is never treated as a duplicate.
    blank_chunk_key = F.when(
        ~F.col("chunk").rlike(r"\S"), F.struct("key", "start")
    ).alias("apart")
    groups = occurrences.groupBy("hash", "chunk", blank_chunk_key).agg(
        F.min(F.struct(F.isnull("doc_id"), "doc_id", "key", "start")).alias("first"),
        F.count("*").alias("copies"),
    )
    return (groups if keep_first else groups.filter("copies = 1")).select(
        "first.key", "first.start"
    )


def _split_lines() -> Column:
    return F.when(F.col("text") != "", F.split("text", "\n")).otherwise(F.array())


def _text_between_spans() -> Column:
    starts = F.array_prepend(F.col("spans.end"), 0)
    ends = F.array_append(F.col("spans.start"), F.size("lines"))
    return F.array_join(
        F.flatten(
            F.zip_with(starts, ends, lambda a, b: F.slice("lines", a + 1, b - a))
        ),
        "\n",
    )

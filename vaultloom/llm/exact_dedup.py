"""Exact deduplication by deterministic block naming, using only Spark built-in functions.

Texts are split into fixed-size blocks, which are sorted so that equal blocks get the same integer id (``name``).
Adjacent ids are then paired, and the pairs assigned ids in the same way, until one id remains per text. Hashes are
only used to partition the sort; an id is a rank based on byte comparison, so two different texts can never share
an identity. See Karp, Miller and Rosenberg, "Rapid identification of repeated patterns" (1972).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultloom.llm.rows import KeyedRows, shuffle_partitions, store, store_with_metrics
from vaultloom.llm.texts import text_bytes
from vaultloom.operators.frames import union_all
from vaultloom.operators.joins import skew_lookup_join

# An id packs the index of one of 2^24 independently sorted ranges (high bits) and a rank within that range (low bits).
_RANGES = 2**24
_RANKS = 2**39
_MIN_ROWS_PER_SALT = 64


def exact_duplicates(
    docs: DataFrame, column: str = "text", block_bytes: int = 4096
) -> DataFrame:
    """Group documents whose ``column`` is byte-identical, and mark the largest ``doc_id`` in each group as kept.

    Adds ``identity`` (equal within a run if and only if the texts are equal), ``keep_id``, ``group_size`` and
    ``kept``. To ignore case or whitespace, pass a normalized ``column``.

    Null and empty texts are treated as equal. Duplicate rows each count toward ``group_size``, and exactly one row
    per group is ``kept`` even if ids tie; a null id ranks lowest. A very long text only adds levels, which skip the
    texts already reduced to one id. An empty input returns no rows.
    """
    keyed = KeyedRows.of(docs)
    identities = _compute_text_identities(
        keyed.select(text_bytes(column).alias("text")), block_bytes
    )
    members = store(identities.join(keyed.select("doc_id"), "key"))
    groups = members.groupBy("level", "name").agg(
        F.max(F.struct("doc_id", "key")).alias("keeper"),
        F.count("*").alias("group_size"),
    )
    dedup_results = skew_lookup_join(members, groups, ["level", "name"]).select(
        "key",
        F.struct("level", "name").alias("identity"),
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("key") == F.col("keeper.key")).alias("kept"),
    )
    return keyed.attach(dedup_results)


def _compute_text_identities(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Return each ``key`` with its text's final id (``name``) and the ``level`` at which it was reduced to that id."""
    with_block_counts = texts.withColumn(
        "parts", F.greatest(F.ceil(F.length("text") / block_bytes), F.lit(1))
    )
    count = with_block_counts.agg(F.sum("parts")).first()[0] or 0
    blocks = with_block_counts.selectExpr(
        "key",
        "parts",
        f"posexplode(transform(sequence(0, parts - 1), i -> substring(text, i * {block_bytes} + 1, {block_bytes})))"
        " AS (position, value)",
    )
    level_results = []
    while True:
        block_ids, count = _assign_value_ids(blocks, count)
        level_results.append(
            block_ids.filter("parts = 1").select(
                "key", F.lit(len(level_results)).alias("level"), "name"
            )
        )
        if not count:
            return union_all(level_results)
        blocks = _pair_adjacent_ids(block_ids.filter("parts > 1"))


def _pair_adjacent_ids(block_ids: DataFrame) -> DataFrame:
    """Pair each id at an even position with the next id, or with null at the end of its text."""
    left, right = (
        F.max(F.when(F.col("position") % 2 == parity, F.col("name")))
        for parity in (0, 1)
    )
    with_pair_index = block_ids.withColumns(
        {"parts": F.expr("(parts + 1) DIV 2"), "pair": F.expr("position DIV 2")}
    )
    id_pair = F.struct(left.alias("left"), right.alias("right"))
    return (
        with_pair_index.groupBy("key", "parts", "pair")
        .agg(id_pair.alias("value"))
        .withColumnRenamed("pair", "position")
    )


def _assign_value_ids(blocks: DataFrame, count: int) -> tuple[DataFrame, int]:
    """Replace ``value`` with an id (``name``) in all ``count`` blocks. Also return the next level's pair count.

    A skewed value with more rows than an average partition is salted across several buckets, and the ids it gets in
    each are then mapped to one canonical id. There are fewer skewed values than partitions, and fewer salt buckets
    than twice the partition count, which bounds the size of both broadcasts.
    """
    rows_per_salt = max(
        count // shuffle_partitions(blocks.sparkSession), _MIN_ROWS_PER_SALT
    )
    hashed = blocks.withColumn("hash", F.xxhash64("value"))
    hot_keys = (
        hashed.groupBy("hash")
        .agg(F.ceil(F.count("*") / rows_per_salt).alias("lanes"))
        .filter("lanes > 1")
    )
    salt = F.pmod(F.xxhash64("key", "position"), F.col("lanes"))
    salted = hashed.join(F.broadcast(hot_keys), "hash", "left")
    salted = salted.withColumn(
        "range", F.pmod(F.xxhash64("hash", salt), F.lit(_RANGES))
    )

    rank_window = Window.partitionBy("range").orderBy("value")
    is_first_in_salt_bucket = F.col("lanes").isNotNull() & (
        F.row_number().over(rank_window) == F.rank().over(rank_window)
    )
    block_ids, metrics = store_with_metrics(
        salted.select(
            "key",
            "parts",
            "position",
            (F.col("range") * _RANKS + F.dense_rank().over(rank_window)).alias("name"),
            F.when(is_first_in_salt_bucket, F.col("value")).alias("value"),
        ),
        lanes=F.count("value"),
        pairs=F.count_if(F.expr("parts > 1 AND position % 2 = 0")),
    )
    if metrics["lanes"]:
        canonical_id = F.min("name").over(Window.partitionBy("value")).alias("agreed")
        id_mapping = block_ids.filter("value IS NOT NULL").select("name", canonical_id)
        block_ids = block_ids.join(F.broadcast(id_mapping), "name", "left").withColumn(
            "name", F.coalesce("agreed", "name")
        )
    return block_ids.select("key", "parts", "position", "name"), metrics["pairs"]

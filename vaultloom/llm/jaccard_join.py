"""Exact Jaccard similarity self-join on word shingles, using adaptive prefix filtering.

Shingles are ordered by ascending frequency. If two sets must share ``a`` shingles, their prefixes of length
``size - a + m`` share at least ``m``. A longer prefix has more postings to join but leaves fewer candidate
pairs to verify, so each document uses the ``m`` with the lowest estimated cost. See Wang, Li and Feng, "Can we
beat the prefix filtering?" (2012).

Two lossless steps reduce the input first: documents with too many unshared shingles to reach the threshold
are pruned, and identical shingle sets are deduplicated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultloom.graph.components import connected_components
from vaultloom.llm.rows import KeyedRows, store, store_with_metrics
from vaultloom.llm.shingles import (
    compute_set_digests,
    estimate_unshared_counts,
    with_shingles,
)
from vaultloom.llm.texts import text_bytes
from vaultloom.operators.joins import skew_lookup_join

MATCH_CHOICES = (1, 2, 4, 8, 16)
# Approximate number of leaders (documents compared with all others) per large cluster in the first round.
# Also the factor by which that number grows each round.
_LEADERS = 12


def near_duplicate_components(
    docs: DataFrame, words: int = 5, percent: int = 75
) -> DataFrame:
    """Cluster documents into connected components, linking pairs with at least ``percent`` Jaccard similarity.

    Each document is represented by its distinct shingles of ``words`` words, split on ASCII whitespace with A-Z
    lowercased; a shorter text is a single shingle. Adds ``n_shingles``, ``component_id`` (the smallest ``doc_id``
    in the component), ``component_size`` and ``is_first``, which is true for exactly one row per component.

    Null, empty and blank texts have no shingles and never match. Duplicate rows match each other. If ids tie,
    only one row is marked first; null ids sort last. Texts are not truncated, and empty input returns no rows.
    """
    keyed = KeyedRows.of(docs)
    prefix_join = _PrefixJoin.prepare(keyed, words, percent)
    members = skew_lookup_join(
        prefix_join.members, prefix_join.component_labels(), "node"
    ).select("key", "label")
    members = store(members.join(keyed.select("doc_id"), "key"))
    components = members.groupBy("label").agg(
        F.min(F.struct(F.isnull("doc_id"), "doc_id", "key")).alias("first"),
        F.count("*").alias("members"),
    )
    assignments = skew_lookup_join(members.drop("doc_id"), components, "label")
    all_docs = (
        keyed.select("doc_id")
        .join(prefix_join.sizes, "key")
        .join(assignments, "key", "left")
    )
    return keyed.attach(
        all_docs.selectExpr(
            "key",
            "size AS n_shingles",
            "coalesce(first.doc_id, doc_id) AS component_id",
            "coalesce(members, 1) AS component_size",
            "coalesce(first.key, key) = key AS is_first",
        )
    )


def similar_pairs(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """Return similar pairs as ``left_id``, ``right_id`` and ``similarity``, with the smaller id on the left.

    Documents with identical shingle sets are paired with one representative, and all similar pairs of
    representatives are returned. The output is quadratic in the size of a near-duplicate cluster, which
    ``near_duplicate_components`` avoids.
    """
    keyed = KeyedRows.of(docs)
    prefix_join = _PrefixJoin.prepare(keyed, words, percent)
    postings = prefix_join.postings.withColumns(
        {"label": F.col("node"), "leads": F.lit(True), "major": F.lit(False)}
    )
    duplicates = prefix_join.members.filter("key <> node").selectExpr(
        "key AS probe", "node AS found", "1D AS similarity"
    )
    pairs = prefix_join.links(postings).select(duplicates.columns).union(duplicates)
    for side in ("probe", "found"):
        pairs = skew_lookup_join(
            pairs, keyed.select("doc_id").toDF(side, f"{side}_id"), side
        )
    ids = F.array_sort(F.array("probe_id", "found_id"))
    return pairs.select(ids[0].alias("left_id"), ids[1].alias("right_id"), "similarity")


@dataclass(frozen=True)
class _PrefixJoin:
    """Materialized tables for a prefix-filtered join.

    A ``node`` is a distinct shingle set that may have a match, identified by its smallest row key.
    """

    percent: int
    sizes: DataFrame
    members: DataFrame
    sets: DataFrame
    postings: DataFrame

    @classmethod
    def prepare(cls, keyed: KeyedRows, words: int, percent: int) -> _PrefixJoin:
        if words < 1 or not 0 < percent <= 100:
            raise ValueError("words must be at least 1, and percent from 1 to 100")
        texts = keyed.select(text_bytes())
        digests, metrics = store_with_metrics(
            compute_set_digests(texts, words), shingles=F.sum("size")
        )
        doc_stats = digests.join(
            estimate_unshared_counts(texts, words, metrics["shingles"] or 0),
            "key",
            "left",
        )
        candidates = store(
            doc_stats.filter(
                f"size > 0 AND 100 * (size - coalesce(unshared, 0)) >= {percent} * size"
            )
        )

        nodes = candidates.groupBy("digest").agg(F.min("key").alias("node"))
        sets = store(
            with_shingles(
                texts.withColumnRenamed("key", "node").join(nodes, "node", "semi"),
                words,
            )
        )
        members = skew_lookup_join(candidates, nodes, "digest").select("key", "node")
        return cls(
            percent,
            digests.select("key", "size"),
            members,
            sets,
            store(prefix_postings(sets, percent)),
        )

    def component_labels(self) -> DataFrame:
        """Return the connected component ``label`` of each ``node``.

        Each round finds all edges of a sample of leader nodes, merges the components they connect and excludes
        those leaders from later rounds. Nodes already in the same component are not compared, so a near-duplicate
        cluster needs a few comparisons per member instead of all pairs. Nodes with few candidates are always
        leaders, and the leader quota grows each round.
        """
        labels = self.sets.selectExpr("node", "node AS label")
        pending = self.postings
        leader_quota = _LEADERS
        while True:
            candidates, metrics = store_with_metrics(
                _cross_label_postings(
                    pending.join(labels, "node"), self.percent, leader_quota
                ),
                postings=F.count("*"),
                waiting=F.count_if(~F.col("leads")),
            )
            if metrics["postings"]:
                edges = store(
                    self.links(candidates).selectExpr(
                        "probe_label AS src", "found_label AS dst"
                    )
                )
                merged = connected_components(
                    labels.selectExpr("label AS node").distinct(), edges
                )
                labels = skew_lookup_join(
                    labels, merged.selectExpr("node AS label", "component"), "label"
                )
                labels = store(labels.selectExpr("node", "component AS label"))
            if not metrics["waiting"]:
                return labels
            pending = candidates.filter("NOT leads").select(self.postings.columns)
            leader_quota = leader_quota * _LEADERS

    def links(self, postings: DataFrame) -> DataFrame:
        """Return verified (``probe``, ``found``) pairs that have different labels and include at least one leader.

        The larger set is the probe side, so the smaller set can be indexed with a shorter prefix. The ``leads`` and
        ``major`` flags are encoded in the join key, so the join never generates the pairs they rule out.
        """
        percent = self.percent
        max_matches = max(MATCH_CHOICES)
        index = postings.filter(
            f"remaining + {max_matches} > {_ceil_div_sql(f'{2 * percent} * size', 100 + percent)}"
        )
        index = index.selectExpr(
            "shingle",
            "int(leads) + 2 * int(major) AS kind",
            *[
                f"{name} AS found_{name}"
                for name in ("label", "size", "shared", "remaining")
            ],
            "node AS found",
        )
        probes = postings.filter(
            f"remaining + matches > {_ceil_div_sql(f'{percent} * size', 100)}"
        ).selectExpr(
            "shingle",
            "explode(filter(array(0, 1, 2, 3), kind -> (leads OR kind % 2 = 1) AND NOT (major AND kind > 1))) AS kind",
            *[
                f"{name} AS probe_{name}"
                for name in ("label", "size", "shared", "remaining")
            ],
            "node AS probe",
            "matches",
        )
        min_overlap = _ceil_div_sql(
            f"{percent} * (probe_size + found_size)", 100 + percent
        )
        prefix_matches = skew_lookup_join(probes, index, ["shingle", "kind"]).filter(
            "probe_label <> found_label"
            " AND (found_size < probe_size OR found_size = probe_size AND found < probe)"
            f" AND 100 * found_size >= {percent} * probe_size"
            f" AND least(probe_shared, found_shared) >= {min_overlap}"
            f" AND least(probe_remaining, found_remaining) + matches > {min_overlap}"
        )
        pairs = prefix_matches.groupBy(
            "probe", "found", "probe_label", "found_label", "matches"
        ).count()
        pairs = pairs.filter("count >= matches")
        for side in ("probe", "found"):
            pairs = skew_lookup_join(pairs, self.sets.toDF(side, f"{side}_set"), side)
        overlaps = pairs.withColumn(
            "common", F.size(F.array_intersect("probe_set", "found_set")).cast("long")
        )
        overlaps = overlaps.withColumn(
            "either", F.size("probe_set") - F.col("common") + F.size("found_set")
        )
        return overlaps.filter(f"100 * common >= {percent} * either").withColumn(
            "similarity", F.expr("common / either")
        )


def prefix_postings(sets: DataFrame, percent: int) -> DataFrame:
    """Build postings for the shared shingles in the longest prefix of each (``node``, ``shingles``) row.

    Each posting includes the node's set ``size``, its number of shingles ``shared`` with any other node, the
    number ``remaining`` from this shingle onward, and the number of prefix ``matches`` the node requires.

    ``matches`` minimizes an estimated cost. Probing with ``m`` matches reads one posting per occurrence of a
    prefix shingle in another node, and verifying a candidate costs the set size. A run of equally frequent
    shingles is assumed to be one passage shared by the same nodes, which become candidates once the prefix
    contains ``m`` shingles of the run.
    """
    postings = sets.selectExpr(
        "node", "bigint(size(shingles)) AS size", "explode(shingles) AS shingle"
    )
    shared_shingles = (
        postings.groupBy("shingle")
        .agg((F.count("*") - 1).alias("others"))
        .filter("others > 0")
    )
    node_window = Window.partitionBy("node")
    remaining = F.row_number().over(
        node_window.orderBy(F.desc("others"), F.desc("shingle"))
    )
    level = F.expr(f"{_ceil_div_sql(f'{percent} * size', 100)} + 1 - remaining")
    prefixes = skew_lookup_join(postings, shared_shingles, "shingle")
    run_pos = F.count("*").over(node_window.orderBy(F.desc("others"))) - remaining + 1
    prefixes = prefixes.withColumns(
        {
            "remaining": remaining,
            "in_run": run_pos,
            "shared": F.count("*").over(node_window),
        }
    )

    def estimate_cost(m: int) -> Column:
        posting_cost = 1 + F.when(F.col("in_run") == m, F.col("size")).otherwise(0)
        return F.sum(
            F.when(level <= m, F.col("others") * posting_cost).otherwise(0)
        ).over(node_window)

    prefixes = prefixes.filter(level <= max(MATCH_CHOICES)).withColumns(
        {f"cost_{m}": estimate_cost(m) for m in MATCH_CHOICES}
    )
    # The required prefix matches cannot exceed the minimum overlap implied by the similarity threshold.
    choices_sql = ", ".join(
        f"if(100 * {m - 1} < {percent} * size, struct(cost_{m} AS cost, {m} AS matches), NULL)"
        for m in MATCH_CHOICES
    )
    matches_sql = f"array_min(array({choices_sql})).matches AS matches"
    return prefixes.selectExpr(
        "node", "size", "shared", "shingle", "remaining", matches_sql
    )


def _cross_label_postings(
    postings: DataFrame, percent: int, leader_quota: int
) -> DataFrame:
    """Return postings for shingles that occur under multiple labels, with ``major`` and ``leads`` flags added.

    A node is dropped from a posting list if it shares too few shingles to match even the list's smallest set.
    ``major`` marks postings with their list's majority label, and ``leads`` marks leader nodes. A node is sampled
    as a leader with probability ``leader_quota`` divided by its highest count of candidates (postings with other
    labels) in any one list. It is also a leader if it ranks first in that list by having the fewest rarer
    shingles, as is typical of the original document in a near-duplicate cluster.
    """
    sample_hash = F.pmod(F.xxhash64("node", F.lit(leader_quota)), F.lit(2**31))
    ranked = postings.withColumn(
        "place", (F.col("size") - F.col("remaining")) * 2**31 + sample_hash
    )
    label_stats = ranked.groupBy("shingle", "label").agg(
        F.count("*").alias("holders"),
        F.min("place").alias("place"),
        F.min("size").alias("size"),
    )
    shingle_stats = label_stats.groupBy("shingle").agg(
        F.sum("holders").alias("holders"),
        F.max("holders").alias("major_holders"),
        F.max_by("label", "holders").alias("major_label"),
        F.min("place").alias("head"),
        F.min("size").alias("smallest"),
    )
    cross_label = skew_lookup_join(
        ranked, shingle_stats.filter("holders > major_holders"), "shingle"
    )
    cross_label = cross_label.filter(
        f"{100 + percent} * shared >= {percent} * (size + smallest)"
    )
    cross_label = cross_label.withColumn(
        "major", F.expr("label = major_label AND 2 * major_holders > holders")
    )
    n_candidates = F.expr("holders - if(major, major_holders, 1)")
    node_window = Window.partitionBy("node")
    max_candidates = F.max(n_candidates).over(node_window)
    is_head = (
        F.max(F.when(F.col("place") == F.col("head"), n_candidates).otherwise(0)).over(
            node_window
        )
        == max_candidates
    )
    return cross_label.select(
        *postings.columns,
        "major",
        (is_head | (sample_hash / 2**31 * max_candidates < leader_quota)).alias(
            "leads"
        ),
    )


def _ceil_div_sql(numerator: str, denominator: int) -> str:
    return f"(({numerator} + {denominator - 1}) DIV {denominator})"

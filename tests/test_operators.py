"""Test the relational operators against brute-force results on random data with ties, nulls and skewed keys."""

import random
from collections import Counter
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.support import get_final_plan, create_df, collect_row_multiset, ts
from vaultloom.operators import overlap
from vaultloom.operators.asof import asof_join
from vaultloom.operators.joins import (
    flag_existing_keys,
    keep_known,
    keep_unknown,
    not_in,
    find_new_rows,
)
from vaultloom.operators.narrowing import prefilter_by_keys
from vaultloom.operators.pruning import get_value_ranges, build_range_filter
from vaultloom.operators.quality import (
    Check,
    ForeignKey,
    Unique,
    with_violation_reasons,
)
from vaultloom.operators.ranking import rank_descending
from vaultloom.operators.reach import count_reachable
from vaultloom.session import settings

LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "40",
}


def column(spark, values):
    return create_df(spark, [(value,) for value in values], "id bigint")


@pytest.mark.parametrize(
    ("listed", "survivors"),
    [
        ([], [1, 2, 2, None]),
        ([1, 1], [2, 2]),
        ([1, None], []),
        ([None], []),
        ([9], [1, 2, 2]),
    ],
)
def test_not_in_follows_three_valued_logic(spark, listed, survivors):
    result_df = not_in(
        column(spark, [1, 2, 2, None]), "id", column(spark, listed), "id"
    )
    assert collect_row_multiset(result_df) == Counter((value,) for value in survivors)


@pytest.mark.parametrize(
    "test",
    [
        keep_known,
        keep_unknown,
        not_in,
        lambda *args: flag_existing_keys(*args, "known"),
    ],
    ids=["semi", "anti", "not_in", "left"],
)
def test_existence_checks_use_skew_join_without_forcing_broadcast(spark, test):
    skewed_key = F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id"))
    skewed_df = spark.range(30_000, numPartitions=8).select(
        skewed_key.alias("key"), F.xxhash64("id").alias("payload")
    )
    parent_df = spark.range(2_000).select((F.col("id") % 1_000).alias("id"))
    with settings(spark, LARGE_TABLE_CONF):
        plan = get_final_plan(test(skewed_df, "key", parent_df, "id"))
    assert "skew=true" in plan and "Broadcast" not in plan


def test_find_new_rows_uses_null_safe_equality(spark):
    schema = "a bigint, b string"
    incoming_df = create_df(spark, [(1, None), (None, "x"), (1, "x")], schema)
    existing_df = create_df(spark, [(1, None)] * 2, schema)
    assert collect_row_multiset(
        find_new_rows(incoming_df, existing_df, [], nullable=["a", "b"])
    ) == Counter([(None, "x"), (1, "x")])


def test_range_filter_keeps_all_target_ids_and_prunes_large_gaps(spark):
    target_ids = [-(2**63), 0, *range(500_000, 600_000, 1000), 2**63 - 1]
    range_filter = build_range_filter(
        "id", get_value_ranges(column(spark, [None, *target_ids]), "id")
    )
    assert column(spark, target_ids).filter(range_filter).count() == len(target_ids)
    assert spark.range(1_000_000).filter(range_filter).count() < 100_000
    assert spark.range(10).filter(build_range_filter("id", [])).isEmpty()


def test_prefilter_reduces_shuffle_when_increment_is_too_large_to_broadcast(spark):
    existing_df = spark.range(5_000_000)
    increment_df = spark.range(-1000, 100_000).select(
        (F.col("id") * 7).cast("int").alias("id")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            100_000
            <= prefilter_by_keys(existing_df, increment_df, ["id"]).count()
            < 101_000
        )
        assert prefilter_by_keys(existing_df, existing_df, ["id"]) is existing_df
        new_df = find_new_rows(increment_df, existing_df, ["id"])
        assert any(
            "BroadcastHashJoin" in line and "LeftSemi" in line
            for line in get_final_plan(new_df).splitlines()
        )
        assert collect_row_multiset(new_df) == Counter(
            (7 * i,) for i in range(-1000, 0)
        )


@pytest.mark.parametrize(
    "rows_per_window", [0, 85, 1000], ids=["all_keys_cut", "one_key_cut", "no_key_cut"]
)
@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_finds_the_nearest_event_across_hours(
    spark, forward, rows_per_window
):
    rng = random.Random(3)

    def random_ts():
        return ts("2024-03-09 22:00:00") + timedelta(minutes=10 * rng.randrange(90))

    event_rows = [
        (rng.choice([1, 1, 1, 2, 3]), random_ts(), value) for value in range(40)
    ]
    events = {(key, event_ts): value for key, event_ts, value in event_rows}
    assert len(events) < len(event_rows)
    left_rows = [(rng.randrange(1, 5), random_ts()) for _ in range(300)]

    def find_nearest_value(key, row_ts):
        candidates = [
            event_ts
            for event_key, event_ts in events
            if event_key == key
            and (event_ts >= row_ts if forward else event_ts <= row_ts)
        ]
        return (
            events[key, min(candidates) if forward else max(candidates)]
            if candidates
            else None
        )

    result_df = asof_join(
        create_df(spark, left_rows, "key int, at timestamp_ntz"),
        create_df(spark, event_rows, "key int, at timestamp_ntz, value int"),
        ["key"],
        time="at",
        value="value",
        forward=forward,
        rows_per_window=rows_per_window,
    )
    assert collect_row_multiset(result_df) == Counter(
        (*row, find_nearest_value(*row)) for row in left_rows
    )


def test_ties_share_rank_and_null_scores_get_null_rank(spark):
    rng = random.Random(4)
    scores = [rng.randrange(-50, 200) / rng.randrange(1, 40) for _ in range(500)] + [
        0.0,
        5e-324,
        -1e308,
        1e308,
    ]
    expected = [
        (score, 1 + sum(other > score for other in scores)) for score in scores
    ] + [(None, None)] * 2
    result_df = rank_descending(
        create_df(spark, [row[:1] for row in expected], "score double"), "score", "rank"
    )
    assert collect_row_multiset(result_df) == Counter(expected)


@pytest.mark.parametrize(
    ("max_fanout", "max_pairs"), [(1, 0), (4, 50), (4, 10**6), (100, 0)]
)
def test_reachable_counts_are_exact_with_high_fanout_nodes(
    spark, max_fanout, max_pairs
):
    rng = random.Random(5)
    via_nodes = [0] * 20 + [1] * 10 + [2] * 10 + list(range(3, 60))
    first_hop = {(rng.randrange(40), rng.choice(via_nodes)) for _ in range(120)} | {
        (99, 777)
    }
    second_hop = {(rng.choice(via_nodes), rng.randrange(80)) for _ in range(150)}
    second_hop = {edge for edge in second_hop if edge[0] != 2}
    expected = {
        source: len(
            {target for via, target in second_hop if (source, via) in first_hop}
        )
        for source, _ in first_hop
    }
    result_df = count_reachable(
        create_df(spark, first_hop, "source bigint, via bigint"),
        create_df(spark, second_hop, "via bigint, target bigint"),
        max_fanout=max_fanout,
        max_pairs=max_pairs,
    )
    assert collect_row_multiset(result_df) == Counter(expected.items())


def test_count_reachable_avoids_cartesian_product_on_supernode(spark):
    ids_df = spark.range(200_000)
    result_df = count_reachable(
        ids_df.selectExpr("id AS source", "0 AS via"),
        ids_df.selectExpr("0 AS via", "id AS target"),
    )
    assert collect_row_multiset(result_df.groupBy("reached").count()) == Counter(
        [(200_000, 200_000)]
    )


@pytest.fixture(scope="module")
def sets():
    rng = random.Random(6)
    sets = {
        set_id: set(rng.sample(range(2, 50), rng.choice([1, 2, 4, 6, 12, 30])))
        for set_id in range(50)
    }
    for set_id in range(20):
        sets[100 + set_id] = {
            element for element in sets[set_id] if rng.random() < 0.8
        } | {rng.randrange(90)}
    return {
        set_id: elements | {0} | ({1} if set_id % 3 else set())
        for set_id, elements in sets.items()
    }


def members(spark, sets):
    return create_df(
        spark,
        [(set_id, element) for set_id in sets for element in sets[set_id]],
        "set_id bigint, element bigint",
    )


def brute_force_jaccard(sets):
    for a, b in combinations(sorted(sets), 2):
        intersection_size = len(sets[a] & sets[b])
        yield a, b, len(sets[a]), len(
            sets[b]
        ), intersection_size, intersection_size / len(sets[a] | sets[b])


@pytest.mark.parametrize(("min_shared", "tile_side"), [(1, 256), (3, 4), (8, 256)])
def test_find_overlapping_sets_matches_brute_force(spark, sets, min_shared, tile_side):
    result_df = overlap.find_overlapping_sets(
        members(spark, sets), min_shared, tile_side=tile_side
    )
    assert collect_row_multiset(result_df) == Counter(
        pair for pair in brute_force_jaccard(sets) if pair[4] >= min_shared
    )


@pytest.mark.parametrize("min_jaccard", [0.1, 0.5, 1.0])
def test_find_similar_sets_matches_brute_force(spark, sets, min_jaccard):
    result_df = overlap.find_similar_sets(
        members(spark, sets), min_jaccard, min_size=4, tile_side=8
    )
    assert collect_row_multiset(result_df) == Counter(
        pair
        for pair in brute_force_jaccard(sets)
        if pair[5] >= min_jaccard and min(pair[2:4]) >= 4
    )


def test_elements_in_every_set_do_not_make_the_join_quadratic(spark):
    elements = F.array(F.lit(-1), F.lit(-2), F.floor(F.col("id") / 2))
    members_df = spark.range(100_000).select(
        F.col("id").alias("set_id"), F.explode(elements).alias("element")
    )
    assert overlap.find_overlapping_sets(members_df, 3).count() == 50_000


def test_violation_reasons_list_all_failed_constraints_in_order(spark):
    rows = [(1, 5, 1), (1, -5, 9), (None, None, None), (None, 1, 1), (2, 1, 9)]
    input_df = create_df(spark, rows, "id int, n int, owner bigint")
    constraints = [
        Unique("repeated", "t", ("id",)),
        Unique("ignored", "t", ("n",), enabled=False),
        Check("negative", "t", "n >= 0"),
        ForeignKey("ownerless", "t", "owner", "owners"),
    ]
    result_df = with_violation_reasons(
        input_df, constraints, {"owners": column(spark, [1, 1])}
    )
    assert collect_row_multiset(result_df, "id", "reasons") == Counter(
        [
            (1, "repeated"),
            (1, "repeated,negative,ownerless"),
            (None, ""),
            (None, ""),
            (2, "ownerless"),
        ]
    )

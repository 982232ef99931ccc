import random
import struct
from collections import Counter
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.support import create_df, collect_row_multiset, ts
from vaultloom.functions import dates
from vaultloom.functions.keys import hash_key
from vaultloom.functions.numbers import exact_ratio
from vaultloom.functions.parsing import parse_strictly


def values(spark, *columns):
    return list(spark.range(1).select(*columns).first())


def ts_literal(text):
    return dates.timestamp_literal(ts(text))


def test_hash_key_distinguishes_order_nulls_and_length(spark):
    single_column_inputs = [(1,), (2,), (None,), (0,), (-1,)]
    inputs = [
        *single_column_inputs,
        (1, 2),
        (2, 1),
        (1, 23),
        (12, 3),
        (1, None),
        (None, 1),
        (None, None),
        (1, 0),
    ]
    keys = values(spark, *[hash_key(*map(F.lit, ids)) for ids in inputs])
    assert len(set(keys)) == len(inputs)
    assert min(keys) >= 0


def test_hash_key_is_invertible_and_collision_free_for_non_negative_ids(spark):
    ids_df = spark.range(100_000).selectExpr(
        f"explode(array(id, shiftleft(id, 40), {2**63 - 1} - id)) AS id"
    )
    hashed_df = ids_df.withColumn("key", hash_key("id"))
    assert hashed_df.filter(
        (hash_key("key") != F.col("id"))
        | (F.col("key") == F.col("id"))
        | (F.col("key") < 0)
    ).isEmpty()


def test_hash_key_ignores_integer_width(spark):
    assert (
        len(
            set(
                values(
                    spark,
                    *[
                        hash_key(F.lit(7).cast(dtype))
                        for dtype in ("tinyint", "int", "bigint")
                    ],
                )
            )
        )
        == 1
    )


def test_hash_key_can_be_recomputed_outside_spark(spark):
    expected = 42
    for word in (0b100, 5, -9):
        expected = xxhash.xxh64_intdigest(struct.pack("<q", word), expected)
    assert values(spark, hash_key(F.lit(5), F.lit(-9))) == [expected % 2**63]


def test_hash_key_avoids_string_concatenation_collisions(spark):
    inputs = [("a", "bc"), ("ab", "c"), ("abc", ""), ("abc", None), ("abc",)]
    keys = values(
        spark, *[hash_key(*map(F.lit, texts), value_type="string") for texts in inputs]
    )
    assert len(set(keys)) == len(inputs)


@pytest.mark.parametrize(
    ("start", "end", "months"),
    [
        ("2024-01-31", "2024-02-01", 1),
        ("2024-01-01", "2024-01-31", 0),
        ("2024-01-01", "2023-12-31", -1),
    ],
)
def test_month_diff_counts_boundaries(spark, start, end, months):
    assert values(spark, dates.month_diff(ts_literal(start), ts_literal(end))) == [
        months
    ]


@pytest.mark.parametrize(
    ("before", "after"),
    [
        ("2020-05-31 01:02:03.000004", "2023-02-28 01:02:03.000004"),
        ("2021-02-28 23:59:59", "2023-11-28 23:59:59"),
        ("2021-05-31 00:00:00", "2024-02-29 00:00:00"),
        ("2020-06-12 02:30:00", "2023-03-12 02:30:00"),
        ("2019-12-31 23:59:59.999999", "2019-12-31 23:59:59.999999"),
    ],
)
def test_rebase_shifts_recent_years_and_preserves_time_of_day(spark, before, after):
    rebased = dates.rebase_timestamp(
        ts_literal(before),
        anchor=ts("2021-06-21"),
        from_year=2020,
        as_of=ts("2024-04-30 12:00:00"),
    )
    assert values(spark, rebased) == [ts(after)]


def test_time_arithmetic_ignores_daylight_saving(spark):
    start = ts_literal("2024-03-09 12:00:00.5")
    end = ts_literal("2024-03-10 12:00:00.4")
    assert values(spark, dates.seconds_between(start, end), dates.day_start(end)) == [
        86399,
        ts("2024-03-10"),
    ]


def test_recent_months_start_on_a_month_boundary():
    assert dates.first_day_of_recent_months(ts("2024-04-30 12:00:00"), 4) == date(
        2024, 1, 1
    )
    assert dates.first_day_of_recent_months(ts("2024-02-01"), 4) == date(2023, 11, 1)
    assert dates.first_day_of_recent_months(ts("2023-12-31"), 1) == date(2023, 12, 1)


def test_exact_ratio_rounds_last_digit_correctly(spark):
    rng = random.Random(1)
    pairs = [
        (rng.randrange(10**digits), rng.randrange(1, 10**digits))
        for digits in (2, 4, 12, 18)
        for _ in range(200)
    ]
    pairs += [(1, 2**19), (2**63 - 1, 1), (2**63 - 2, 2**63 - 1), (0, 5)]
    with localcontext(prec=80):
        expected = [
            (a, b, (Decimal(a) / b).quantize(Decimal("1e-18"), ROUND_HALF_UP))
            for a, b in pairs
        ]
    expected += [(1, 0, None), (None, 3, None)]
    counts_df = create_df(spark, [row[:2] for row in expected], "a bigint, b bigint")
    assert collect_row_multiset(
        counts_df.withColumn("ratio", exact_ratio(F.col("a"), F.col("b")))
    ) == Counter(expected)


@pytest.mark.parametrize(
    ("data_type", "good", "bad"),
    [
        (
            "bigint",
            {"007": 7, "-0": 0, str(-(2**63)): -(2**63)},
            ["17.0", "+1", " 1", "1\n", "1e3", str(2**63), "-", "١"],
        ),
        ("boolean", {"TRUE": True, "fAlse": False}, ["t", "1", "yes", "true "]),
        (
            "timestamp_ntz",
            {
                "2024-02-29 23:59:59.5": ts("2024-02-29 23:59:59.5"),
                "2024-03-10 02:30:00": ts("2024-03-10 02:30:00"),
            },
            [
                "2023-02-29 00:00:00",
                "2024-01-01",
                "2024-01-01T00:00:00",
                "2024-01-01 24:00:00",
                "2024-01-01 00:00:60",
                "2024-1-1 00:00:00",
                "0000-01-01 00:00:00",
                "2024-01-01 00:00:00.",
                "2024-01-01 00:00:00.1234567",
                "2024-01-01 00:00:00Z",
            ],
        ),
    ],
)
def test_strict_parsing_accepts_one_format_per_type(spark, data_type, good, bad):
    texts_df = create_df(spark, [(text,) for text in [*good, *bad]], "text string")
    parsed = dict(
        texts_df.select("text", parse_strictly(F.col("text"), data_type)).collect()
    )
    assert parsed == good | dict.fromkeys(bad)

"""Tests for splitting files into records and fields. All file content is synthetic, and often deliberately malformed."""

import csv
import gzip
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import get_final_plan, collect_row_multiset, shuffle_row_counts
from vaultloom.session import settings
from vaultloom.sources.records import Dialect, read_records

PARAMETRIZE_READ_MODE = pytest.mark.parametrize(
    "whole_file_bytes", [2**20, 0], ids=["whole", "in_blocks"]
)


def random_field(rng):
    tokens = ['"', ",", "\n", "\n\n", "\\", " ", "a", "ж", "😀", "x" * 40, "\r"]
    text = "".join(rng.choices(tokens, k=rng.randrange(9)))
    if rng.random() < 0.6:
        return '"' + text.replace('"', '""') + '"'
    # A quote that does not start a field is treated as a literal character.
    return text.translate(dict.fromkeys(map(ord, ",\n\r"))).lstrip('"')


@PARAMETRIZE_READ_MODE
@pytest.mark.parametrize("seed", [1, 2])
def test_quoted_records_round_trip(spark, tmp_path, whole_file_bytes, seed):
    rng, expected = random.Random(seed), Counter()
    for name in ("a.csv", "b c+d%.csv"):
        records = [
            ",".join(random_field(rng) for _ in range(rng.randint(1, 4)))
            for _ in range(80)
        ]
        records.insert(40, '1,"' + "a long text\n" * 150 + '",2')
        (tmp_path / name).write_bytes(
            "".join(f"{record}\n" for record in records).encode()
        )
        expected.update(
            (name, record, index == 0) for index, record in enumerate(records)
        )

    dialect = Dialect(quoted=True, header=True)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        actual = read_records(spark, str(tmp_path), dialect, whole_file_bytes)
        actual = actual.withColumn(
            "texts", F.transform(dialect.split(F.col("raw_record")), dialect.text)
        ).collect()

    assert Counter(row[:3] for row in actual) == expected
    for row in actual:
        assert row.texts == [
            text or None for text in next(csv.reader([row.raw_record])) or [""]
        ]


@PARAMETRIZE_READ_MODE
@pytest.mark.parametrize(
    ("other", "pack"), [("b.csv", bytes), ("b.csv.gz", gzip.compress)]
)
def test_unquoted_files_have_one_record_per_line(
    spark, tmp_path, whole_file_bytes, other, pack
):
    lines = [
        "id;name",
        '1;"open',
        "",
        " ",
        "id;name",
        '2;closed"',
        "3;a\rb",
        "4;no line end",
    ]
    (tmp_path / "a.csv").write_bytes(
        ("\N{BYTE ORDER MARK}" + "\n".join(lines)).encode()
    )
    (tmp_path / "empty.csv").write_bytes(b"")
    (tmp_path / other).write_bytes(pack(b"5;first\n6;second\n"))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "16"}):
        actual = collect_row_multiset(
            read_records(
                spark, str(tmp_path), Dialect(";", header=True), whole_file_bytes
            )
        )
    expected = [("a.csv", line, index == 0) for index, line in enumerate(lines)]
    assert actual == Counter(
        [*expected, (other, "5;first", True), (other, "6;second", False)]
    )


@PARAMETRIZE_READ_MODE
@pytest.mark.parametrize("lines_after", [1, 200])
def test_unclosed_quote_raises_error_with_file_name(
    spark, tmp_path, whole_file_bytes, lines_after
):
    (tmp_path / "bad.csv").write_text('1,a\n2,"b\n' + "3,c\n" * lines_after)
    (tmp_path / "good.csv").write_text("4,d\n")
    records_df = read_records(
        spark,
        str(tmp_path),
        Dialect(quoted=True, max_record_bytes=50),
        whole_file_bytes,
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        with pytest.raises(Exception, match=r"never closed in \S*bad.csv"):
            records_df.collect()


@pytest.mark.parametrize("text", ['"two\nlines"', "no quote at all"])
def test_large_files_shuffle_only_block_boundary_fragments(spark, tmp_path, text):
    records = [f"{record_id},{text}" for record_id in range(20_000)]
    (tmp_path / "large.csv").write_text("\n".join(records))
    # This record exceeds the block reader's size limit, so the small file must be read whole.
    (tmp_path / "small.csv").write_text(long_record := '"' + "line\n" * 100 + '"')
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "50k",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "777",
    }
    with settings(spark, small_split_conf):
        records_df = read_records(
            spark,
            str(tmp_path),
            Dialect(quoted=True, max_record_bytes=200),
            whole_file_bytes=1000,
        )
        assert collect_row_multiset(records_df, "raw_record") == Counter(
            (record,) for record in [*records, long_record]
        )
        assert (
            "Broadcast" not in get_final_plan(records_df)
            and 0 < sum(shuffle_row_counts(records_df)) < 100
        )


@PARAMETRIZE_READ_MODE
def test_reads_crlf_line_endings(spark, tmp_path, whole_file_bytes):
    (tmp_path / "a.csv").write_bytes(b'1\t"a\r\nb"\r\n2\tc\r\n')
    records_df = read_records(
        spark, str(tmp_path), Dialect("\t", quoted=True, crlf=True), whole_file_bytes
    )
    assert collect_row_multiset(records_df, "raw_record") == Counter(
        [('1\t"a\r\nb"',), ("2\tc",)]
    )


@pytest.mark.parametrize("delimiter", ["", ",,", '"', "\n"])
def test_rejects_invalid_delimiters(delimiter):
    with pytest.raises(ValueError):
        Dialect(delimiter)

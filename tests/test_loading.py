"""Tests for typed loads and rejects. All records, including emails, are synthetic; many are deliberately malformed."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import create_df, collect_row_multiset, ts
from vaultloom.sources.archive import ARCHIVE_SCHEMA, restore_files
from vaultloom.sources.delimited import load_files, get_reject_table
from vaultloom.sources.inference import load_inferred
from vaultloom.sources.records import Dialect
from vaultloom.sources.schema import Field, TableSpec

PEOPLE = TableSpec(
    "people",
    (
        Field("id", "bigint", required=True),
        Field("name", "string", max_length=3),
        Field("email", "string", max_length=4, enforce_length=True),
    ),
)


@pytest.fixture
def write(tmp_path):
    def write_file(*records):
        path = tmp_path / "people.csv"
        path.write_text("".join(f"{record}\n" for record in records))
        return str(path)

    return write_file


def test_every_record_is_loaded_or_rejected_with_its_first_error(warehouse, write):
    valid_records = {
        '1,"a,b",😀@😀😀': (1, "a,b", "😀@😀😀"),
        '"2","""q""",""': (2, '"q"', None),
        "3,😀ж😀ж, \\ ": (3, "😀ж😀", " \\ "),
        '4,"x\ny",': (4, "x\ny", None),
    }
    invalid_records = {
        "": "field_count",
        "x,a": "field_count",
        "5,a,b,": "field_count",
        "id,name,email": "bad_value",
        "17.0,a,b": "bad_value",
        ",a,too long": "null_key",
        "6,a,12345": "too_long",
    }
    table = warehouse.table(PEOPLE)
    row_counts = load_files(
        table,
        write("id,name,email", *valid_records, *invalid_records, *valid_records),
        Dialect(quoted=True, header=True),
    )

    assert row_counts == {"people": 8, "people_rejects": 7}
    assert collect_row_multiset(table.read()) == Counter([*valid_records.values()] * 2)
    assert collect_row_multiset(get_reject_table(table).read()) == Counter(
        ("people.csv", *item) for item in invalid_records.items()
    )


def test_reload_overwrites_table_and_rejects(warehouse, write):
    table = warehouse.table(PEOPLE)
    load_files(table, write("1,a,b", "bad"), Dialect())
    load_files(table, write("2,c,d"), Dialect())
    assert collect_row_multiset(table.read()) == Counter([(2, "c", "d")])
    assert get_reject_table(table).read().isEmpty()


def test_append_with_marks_is_idempotent_after_failure(
    warehouse, write, stopped_before
):
    table = warehouse.table(PEOPLE)
    path = write("1,a,b", "bad")
    with stopped_before("people_rejects"):
        load_files(table, path, Dialect(), append=True, marks={"delivery": 1})
    load_files(table, path, Dialect(), append=True, marks={"delivery": 1})
    assert (table.read().count(), get_reject_table(table).read().count()) == (1, 1)
    load_files(table, path, Dialect(), append=True, marks={"delivery": 2})
    assert table.read().count() == 2


def test_derived_column_can_use_source_only_field(warehouse, write):
    table = warehouse.table(
        TableSpec("doubled", (Field("twice", "bigint"), Field("source_file", "string")))
    )
    derived_columns = {"twice": F.col("n") * 2}
    row_counts = load_files(
        table,
        write("4", "x"),
        Dialect(),
        fields=[Field("n", "bigint")],
        derived=derived_columns,
    )
    assert row_counts == {"doubled": 1, "doubled_rejects": 1}
    assert collect_row_multiset(table.read()) == Counter([(8, "people.csv")])


def test_empty_folder_loads_no_rows(warehouse, tmp_path):
    (tmp_path / "nothing").mkdir()
    row_counts = load_files(
        warehouse.table(PEOPLE), str(tmp_path / "nothing"), Dialect()
    )
    assert row_counts == {"people": 0, "people_rejects": 0}


def test_schema_inference_picks_narrowest_type_unless_overridden(warehouse, write):
    header = "id,seen at,ok,age,note,n.a"
    records = ["1,2024-01-01 00:00:00,TRUE,17,5,", ",,false,17.0,x,", header, "ragged"]
    path = write(header, *records)
    profiles, row_counts = load_inferred(
        warehouse, "guessed", path, Dialect(header=True), {"age": "bigint"}
    )

    assert profiles == [
        ("id", "bigint", "bigint", 1, 1, 0),
        ("seen at", "timestamp_ntz", "timestamp_ntz", 1, 1, 0),
        ("ok", "boolean", "boolean", 0, 2, 0),
        ("age", "string", "bigint", 0, 1, 1),
        ("note", "string", "string", 0, 2, 0),
        ("n.a", "string", "string", 2, 0, 0),
    ]
    assert row_counts == {"guessed": 1, "guessed_rejects": 3}
    assert collect_row_multiset(warehouse.read("guessed")) == Counter(
        [(1, ts("2024-01-01"), True, 17, "5", None)]
    )


@pytest.mark.parametrize(
    ("header", "forced"), [("a,a", {}), ("a,", {}), ("a,b", {"c": "bigint"})]
)
def test_schema_inference_rejects_duplicate_or_missing_column_names(
    warehouse, write, header, forced
):
    with pytest.raises(ValueError, match="must name every column"):
        load_inferred(
            warehouse, "guessed", write(header, "1,2"), Dialect(header=True), forced
        )


def test_archived_records_are_restored_byte_for_byte(spark):
    records = [
        (1, "d", "x y=1%.csv", 3, '"a\nb"'),
        (2, "d", "x y=1%.csv", 1, " ж "),
        (3, "d", "x y=1%.csv", 2, ""),
    ]
    archive_df = create_df(
        spark,
        [*records, (4, "d", "z.csv", 1, "z"), (5, "other", "o.csv", 1, "o")],
        ARCHIVE_SCHEMA,
    )
    folder = Path(restore_files(archive_df, ["d", "absent"]))
    restored_files = {path.name: path.read_text() for path in folder.glob("*/*.csv")}
    assert restored_files == {"x y=1%.csv": ' ж \n\n"a\nb"\n', "z.csv": "z\n"}
    assert (folder / "absent").is_dir()


def test_restore_rejects_hidden_file_names(spark):
    with pytest.raises(ValueError, match="hidden file"):
        restore_files(
            create_df(spark, [(1, "d", "_a.csv", 1, "x")], ARCHIVE_SCHEMA), ["d"]
        )

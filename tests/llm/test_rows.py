from __future__ import annotations

import pytest

from tests.support import create_df, collect_row_multiset
from vaultloom.llm.exact_dedup import exact_duplicates
from vaultloom.llm.rows import KeyedRows


@pytest.mark.parametrize(
    ("id_type", "ids"), [("string", ["a", "7", "07"]), ("double", [1.2, 1.7, 2.0])]
)
def test_non_integer_ids_get_distinct_keys(spark, id_type, ids):
    keyed_rows = KeyedRows.of(
        create_df(spark, [(doc_id,) for doc_id in ids], f"doc_id {id_type}")
    )
    assert len(collect_row_multiset(keyed_rows.select())) == len(ids)


def test_exact_dedup_supports_string_ids(spark):
    docs = create_df(
        spark,
        [("a", "same"), ("b", "same"), ("c", "other")],
        "doc_id string, text string",
    )
    assert dict(exact_duplicates(docs).select("doc_id", "keep_id").collect()) == {
        "a": "b",
        "b": "b",
        "c": "c",
    }

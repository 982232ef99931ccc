from __future__ import annotations

import gzip
import hashlib
import io
import random
import tracemalloc
from datetime import datetime
from itertools import repeat
from pathlib import Path

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted_by_id, random_text
from tests.support import create_df, collect_row_multiset
from vaultloom.llm import warc, warc_format

PAGES_SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = datetime(2024, 4, 30, 12)


def sha1(text: str | None) -> str:
    return hashlib.sha1((text or "").encode()).hexdigest()


def test_chunked_round_trip_preserves_payloads(spark, tmp_path):
    # One synthetic page mimics WARC record framing, and one synthetic URL attempts header injection.
    htmls = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
        "é" + random_text(random.Random(1), 200_000),
    ]
    urls = [
        None,
        "",
        "http://example.org/a b\r\nWARC-Type: revisit",
        *repeat("http://example.org/é", len(htmls)),
    ]
    output_dir = tmp_path / "two words"
    pages_df = create_df(spark, list(zip(range(len(htmls)), urls, htmls)), PAGES_SCHEMA)
    files = warc.write_pages(
        pages_df, str(output_dir), CAPTURED_AT, chunk_bytes=1001, file_bytes=1000
    ).collect()
    assert {Path(row.path) for row in files} == set(output_dir.iterdir()) and len(
        files
    ) > 2
    assert sum(row.records for row in files) == len(htmls)
    assert all(
        gzip.decompress(Path(row.path).read_bytes()).startswith(b"WARC/1.1\r\n")
        for row in files
    )

    chunks_df = warc.read_chunks(
        warc.list_archives(spark, str(output_dir)), chunk_bytes=30_000
    )
    payloads = [b""] * len(htmls)
    for chunk in collect_sorted_by_id(chunks_df, "chunk_no"):
        page_id = int(chunk.headers["warc-page-id"])
        payloads[page_id] += chunk.data
        assert len(chunk.data) <= 30_000 and chunk.record_type == "response"
        assert chunk.bytes_so_far == len(payloads[page_id])
        assert chunk.sha1_so_far == hashlib.sha1(payloads[page_id]).hexdigest()
    assert payloads == [(html or "").encode() for html in htmls]
    assert [
        row.url for row in collect_sorted_by_id(warc.page_index(chunks_df), "page_id")
    ][1:4] == [
        "about:blank",
        "http://example.org/a%20b%0D%0AWARC-Type:%20revisit",
        "http://example.org/%C3%A9",
    ]


def test_large_duplicates_become_revisits_of_max_page_id(spark, tmp_path):
    large_html, small_html = "é" * 500, "x" * 999
    rows = [(n, "u", large_html, 0, 0) for n in (1, None, 9, 9)] + [
        (n, "u", small_html, 0, 0) for n in (2, 3)
    ]
    pages_df = create_df(
        spark, [*rows, (4, None, None, 0, 0)], f"{PAGES_SCHEMA}, key int, payload int"
    )
    index_df = warc.page_index(
        warc.read_chunks(warc.write_pages(pages_df, tmp_path.as_uri(), CAPTURED_AT))
    ).drop("url")
    assert collect_row_multiset(index_df) == dict.fromkeys(
        [
            *((n, 1000, sha1(large_html), "revisit", 9) for n in (1, None, 9)),
            (9, 1000, sha1(large_html), "response", None),
            *((n, 999, sha1(small_html), "response", None) for n in (2, 3)),
            (4, 0, sha1(""), "response", None),
        ],
        1,
    )
    assert (
        sum(
            gzip.decompress(path.read_bytes()).count(large_html.encode())
            for path in tmp_path.iterdir()
        )
        == 1
    )


def test_write_chunks_copies_selected_records(spark, tmp_path):
    rng = random.Random(2)
    pages_df = create_df(
        spark, [(n, "u", random_text(rng, 2000)) for n in range(6)], PAGES_SCHEMA
    )
    chunks_df = warc.read_chunks(
        warc.write_pages(pages_df, str(tmp_path / "all"), CAPTURED_AT), chunk_bytes=500
    )
    selected_df = chunks_df.filter("headers['warc-page-id'] < '3'").orderBy(
        "sha1_so_far"
    )
    copied_df = warc.page_index(
        warc.read_chunks(warc.write_chunks(selected_df, str(tmp_path / "some")))
    )
    assert collect_row_multiset(
        copied_df, "page_id", "payload_digest"
    ) == collect_row_multiset(pages_df.limit(3).selectExpr("page_id", "sha1(html)"))
    with pytest.raises(Exception, match="bytes of payload in place of"):
        warc.write_chunks(chunks_df.filter("chunk_no <> 1"), str(tmp_path / "torn"))
    assert not list((tmp_path / "torn").glob("*.warc.gz"))


def test_empty_input_writes_no_files_or_records(spark, tmp_path):
    files_df = warc.write_pages(
        create_df(spark, [], PAGES_SCHEMA), str(tmp_path), CAPTURED_AT
    )
    assert warc.page_index(warc.read_chunks(files_df)).count() == 0 and not list(
        tmp_path.iterdir()
    )


def test_oversized_record_is_streamed_with_bounded_memory(tmp_path):
    path = tmp_path / "large.warc.gz"
    size = 64 * 2**20
    tracemalloc.start()
    with path.open("wb") as stream:
        zeros = repeat(bytes(2**16), size // 2**16)
        stream.writelines(
            warc_format.serialise_record(
                {"WARC-Type": "resource"}, b"", zeros, size, level=1
            )
        )
    payload_sizes = [
        chunk.bytes_so_far
        for chunk in warc._read_file_chunks(str(path), 2**16)
        if chunk.is_last
    ]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert payload_sizes == [size] and peak_bytes < 4 * 2**20


# Synthetic record from a third-party writer. The second test below deliberately corrupts it.
THIRD_PARTY_WARC = (
    f"WARC/1.0\r\nwarc-type: resource\r\nNote: folded\r\n\tline\r\nWARC-Payload-Digest: sha1:{sha1('hello')}\r\n"
    "Content-Length: 5\r\n\r\nhello\r\n\r\n"
).encode()


def test_reads_third_party_records():
    chunks = list(warc_format.read_chunks(io.BytesIO(THIRD_PARTY_WARC * 2), 3))
    assert [(chunk.data, chunk.is_last) for chunk in chunks] == [
        (b"hel", False),
        (b"lo", True),
    ] * 2
    assert chunks[0].headers["note"] == "folded line"


@pytest.mark.parametrize(
    ("damaged", "reason"),
    [
        (THIRD_PARTY_WARC[:-6], "cut short"),
        (THIRD_PARTY_WARC.replace(b"hello", b"jello"), "digest"),
        (b"junk" + THIRD_PARTY_WARC, "start of a"),
    ],
)
def test_corrupt_archive_error_includes_path(tmp_path, damaged, reason):
    (tmp_path / "bad.warc").write_bytes(damaged)
    with pytest.raises(ValueError, match=f"bad.warc.*{reason}"):
        list(warc._read_file_chunks(str(tmp_path / "bad.warc"), 3))


def test_failed_write_leaves_no_file(tmp_path):
    def generate_truncated_record():
        yield b"half a record"
        raise ValueError("a chunk is missing")

    with pytest.raises(ValueError, match="a chunk is missing"):
        warc._write_file(
            str(tmp_path / "pages.warc.gz"),
            iter([generate_truncated_record()]),
            warc.FILE_BYTES,
        )
    assert not list(tmp_path.iterdir())

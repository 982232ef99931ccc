"""Read and write WARC archives as DataFrames of payload chunks.

Payloads are streamed as rows keyed by record id and chunk number rather than held as single values. The reader
adds the running payload length and SHA-1 digest to each row, so a multi-gigabyte record needs no more memory
than a small one, and its digest is available without reassembling it.

Executors open the archives directly, at any location supported by ``pyarrow.fs``.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress
from datetime import UTC, datetime
from functools import partial
from itertools import chain, count, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vaultloom.llm import warc_format
from vaultloom.llm.rows import KeyedRows, store
from vaultloom.llm.texts import as_list, text_bytes
from vaultloom.operators.joins import skew_lookup_join
from vaultloom.session import prepare_python_workers

CHUNK_BYTES = 2**16
FILE_BYTES = 256 * 2**20
CHUNK_SCHEMA = (
    "path string, record_id string, record_type string, record_no long, headers map<string, string>, http_head binary,"
    " chunk_no long, data binary, is_last boolean, bytes_so_far long, sha1_so_far string"
)

_BUFFER_BYTES = 4 * 2**20
_ROW_BYTES = 1024
# The standard WARC profile for a revisit whose payload is identical to that of an earlier record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_URI_PUNCTUATION = "%:/?#[]@!$&'()*+,;="


def write_pages(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
    chunk_bytes: int = CHUNK_BYTES,
    file_bytes: int = FILE_BYTES,
    gzip_level: int = 1,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row. Return each file's ``path``, ``records``, ``bytes``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes a
    response and the others become revisits of it. Files roll over after the record that reaches ``file_bytes`` and
    are renamed to their final path only when complete. The returned manifest is the authoritative list of files.

    Null html becomes an empty payload, a null or empty URL becomes ``about:blank``, and invalid URI characters are
    percent-encoded. Duplicate rows each get a record. If ids tie, only one becomes the response, and null ids rank
    lowest. Other columns are ignored, and empty input writes no files. A naive ``captured_at`` is treated as UTC.
    """
    keyed = KeyedRows.of(pages.select("page_id", "url", "html"), "page_id")
    payloads = keyed.select("page_id", "url", text_bytes("html").alias("payload"))
    run_id = uuid.uuid4()
    records = payloads.join(
        _find_revisits(payloads, min_revisit_bytes), "key", "left"
    ).select(
        _record_id(run_id, F.col("key")).alias("record_id"),
        _record_id(run_id, F.col("original")).alias("refers_to"),
        F.col("page_id").cast("string"),
        "url",
        F.length("payload").alias("size"),
        F.sha1("payload").alias("sha1"),
        F.when(F.col("original").isNull(), F.col("payload"))
        .otherwise(F.lit(b""))
        .alias("payload"),
    )
    # There is no downstream shuffle, so each record's chunks reach the writer contiguously and in order.
    chunks = records.selectExpr(
        "* EXCEPT (payload)",
        f"""posexplode(transform(
            sequence(1, greatest(length(payload), 1), {chunk_bytes}), start -> substring(payload, start, {chunk_bytes})
        )) AS (chunk_no, data)""",
    )
    date = (
        captured_at.astimezone(UTC) if captured_at.tzinfo else captured_at
    ).strftime("%Y-%m-%dT%H:%M:%SZ")
    return _write_records(
        chunks,
        ["record_id"],
        partial(_serialise_page_record, date, gzip_level),
        output_dir,
        file_bytes,
    )


def write_chunks(
    chunks: DataFrame,
    output_dir: str,
    file_bytes: int = FILE_BYTES,
    gzip_level: int = 1,
) -> DataFrame:
    """Write records in ``CHUNK_SCHEMA`` format to new archives and return a manifest, as ``write_pages`` does.

    Chunks may be in any order. A record with missing chunks fails the job.
    """
    key_cols = ["path", "record_no"]
    sorted_chunks = chunks.repartition(*key_cols).sortWithinPartitions(
        *key_cols, "chunk_no"
    )
    projected = sorted_chunks.select(*key_cols, "headers", "http_head", "data")
    return _write_records(
        projected,
        key_cols,
        partial(_serialise_copied_record, gzip_level),
        output_dir,
        file_bytes,
    )


def list_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively list the ``path`` of every ``.warc`` and ``.warc.gz`` file under ``input_dir``."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return reader.load(input_dir).select("path")


def read_chunks(files: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the archives in the ``path`` column as ``CHUNK_SCHEMA`` rows, using roughly one task per file.

    Every record has at least one chunk, and the ``is_last`` chunk holds the full payload's length and digest.
    Header names are lower-cased. A corrupt archive fails the job with an error that includes its path.
    """
    prepare_python_workers(files.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(CHUNK_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in chain.from_iterable(as_list(batch["path"]) for batch in batches):
            for chunk in _read_file_chunks(path, chunk_bytes):
                rows.append(
                    (
                        path,
                        chunk.headers.get("warc-record-id"),
                        chunk.headers.get("warc-type"),
                        *chunk,
                    )
                )
                buffered_bytes += len(chunk.data) + len(chunk.http_head) + _ROW_BYTES
                if buffered_bytes >= _BUFFER_BYTES:
                    yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)
                    rows, buffered_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    return (
        files.select("path")
        .repartition(max(files.count(), 1), "path")
        .mapInArrow(read_partition, CHUNK_SCHEMA)
    )


def page_index(chunks: DataFrame) -> DataFrame:
    """Return one row per response or revisit: ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to`` and ``url``.

    A revisit takes its length and digest from the referenced response, whose page id is in ``refers_to``. All three
    are null if that response is missing from ``chunks``. Records written by other tools have no page id.
    """
    records = store(
        chunks.where("is_last AND record_type IN ('response', 'revisit')").selectExpr(
            "record_id",
            "record_type",
            "try_cast(headers['warc-page-id'] AS bigint) AS page_id",
            "headers['warc-target-uri'] AS url",
            "if(record_type = 'revisit', headers['warc-refers-to'], record_id) AS holder",
            "bytes_so_far AS payload_bytes",
            "sha1_so_far AS payload_digest",
        )
    )
    responses = records.where("record_type = 'response'")
    lookup = responses.selectExpr(
        "holder", "page_id AS refers_to", "payload_bytes", "payload_digest"
    )
    revisits = records.where("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    resolved = skew_lookup_join(revisits, lookup, "holder", "left").unionByName(
        responses, allowMissingColumns=True
    )
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def _find_revisits(payloads: DataFrame, min_bytes: int) -> DataFrame:
    """Map each revisit's ``key`` to its ``original``. Matches on SHA-256 because SHA-1 collisions can be crafted."""
    candidates = payloads.where(F.length("payload") >= min_bytes)
    digests = store(
        candidates.select(
            "key", "page_id", F.unhex(F.sha2("payload", 256)).alias("digest")
        )
    )
    original_key = F.max(F.struct("page_id", "key"))["key"]
    groups = digests.groupBy("digest").agg(
        original_key.alias("original"), F.count("*").alias("n")
    )
    return (
        skew_lookup_join(digests, groups.where("n > 1"), "digest")
        .where("key <> original")
        .select("key", "original")
    )


def _record_id(run_id: uuid.UUID, key: Column) -> Column:
    """Build a name-based (version 3) UUID from ``run_id`` and the row ``key``, or null if the key is null."""
    digest = F.md5(F.concat(F.lit(run_id.bytes), key.cast("string").cast("binary")))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _write_records(
    chunks: DataFrame,
    key_cols: Sequence[str],
    serialise: Callable[[Iterator[dict]], Iterator[bytes]],
    output_dir: str,
    file_bytes: int,
) -> DataFrame:
    """Stream each partition to its own files. Chunks with equal ``key_cols`` must be contiguous and in order."""
    prepare_python_workers(chunks.sparkSession)
    run_id = uuid.uuid4().hex

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            dict(zip(b.column_names, row))
            for b in batches
            for row in zip(*map(as_list, b.columns))
        )
        members = (
            serialise(record_chunks)
            for _, record_chunks in groupby(rows, itemgetter(*key_cols))
        )
        path_prefix = (
            f"{output_dir.rstrip('/')}/{run_id}-{TaskContext.get().partitionId():05}"
        )
        for file_idx, first_member in enumerate(members):
            file_stats = _write_file(
                f"{path_prefix}-{file_idx:04}.warc.gz",
                chain([first_member], members),
                file_bytes,
            )
            yield pa.RecordBatch.from_pylist([file_stats])

    return store(
        chunks.mapInArrow(write_partition, "path string, records long, bytes long")
    )


def _serialise_copied_record(
    gzip_level: int, chunks: Iterator[dict]
) -> Iterator[bytes]:
    first_chunk = next(chunks)
    headers = dict(first_chunk["headers"])
    payload_bytes = int(headers.pop("content-length")) - len(first_chunk["http_head"])
    payload = (chunk["data"] for chunk in chain([first_chunk], chunks))
    return warc_format.serialise_record(
        headers, first_chunk["http_head"], payload, payload_bytes, gzip_level
    )


def _serialise_page_record(
    date: str, gzip_level: int, chunks: Iterator[dict]
) -> Iterator[bytes]:
    page = next(chunks)
    is_revisit = page["refers_to"] is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", _URI_PUNCTUATION),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": warc_format.labelled_digest(page["sha1"]),
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
        "WARC-Refers-To": page["refers_to"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['size']}\r\n\r\n"
    return warc_format.serialise_record(
        {name: value for name, value in headers.items() if value is not None},
        http_head.encode(),
        (chunk["data"] for chunk in chain([page], chunks)),
        0 if is_revisit else page["size"],
        gzip_level,
    )


def _write_file(
    path: str, members: Iterator[Iterator[bytes]], file_bytes: int
) -> dict[str, str | int]:
    """Write records to a hidden temporary file unique to this attempt, then rename it to ``path`` when complete."""
    filesystem, target_path = _resolve_filesystem(path)
    parent_dir = target_path.rpartition("/")[0]
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/_{uuid.uuid4().hex}"
    bytes_written = 0
    try:
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as stream:
            for n_records, member in zip(count(1), members):
                bytes_written += sum(map(stream.write, member))
                if bytes_written >= file_bytes:
                    break
        filesystem.move(temp_path, target_path)
    except BaseException:
        with suppress(OSError):
            filesystem.delete_file(temp_path)
        raise
    return {"path": path, "records": n_records, "bytes": bytes_written}


def _read_file_chunks(path: str, chunk_bytes: int) -> Iterator[warc_format.Chunk]:
    filesystem, source_path = _resolve_filesystem(path)
    try:
        with io.BufferedReader(
            filesystem.open_input_stream(source_path), CHUNK_BYTES
        ) as stream:
            yield from warc_format.read_chunks(stream, chunk_bytes)
    except (ValueError, OSError) as error:
        raise ValueError(f"cannot read {path}: {error}") from error


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to a PyArrow filesystem and the path within it."""
    scheme, _, rest = path.partition(":")
    if path.startswith("/") or scheme == "file":
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )

"""Read raw records from delimited files.

A reject table must preserve each bad record verbatim, and every record must be accounted for.
Spark's CSV reader skips blank lines, keeps the raw text only for records that it flags as corrupt, and
reads a file with quoted line breaks in a single task. Files are therefore read as text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from vaultloom.session import prepare_python_workers
from vaultloom.sources import blocks

WHOLE_FILE_BYTES = 32 * 2**20

_COMPRESSED = r"(?i)\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$"

_BYTE_ORDER_MARK = r"(?:\A\x{FEFF})"
# An opening quote followed by the field content, in which quotes are escaped by doubling.
_QUOTED_FIELD_PREFIX = r'"(?:[^"]++|"")*+'
# An unclosed quoted field extends to the end of the file.
_UNCLOSED_QUOTED_FIELD = r'"(?s:.*?)(?=\n?\z)'


@dataclass(frozen=True)
class Dialect:
    """Format options for a delimited file.

    With ``quoted``, a field that starts with a double quote may contain delimiters, line feeds and
    doubled quotes. With ``crlf``, a trailing carriage return is stripped from each record.

    An unclosed quote fails the load with an error naming the file. In a large file, so does a record
    that is still inside a quoted field after ``max_record_bytes``.
    """

    delimiter: str = ","
    quoted: bool = False
    header: bool = False
    crlf: bool = False
    max_record_bytes: int = 4 * 2**20

    def __post_init__(self) -> None:
        if len(self.delimiter) != 1 or self.delimiter in '"\n':
            raise ValueError(f"not a usable delimiter: {self.delimiter!r}")

    def split(self, record: Column) -> Column:
        """Split a record into an array of fields, preserving their quotes."""
        delimiter = re.escape(self.delimiter)
        simple_split = F.split(record, delimiter)
        if not self.quoted:
            return simple_split
        field_pattern = F.lit(
            rf'((?:{_QUOTED_FIELD_PREFIX}")?+[^{delimiter}]*+){delimiter}'
        )
        quote_aware_split = F.regexp_extract_all(
            F.concat(record, F.lit(self.delimiter)), field_pattern
        )
        return F.when(record.contains('"'), quote_aware_split).otherwise(simple_split)

    def text(self, field: Column) -> Column:
        """Return a field's value, unquoted if the dialect uses quoting, or null if it is empty."""
        if self.quoted:
            unquoted = F.replace(
                field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
            )
            field = F.when(
                field.startswith('"') & field.endswith('"'), unquoted
            ).otherwise(field)
        return F.nullif(field, F.lit(""))


def read_records(
    spark: SparkSession,
    path: str,
    dialect: Dialect,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read the files at ``path`` as one row per record: ``source_file``, ``raw_record`` and ``is_header``.

    A file of up to ``whole_file_bytes`` is split into records by the task that reads it. Larger files and
    compressed files, whose uncompressed size is unknown, are read line by line in blocks.
    """
    is_large = (F.col("_metadata.file_size") > whole_file_bytes) | F.col(
        "_metadata.file_name"
    ).rlike(_COMPRESSED)
    records = _records_from_files(
        spark.read.text(path, wholetext=True).filter(~is_large), dialect
    )
    if spark.read.format("binaryFile").load(path).filter(is_large).isEmpty():
        return records
    return records.union(
        records_from_lines(read_lines(spark.read, path, is_large), dialect)
    )


def _records_from_files(files_df: DataFrame, dialect: Dialect) -> DataFrame:
    delimiter = re.escape(dialect.delimiter)
    field_pattern = (
        rf'(?:{_QUOTED_FIELD_PREFIX}"|{_UNCLOSED_QUOTED_FIELD})?+[^{delimiter}\n]*+'
    )
    record_pattern = (
        rf"{field_pattern}(?:{delimiter}{field_pattern})*+"
        if dialect.quoted
        else r"[^\n]*+"
    )
    records = F.regexp_extract_all(
        "value", F.lit(rf"{_BYTE_ORDER_MARK}?+(?!\z)({record_pattern})\n?")
    )
    exploded_df = files_df.select(
        F.col("_metadata.file_path").alias("file"), records.alias("records")
    ).select(
        "file",
        (F.size("records") - 1).alias("last"),
        F.posexplode_outer("records").alias("place", "text"),
    )
    if dialect.quoted:
        is_unclosed = (F.col("place") == F.col("last")) & _has_unclosed_quote(
            F.col("text"), dialect
        )
        error_expr = F.raise_error(
            F.concat(F.lit("a quote is never closed in "), "file")
        )
        exploded_df = exploded_df.withColumn(
            "text", F.when(is_unclosed, error_expr).otherwise(F.col("text"))
        )
    return _as_records(
        exploded_df.filter("place IS NOT NULL"), F.col("place") == 0, dialect
    )


def read_lines(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    file_filter: Column | str = "true",
) -> DataFrame:
    """Read the lines of files matching ``file_filter``, with file path and block offset, as a batch or stream."""
    lines = reader.text(path, lineSep="\n").filter(file_filter)
    return lines.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "value AS text",
    )


def records_from_lines(lines: DataFrame, dialect: Dialect) -> DataFrame:
    """Assemble records from the output of ``read_lines``, which must cover complete files.

    Quoted ``lines`` are scanned twice: for records within a block, then for fragments at block boundaries.
    """
    if not dialect.quoted and not dialect.header:
        return _as_records(lines, F.lit(False), dialect)
    prepare_python_workers(lines.sparkSession)
    is_first = F.expr("block = 0 AND place = 0")
    if not dialect.quoted:
        numbered_lines = lines.mapInArrow(
            blocks.number_lines, "file string, block long, text string, place long"
        )
        return _as_records(numbered_lines, is_first, dialect)

    text = F.col("text")
    limit_kwargs = {"max_record_bytes": dialect.max_record_bytes}
    lines = lines.withColumn(
        "if_closed", text.contains('"') & _has_unclosed_quote(text, dialect)
    )
    lines = lines.withColumn(
        "if_open",
        ~text.contains('"') | _has_unclosed_quote(F.concat(F.lit('"'), text), dialect),
    )
    schema = "file string, block long, text string, if_closed boolean, if_open boolean, place long"
    complete_records = lines.mapInArrow(
        partial(blocks.split_blocks, loose=False, **limit_kwargs), schema
    )
    fragments = lines.mapInArrow(
        partial(blocks.split_blocks, loose=True, **limit_kwargs), schema
    )
    sorted_fragments = fragments.repartition("file").sortWithinPartitions(
        "file", "block", "place"
    )
    reassembled_records = sorted_fragments.mapInArrow(
        partial(blocks.join_loose_lines, **limit_kwargs), schema
    )
    return _as_records(complete_records.union(reassembled_records), is_first, dialect)


def _as_records(df: DataFrame, is_first: Column, dialect: Dialect) -> DataFrame:
    # File paths are URIs, so a plus sign is literal and must not be decoded as a space.
    file_name = F.url_decode(
        F.replace(F.substring_index("file", "/", -1), F.lit("+"), F.lit("%2B"))
    )
    return df.select(
        file_name.alias("source_file"),
        (
            F.regexp_replace("text", r"\r\z", "") if dialect.crlf else F.col("text")
        ).alias("raw_record"),
        (is_first & F.lit(dialect.header)).alias("is_header"),
    )


def _has_unclosed_quote(text: Column, dialect: Dialect) -> Column:
    """Check whether ``text``, which must start at a record boundary, ends inside a quoted field."""
    delimiter = re.escape(dialect.delimiter)
    return text.rlike(
        rf'\A(?:(?:{_QUOTED_FIELD_PREFIX}"|(?!"))[^{delimiter}]*+{delimiter})*+{_QUOTED_FIELD_PREFIX}\z'
    )

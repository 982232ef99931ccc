"""Generate a small synthetic extract with a high rate of edge cases.

Ids and timestamps are drawn from tiny ranges, so duplicates, ties, reused ids and exact boundary values are
common. The archived records are deliberately corrupted.
"""

from __future__ import annotations

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import create_arrow_table, ts
from vaultloom.network import tables
from vaultloom.sources.archive import ARCHIVE_SCHEMA

_IDS = [1] * 8 + list(range(-2, 18)) + [2**63 - 1, -(2**63)]
_DAYS = [
    "1970-01-01",
    "2020-05-31",
    "2021-04-30",
    "2022-12-31",
    "2023-09-30",
    "2024-01-01",
    "2024-03-10",
    "2024-04-30",
]
_OFFSETS = [timedelta(hours=hours) for hours in (0, 0, 0, 2.5, 12, 24, 168)] + [
    timedelta(microseconds=-1)
]
_TEXTS = [
    "",
    " ",
    "a",
    "A",
    "a ",
    "ж",
    "Ａ",
    "😀",
    'say "hi"',
    "a,b",
    "a;b",
    "a\nb",
    "\\",
    "😀" * 1100,
]
_EVENTS = (
    ["add"] * 8
    + ["leave"] * 3
    + ["message", "message", "create", "ADD", "add ", "add" * 9]
)
_MALFORMED_VALUES = ["", "17.0", "1" * 20, "2024-02-30 00:00:00", " 1", "maybe"]

_TYPED_TABLES = {
    "social_users": (tables.USERS.ddl, 30, 1),
    "social_groups": (tables.GROUPS.ddl, 35, 1),
    "dialogs": (tables.DIALOGS.ddl, 400, 0),
    "group_log": (tables.GROUP_LOG.ddl, 600, 0),
    "members": (tables.MEMBERS.ddl, 20, 1),
    "members_inc": (tables.MEMBER_INCREMENTS.ddl, 40, 1),
    "member_dialogs": (tables.MEMBER_DIALOGS.ddl, 150, 4),
    "customer": ("c_custkey bigint, c_name string, c_acctbal double", 20, 1),
    "orders": ("o_orderkey bigint, o_custkey bigint", 20, 1),
    "part": ("p_partkey bigint", 20, 1),
    "lineitem": (
        "l_orderkey bigint, l_partkey bigint, l_quantity double, l_shipdate timestamp_ntz",
        60,
        1,
    ),
}
_UNIQUE_FIRST_COLUMN = {"members", "member_dialogs", "customer", "orders", "part"}

# Each dataset maps to (table that defines its schema, delimiter, whether fields are quoted).
_ARCHIVES = {
    "landing_csv": {
        "users": ("social_users", ",", True),
        "groups": ("social_groups", ",", True),
        "dialogs": ("dialogs", ",", True),
        "group_log": ("group_log", ",", False),
    },
    "sandbox_csv": {
        "members_comma": ("members", ",", False),
        "members_semicolon": ("members", ";", False),
        "dialogs_archive": ("member_dialogs", ",", True),
        "dialogs_extra": ("member_dialogs", ",", False),
    },
}


def write_edge_case_extract(output_dir: Path, seed: int, scale: float = 1) -> str:
    rng = random.Random(seed)
    for name, (ddl, _, _) in _TYPED_TABLES.items():
        pq.write_table(
            create_arrow_table(_rows(rng, name, scale), ddl),
            output_dir / f"{name}.parquet",
        )
    for archive, datasets in _ARCHIVES.items():
        records = []
        for dataset, (table, delimiter, quoted) in datasets.items():
            header = (
                [delimiter.join(name for name, _ in _columns(table))]
                if archive == "landing_csv"
                else []
            )
            for part in range(3 if scale else 0):
                lines = [
                    _format_csv_record(rng, row, delimiter, quoted)
                    for row in _rows(rng, table, scale / 3)
                ]
                numbered_lines = enumerate([*header, *lines, *header, ""], start=1)
                records += [
                    (dataset, f"{dataset} {part}.csv", line_no, line)
                    for line_no, line in numbered_lines
                ]
        rng.shuffle(records)
        rows = [(record_id, *record) for record_id, record in enumerate(records)]
        pq.write_table(
            create_arrow_table(rows, ARCHIVE_SCHEMA), output_dir / f"{archive}.parquet"
        )
    return str(output_dir)


def _columns(table: str) -> list[list[str]]:
    return [
        column.replace("`", "").split()
        for column in _TYPED_TABLES[table][0].split(", ")
    ]


def _rows(rng: random.Random, table: str, scale: float) -> list[tuple]:
    _, row_count, num_required_columns = _TYPED_TABLES[table]
    rows = [
        tuple(
            (
                None
                if i >= num_required_columns
                and name != "batch_no"
                and rng.random() < 0.12
                else _random_value(rng, name, dtype)
            )
            for i, (name, dtype) in enumerate(_columns(table))
        )
        for _ in range(int(row_count * scale))
    ]
    if table in _UNIQUE_FIRST_COLUMN:
        return list({row[0]: row for row in rows}.values())
    return rows + rng.sample(rows, len(rows) // 8)


def _random_value(rng: random.Random, column: str, dtype: str):
    if column == "event":
        return rng.choice(_EVENTS)
    if column == "message_id":
        return rng.choice([0, rng.randrange(-5, 400), rng.randrange(400)])
    if dtype == "timestamp_ntz":
        return ts(rng.choice(_DAYS)) + rng.choice(_OFFSETS)
    values_by_type = {
        "bigint": _IDS,
        "int": [1, 2, 3, 4],
        "double": [0.5],
        "boolean": [True, False],
        "string": _TEXTS,
    }
    return rng.choice(values_by_type[dtype])


def _format_csv_record(
    rng: random.Random, row: tuple, delimiter: str, quoted: bool
) -> str:
    fields = ["" if value is None else str(value) for value in row]
    corruption_draw = rng.random()
    if corruption_draw < 0.1:
        fields[rng.randrange(len(fields))] = rng.choice(_MALFORMED_VALUES)
    elif corruption_draw < 0.15:
        fields = rng.choice([fields[:-1], [*fields, ""]])
    if not quoted:
        return delimiter.join(fields).replace("\n", " ")
    quote_flags = [set(field) & set('",\n') or rng.random() < 0.1 for field in fields]
    escaped_fields = [
        '"' + field.replace('"', '""') + '"' if quote else field
        for field, quote in zip(fields, quote_flags)
    ]
    return delimiter.join(escaped_fields)

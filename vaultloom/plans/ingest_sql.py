"""DuckDB reference queries for the ingestion plans, computed from the archived raw records."""

from __future__ import annotations

from vaultloom.plans.shared_sql import union_all

_TYPE_PATTERNS = {
    "BIGINT": "-?[0-9]+",
    "TIMESTAMP": r"[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?",
    "BOOLEAN": "(?i)true|false",
}

_SPLIT_QUOTED = """[
    nullif(CASE WHEN x LIKE '"%"' THEN replace(x[2:-2], '""', '"') ELSE x END, '')
    FOR x IN regexp_extract_all(raw_record || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
]"""
_SPLIT_COMMAS = "[nullif(x, '') FOR x IN string_split(raw_record, ',')]"
_SPLIT_SEMICOLONS = "[nullif(x, '') FOR x IN string_split(raw_record, ';')]"


def _strict_cast_sql(expr: str, dtype: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{_TYPE_PATTERNS[dtype]}') THEN TRY_CAST({expr} AS {dtype}) END"


def _validate_records_sql(
    source_sql: str,
    split_expr: str,
    schema: dict[str, str | int],
    null_key: str = "false",
    too_long: str = "false",
) -> str:
    """Build a subquery that parses records into typed columns and adds a rejection ``reason``.

    An integer in ``schema`` is the maximum length of a string column.
    """
    select_exprs, cast_failure_conditions = [], []
    for position, (name, dtype) in enumerate(schema.items(), start=1):
        expr = f"f[{position}]"
        select_exprs.append(
            f"{f'left({expr}, {dtype})' if isinstance(dtype, int) else _strict_cast_sql(expr, dtype)} AS {name}"
        )
        cast_failure_conditions.append(f"({expr} IS NOT NULL AND {name} IS NULL)")
    return f"""(
        SELECT * EXCLUDE (f), CASE
            WHEN len(f) <> {len(schema)} THEN 'field_count' WHEN {" OR ".join(cast_failure_conditions)} THEN 'bad_value'
            WHEN {null_key} THEN 'null_key' WHEN {too_long} THEN 'too_long'
        END AS reason
        FROM (
            SELECT *, {", ".join(select_exprs)}
            FROM (SELECT file_name AS source_file, raw_record, {split_expr} AS f FROM {source_sql})
        )
    )"""


def _landing_source_sql(dataset: str) -> str:
    return f"landing_csv WHERE dataset = '{dataset}' AND record_no > 1"


def _sandbox_source_sql(dataset: str) -> str:
    return f"sandbox_csv WHERE dataset = '{dataset}'"


def _valid_rows_sql(validated_sql: str) -> str:
    return f"SELECT * EXCLUDE (source_file, raw_record, reason) FROM {validated_sql} WHERE reason IS NULL"


def _rejected_rows_sql(validated_sql: str) -> str:
    return f"SELECT source_file, raw_record, reason FROM {validated_sql} WHERE reason IS NOT NULL"


_ID, _TIME = "BIGINT", "TIMESTAMP"
_MESSAGE_SCHEMA = {
    "message_id": _ID,
    "message_ts": _TIME,
    "message_from": _ID,
    "message_to": _ID,
    "message": 1000,
}
_SCHEMAS = {
    "users": {
        "id": _ID,
        "chat_name": 200,
        "registration_dt": _TIME,
        "country": 200,
        "age": "BIGINT",
    },
    "groups": {
        "id": _ID,
        "admin_id": _ID,
        "group_name": 100,
        "registration_dt": _TIME,
        "is_private": "BOOLEAN",
    },
    "dialogs": {**_MESSAGE_SCHEMA, "message_group": _ID},
    "group_log": {
        "group_id": _ID,
        "user_id": _ID,
        "user_id_from": _ID,
        "event": 20,
        "event_datetime": _TIME,
    },
}
_SPLIT_EXPRESSIONS = {
    "users": _SPLIT_QUOTED,
    "groups": _SPLIT_QUOTED,
    "dialogs": _SPLIT_QUOTED,
    "group_log": _SPLIT_COMMAS,
}
_NULL_KEY_CONDITIONS = {
    "users": "id IS NULL",
    "groups": "id IS NULL",
    "dialogs": "message_id IS NULL",
    "group_log": "false",
}

VALIDATED = {
    name: _validate_records_sql(
        _landing_source_sql(name),
        _SPLIT_EXPRESSIONS[name],
        _SCHEMAS[name],
        _NULL_KEY_CONDITIONS[name],
    )
    for name in _SCHEMAS
}
STAGED = {
    name: f"({_valid_rows_sql(validated_sql)})"
    for name, validated_sql in VALIDATED.items()
}


def _load_summary_sql(dataset: str) -> str:
    schema = _SCHEMAS[dataset]
    (timestamp_col,) = [
        column for column, dtype in schema.items() if dtype == "TIMESTAMP"
    ]
    null_count_expr = " + ".join(f"count(*) - count({column})" for column in schema)
    string_cols = [column for column, dtype in schema.items() if isinstance(dtype, int)]
    char_count_expr = " + ".join(
        f"coalesce(sum(length({column})), 0)" for column in string_cols
    )
    return f"""
        SELECT '{dataset}' AS dataset, count(*) AS rows_loaded,
            (SELECT count(reason) FROM {VALIDATED[dataset]}) AS rows_rejected,
            {null_count_expr} AS null_fields, ({char_count_expr})::BIGINT AS text_chars, min({timestamp_col}) AS min_ts, max({timestamp_col}) AS max_ts
        FROM {STAGED[dataset]}"""


def _member_messages_sql(dataset: str, split_expr: str) -> str:
    null_key = "message_id IS NULL OR message_ts IS NULL OR message_from IS NULL OR message_to IS NULL"
    return _valid_rows_sql(
        _validate_records_sql(
            _sandbox_source_sql(dataset),
            split_expr,
            {**_MESSAGE_SCHEMA, "message_type": 100},
            null_key,
        )
    )


STAGING_SUMMARY = union_all(_load_summary_sql(name) for name in _SCHEMAS)
STAGING_ROW_COUNTS = union_all(
    f"""SELECT unnest(['{name}', '{name}_rejects']) AS table_name,
        unnest([count(*) - count(reason), count(reason)]) AS rows_written FROM {validated_sql}"""
    for name, validated_sql in VALIDATED.items()
)
DELIVERED_USER_IDS = f"""(
    SELECT {_strict_cast_sql("f[1]", _ID)} AS id FROM (SELECT {_SPLIT_QUOTED} AS f FROM {_landing_source_sql("users")}) WHERE id IS NOT NULL
)"""
DELIVERY_REJECTS = union_all(
    _rejected_rows_sql(validated_sql) for validated_sql in VALIDATED.values()
)
STAGED_MESSAGES = _valid_rows_sql(VALIDATED["dialogs"])
STAGED_GROUP_LOG = _valid_rows_sql(VALIDATED["group_log"])

_VALIDATED_MEMBERS = _validate_records_sql(
    _sandbox_source_sql("members_comma"),
    _SPLIT_COMMAS,
    {"id": _ID, "age": "BIGINT", "gender": 8, "email": 256},
    null_key="id IS NULL",
    too_long="length(f[4]) > 256",
)
LOADED_MEMBERS = _valid_rows_sql(_VALIDATED_MEMBERS)
MEMBER_REJECTS = _rejected_rows_sql(_VALIDATED_MEMBERS)
VALIDATED_NARROW_MEMBERS = _validate_records_sql(
    _sandbox_source_sql("members_semicolon"),
    _SPLIT_SEMICOLONS,
    {"id": _ID, "age": "BIGINT", "gender": 1, "email": 50},
    null_key="id IS NULL",
)
NARROW_MEMBERS = _valid_rows_sql(VALIDATED_NARROW_MEMBERS)

REBASED_TIME = "CASE WHEN year(message_ts) >= 2020 THEN message_ts + INTERVAL 33 MONTH ELSE message_ts END"
ARCHIVED_MESSAGES = _member_messages_sql("dialogs_archive", _SPLIT_QUOTED)
REBASED_ARCHIVE = (
    f"SELECT * REPLACE ({REBASED_TIME} AS message_ts) FROM ({ARCHIVED_MESSAGES})"
)

EXTRA_MESSAGES = _member_messages_sql("dialogs_extra", _SPLIT_COMMAS)
MESSAGES_AFTER_APPEND = union_all(["SELECT * FROM member_dialogs", EXTRA_MESSAGES])

INFERRED_TYPES = f"""
WITH records AS (
    SELECT *, CASE dataset WHEN 'group_log' THEN {_SPLIT_COMMAS} ELSE {_SPLIT_QUOTED} END AS f FROM landing_csv
), headers AS (
    SELECT DISTINCT dataset, raw_record AS header, f AS names FROM records WHERE record_no = 1
), fields AS (
    SELECT dataset, unnest(names) AS column_name, unnest(f) AS field
    FROM records JOIN headers USING (dataset) WHERE raw_record <> header AND len(f) = len(names)
), counts AS (
    SELECT dataset, column_name, count(*) - count(field) AS empty_fields, count(field) AS filled,
        count({_strict_cast_sql("field", "BIGINT")}) AS integers, count({_strict_cast_sql("field", "TIMESTAMP")}) AS times,
        count({_strict_cast_sql("field", "BOOLEAN")}) AS booleans,
        dataset || '.' || column_name IN ('users.age', 'dialogs.message_group', 'group_log.group_id') AS forced
    FROM fields GROUP BY dataset, column_name
)
SELECT dataset, column_name,
    CASE filled WHEN 0 THEN 'string' WHEN integers THEN 'bigint' WHEN times THEN 'timestamp'
        WHEN booleans THEN 'boolean' ELSE 'string' END AS inferred_type,
    if(forced, 'bigint', inferred_type) AS loaded_type,
    empty_fields, if(forced, integers, filled) AS typed_fields, filled - typed_fields AS misfit_fields
FROM counts
"""

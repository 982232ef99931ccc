"""DuckDB reference queries for the merge, backfill and storage layout plans."""

from __future__ import annotations

from vaultloom.plans.ingest_sql import EXTRA_MESSAGES


def _drop_conflicts_sql(select_body: str, key_cols: str) -> str:
    return f"(SELECT * FROM (SELECT DISTINCT {select_body}) QUALIFY count(*) OVER (PARTITION BY {key_cols}) = 1)"


def _tier_sql(timestamp_col: str, year_tier_end: int, day_tier_start: str) -> str:
    return f"""CASE WHEN {timestamp_col} IS NULL THEN 'undated' WHEN year({timestamp_col}) <= {year_tier_end} THEN 'year'
        WHEN {timestamp_col} < DATE '{day_tier_start}' THEN 'month' ELSE 'day' END"""


def _tier_start_sql(tier_col: str, timestamp_col: str) -> str:
    return f"date_trunc(replace({tier_col}, 'undated', 'day'), {timestamp_col})::DATE"


_INCREMENT = _drop_conflicts_sql("id, age, gender, email FROM members_inc", "id")

MERGED_MEMBERS = f"""
WITH changes AS (
    SELECT i.*, if(m.id IS NULL, 'inserted', 'updated') AS merge_action
    FROM {_INCREMENT} i LEFT JOIN members m ON i.id = m.id
    WHERE m.id IS NULL OR i.age <> m.age OR i.gender <> m.gender OR i.email <> m.email
)
SELECT * FROM changes UNION ALL SELECT *, 'unchanged' FROM members WHERE id NOT IN (SELECT id FROM changes)
"""

NULL_SAFE_CHANGES = f"""
SELECT *, if(id IN (SELECT id FROM members), 'updated', 'inserted') AS merge_action
FROM ({_INCREMENT} EXCEPT SELECT * FROM members)
"""

MEMBERS_AFTER_BACKLOG = f"""
WITH writes AS (
    SELECT *, {{age: age, gender: gender, email: email}} AS version
    FROM ({_drop_conflicts_sql("* FROM members_inc", "id, batch_no")} UNION ALL SELECT *, NULL FROM members)
    QUALIFY version IS DISTINCT FROM lag(version) OVER (PARTITION BY id ORDER BY batch_no NULLS FIRST)
)
SELECT id, age, gender, email, count(batch_no) OVER (PARTITION BY id) AS times_written, batch_no AS last_batch_no
FROM writes QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_no DESC NULLS LAST) = 1
"""

SPOT_CHECKED_MEMBERS = """
SELECT * FROM (
    SELECT 'members' AS source_table, *, NULL::INT AS batch_no FROM members
    UNION ALL SELECT 'members_inc', * FROM members_inc
) WHERE id IN (1, 4, 28, 600000, 600001)
"""

MEMBERS_WITH_EMAIL = "SELECT * FROM members WHERE email IS NOT NULL"

BACKFILLED_MESSAGES = """
SELECT * REPLACE (if(message_ts >= DATE '2024-01-01', coalesce(message_type, '0'), message_type) AS message_type)
FROM member_dialogs
"""

SWAPPED_TABLES = f"""
SELECT if(was_live <> (message_ts::DATE BETWEEN '2024-01-01' AND '2024-04-30'), 'live', 'incoming') AS table_name,
    * EXCLUDE (was_live)
FROM (SELECT *, true AS was_live FROM member_dialogs UNION ALL SELECT *, false FROM ({EXTRA_MESSAGES}))
"""

DAY_PARTITIONS = """
SELECT message_ts::DATE AS partition_day, count(*) AS row_count, count(DISTINCT message_from) AS senders,
    min(message_ts) AS min_ts, max(message_ts) AS max_ts
FROM member_dialogs GROUP BY 1
"""

TIER_PARTITIONS = f"""
SELECT tier, {_tier_start_sql("tier", "message_ts")} AS tier_start, count(*) AS row_count,
    min(message_ts) AS min_ts, max(message_ts) AS max_ts
FROM (SELECT *, {_tier_sql("message_ts", 2022, "2024-02-01")} AS tier FROM dialogs) GROUP BY 1, 2
"""

ROLLED_OVER_PARTITIONS = f"""
SELECT tier, {_tier_start_sql("tier", "event_datetime")} AS tier_start, count(*) AS row_count,
    count(DISTINCT (earlier, {_tier_start_sql("earlier", "event_datetime")})) AS partitions_before,
    bool_or(earlier <> tier) AS rewritten
FROM (
    SELECT *, {_tier_sql("event_datetime", 2022, "2024-02-01")} AS tier,
        {_tier_sql("event_datetime", 2021, "2023-10-01")} AS earlier
    FROM group_log
) GROUP BY 1, 2
"""

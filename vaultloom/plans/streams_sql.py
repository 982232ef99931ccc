"""Batch DuckDB SQL equivalents of the streaming jobs' final tables, computed over the same input rows."""

from __future__ import annotations

from vaultloom.plans.ingest_sql import VALIDATED
from vaultloom.plans.satellites_sql import AUTH_HISTORY_DISTINCT
from vaultloom.plans.shared_sql import (
    GROUP_IDS,
    JOINERS,
    MEMBERSHIP_EVENTS,
    USER_IDS,
    hash_key,
)

LANDED_LOG = f"SELECT * EXCLUDE (raw_record, reason) FROM {VALIDATED['group_log']} WHERE reason IS NULL"

DISTINCT_EVENTS = f"SELECT * EXCLUDE (load_dt) FROM ({AUTH_HISTORY_DISTINCT})"

LINKS_PER_MESSAGE = f"""
SELECT {hash_key("message_id")} AS hk_message_id, * FROM (
    SELECT message_id, count(DISTINCT message_from) FILTER (message_from IN {USER_IDS}) AS sender_links,
        count(DISTINCT message_group) FILTER (message_group IN {GROUP_IDS}) AS group_links
    FROM dialogs WHERE message_id IS NOT NULL GROUP BY message_id
)
"""

LATEST_MEMBER_VERSIONS = """
SELECT * FROM (SELECT * FROM members_inc UNION ALL SELECT *, NULL FROM members)
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY batch_no DESC NULLS LAST, age DESC NULLS LAST, gender DESC NULLS LAST, email DESC NULLS LAST
) = 1
"""

MEMBERSHIPS = f"""
SELECT group_id, user_id, last(event ORDER BY event_datetime, event) = 'add' AS is_member,
    min(event_datetime) FILTER (event = 'add') AS first_added_at, max(event_datetime) AS last_event_at
FROM {MEMBERSHIP_EVENTS} GROUP BY group_id, user_id
"""

HALF_HOURLY_ACTIVITY = """
SELECT time_bucket(INTERVAL 30 MINUTE, event_datetime) AS window_start, count(*) AS log_rows,
    count(*) FILTER (event = 'add') AS adds, count(*) FILTER (event = 'leave') AS leaves
FROM group_log WHERE event_datetime IS NOT NULL GROUP BY 1
"""

CURRENT_CONVERSION = f"""
SELECT group_id, count(*) FILTER (joined) AS joiners, count(*) FILTER (NOT joined) AS writers,
    writers / nullif(joiners, 0) AS conversion
FROM (
    SELECT group_id, user_id, true AS joined FROM {JOINERS}
    UNION
    SELECT message_group, message_from, false
    FROM dialogs WHERE message_from IN {USER_IDS} AND message_group IN {GROUP_IDS}
) GROUP BY group_id
"""

ATTRIBUTED_MESSAGES = """
SELECT DISTINCT group_id, user_id, event_datetime AS added_at, message_id, message_ts,
    (epoch_us(message_ts) - epoch_us(event_datetime)) // 1000000 AS delay_seconds
FROM group_log JOIN dialogs ON user_id = message_from AND group_id = message_group
WHERE event = 'add' AND message_id IS NOT NULL
    AND message_ts >= event_datetime AND message_ts < event_datetime + INTERVAL 24 HOUR
"""

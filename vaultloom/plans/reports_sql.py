"""DuckDB SQL equivalents of the routine reports."""

from __future__ import annotations

from vaultloom.plans.ingest_sql import ARCHIVED_MESSAGES, REBASED_TIME
from vaultloom.plans.shared_sql import JOINS, RUN_TIME, USER_IDS, exact_ratio

_REGISTRATIONS = "(SELECT id AS user_id, min(registration_dt) AS registered_at FROM social_users GROUP BY id)"
_TENURE = f"date_diff('month', registered_at, {RUN_TIME})::INT"

USER_DIRECTORY = (
    "SELECT id AS user_id, chat_name, country, 'network' AS origin FROM social_users"
)

IMPLAUSIBLE_USERS = f"""
SELECT * FROM social_users
WHERE age NOT BETWEEN 0 AND 119 OR registration_dt NOT BETWEEN TIMESTAMP '2020-09-03' AND {RUN_TIME} OR chat_name = ''
"""

USERS_BY_AGE_BAND = """
SELECT CASE WHEN age IS NULL OR age < 0 THEN 'unknown' WHEN age < 18 THEN 'minor' WHEN age < 65 THEN 'adult'
    ELSE 'senior' END AS age_band, count(*) AS users
FROM social_users GROUP BY 1
"""

REGISTRATIONS_PER_YEAR = f"""
SELECT year(registered_at)::INT AS registration_year, count(*) AS users FROM {_REGISTRATIONS} GROUP BY 1
"""

USERS_BY_TENURE = f"SELECT {_TENURE} AS tenure_months, count(*) AS users FROM {_REGISTRATIONS} GROUP BY 1"

MONTHLY_ANNIVERSARIES = f"SELECT *, registered_at + to_months({_TENURE}) AS anniversary FROM {_REGISTRATIONS}"

GROUPS_BY_AGE = "SELECT id, group_name, registration_dt FROM social_groups ORDER BY registration_dt NULLS LAST, id"

GROUPS_WITHOUT_ADMIN = (
    f"SELECT * FROM social_groups WHERE admin_id IS NULL OR admin_id NOT IN {USER_IDS}"
)

TRAFFIC_OF_OLDEST_GROUPS = """
SELECT id AS group_id, (SELECT count(*) FROM dialogs WHERE message_group = id) AS messages
FROM social_groups GROUP BY id ORDER BY min(registration_dt) NULLS LAST, id LIMIT 10
"""

DISTINCT_LOG_EVENTS = "SELECT DISTINCT * FROM group_log"

UNRECOGNISED_EVENTS = (
    "SELECT * FROM group_log WHERE event NOT IN ('create', 'add', 'leave', 'message')"
)

EVENTS_PER_GROUP = "SELECT group_id, event, count(*) AS log_rows FROM group_log GROUP BY group_id, event"

EVENTS_PER_DAY = """
SELECT date_trunc('day', event_datetime)::TIMESTAMP AS day_start, count(*) AS log_rows FROM group_log GROUP BY 1
"""

FIRST_ACTIVE_GROUPS = """
SELECT group_id, count(*) AS log_rows,
    (row_number() OVER (ORDER BY min(event_datetime) NULLS LAST, group_id))::INT AS sort_pos
FROM group_log WHERE group_id IS NOT NULL GROUP BY group_id QUALIFY sort_pos <= 10
"""

CHURN_PER_GROUP = """
SELECT group_id, count(*) FILTER (event = 'add') AS adds, count(*) FILTER (event = 'leave') AS leaves,
    leaves / nullif(adds, 0) AS churn
FROM group_log GROUP BY group_id
"""

INVITED_SHARE_PER_GROUP = f"""
SELECT *, {exact_ratio("invited", "adds")} AS invited_share
FROM (SELECT group_id, count(*) AS adds, count(user_id_from) AS invited FROM group_log WHERE event = 'add' GROUP BY 1)
"""

ACTIVITY_TIMELINE = """
SELECT user_id, event AS activity, event_datetime AS happened_at FROM group_log
UNION ALL SELECT id, 'register', registration_dt FROM social_users
UNION ALL SELECT message_from, 'send', message_ts FROM dialogs
"""

MESSAGE_COMPLETENESS = r"""SELECT count(*) AS row_count, count(COLUMNS('(.*)')) AS "with_\1" FROM dialogs"""

ANONYMOUS_POSTS = (
    "SELECT * FROM dialogs WHERE message_group IS NOT NULL AND message_from IS NULL"
)

POSTS_WITH_JOIN_TIME = f"""
SELECT message_group AS group_id, message_from AS user_id, message_id, message_ts, joined_at
FROM dialogs LEFT JOIN {JOINS} joins ON message_group = joins.group_id AND message_from = joins.user_id
WHERE message_group IS NOT NULL AND message_from IS NOT NULL
"""

FUTURE_MESSAGES = f"SELECT message_id, message_ts, {RUN_TIME} AS checked_at FROM dialogs WHERE message_ts >= {RUN_TIME}"

MESSAGES_PAST_RETENTION = f"SELECT message_id, message_ts FROM dialogs WHERE message_ts < {RUN_TIME} - INTERVAL 3 YEAR"

MESSAGES_PER_DAY = "SELECT message_ts::DATE AS message_day, count(*) AS messages FROM dialogs GROUP BY 1"

MESSAGE_LENGTHS = "SELECT length(message)::INT AS code_points, count(*) AS messages FROM dialogs GROUP BY 1"

MEMBERS_WHO_WROTE = (
    "SELECT * FROM members WHERE id IN (SELECT message_from FROM member_dialogs)"
)

INCREMENTS_WITH_STORED_VALUES = """
SELECT i.*, m.age AS stored_age, m.gender AS stored_gender, m.email AS stored_email
FROM members_inc i LEFT JOIN members m ON i.id = m.id
"""

MESSAGES_BETWEEN_GENDERS = """
SELECT sender.gender AS sender_gender, receiver.gender AS receiver_gender, count(*) AS messages
FROM member_dialogs JOIN members sender ON message_from = sender.id JOIN members receiver ON message_to = receiver.id
GROUP BY 1, 2
"""

CORRESPONDENTS_PER_MEMBER = """
SELECT message_from, count(DISTINCT message_to) AS correspondents FROM member_dialogs GROUP BY message_from
"""

MEMBER_ACTIVITY_SPANS = """
SELECT message_from, min(message_ts) AS first_message_ts, max(message_ts) AS last_message_ts
FROM member_dialogs GROUP BY message_from
"""

LATEST_MEMBER_MESSAGES = """
SELECT *, (row_number() OVER (ORDER BY message_ts DESC, message_id))::INT AS sort_pos
FROM member_dialogs QUALIFY sort_pos <= 10
"""

MESSAGES_PER_TYPE = """
SELECT coalesce(message_type, '0') AS message_type, count(*) AS messages FROM member_dialogs GROUP BY 1
"""

REBASED_MESSAGE_TIMES = f"SELECT message_id, message_ts, {REBASED_TIME} AS rebased_ts FROM ({ARCHIVED_MESSAGES})"

"""DuckDB reference queries for the marts, written for clarity rather than scalability."""

from __future__ import annotations

from vaultloom.plans.shared_sql import (
    GROUP_IDS,
    JOINERS,
    JOINS,
    MATCHED_LOG,
    MEMBERSHIP_EVENTS,
    RUN_TIME,
    USER_IDS,
    exact_ratio,
    hash_key,
)

_GROUP_KEY = f"{hash_key('group_id')} AS hk_group_id"

_OLDEST_GROUPS = f"""(
    SELECT id AS group_id FROM social_groups WHERE id IN (SELECT group_id FROM {JOINERS})
    GROUP BY id ORDER BY min(registration_dt) NULLS LAST, id LIMIT 10
)"""
_JOINER_COUNTS = (
    f"(SELECT group_id, count(*) AS cnt_added_users FROM {JOINERS} GROUP BY group_id)"
)
_WRITER_COUNTS = f"""(
    SELECT group_id, count(DISTINCT message_from) AS cnt_users_in_group_with_messages
    FROM (
        SELECT DISTINCT message_id, message_group AS group_id FROM dialogs
        WHERE message_id IS NOT NULL AND message_group IN {GROUP_IDS}
    )
    LEFT JOIN (
        SELECT DISTINCT message_id, message_from FROM dialogs WHERE message_from IN {USER_IDS}
    ) USING (message_id)
    GROUP BY group_id
)"""
_IS_POST_AFTER_JOIN = (
    "message_from = user_id AND message_group = group_id AND message_ts >= joined_at"
)


def _rank_by_conversion_sql(counts_sql: str) -> str:
    ratio_expr = exact_ratio("cnt_users_in_group_with_messages", "cnt_added_users")
    return f"""
    SELECT {_GROUP_KEY}, *, (row_number() OVER (ORDER BY group_conversion DESC NULLS LAST, group_id))::INT AS sort_pos
    FROM (SELECT *, {ratio_expr} AS group_conversion FROM ({counts_sql}))
    """


GROUP_CONVERSION = _rank_by_conversion_sql(
    f"SELECT * FROM {_OLDEST_GROUPS} JOIN {_JOINER_COUNTS} USING (group_id) LEFT JOIN {_WRITER_COUNTS} USING (group_id)"
)

EVENT_CONVERSION = _rank_by_conversion_sql(f"""
    SELECT group_id,
        count(DISTINCT user_id_from) FILTER (event = 'add') AS cnt_added_users,
        count(DISTINCT user_id_from) FILTER (event = 'message') AS cnt_users_in_group_with_messages
    FROM {MATCHED_LOG} JOIN {_OLDEST_GROUPS} USING (group_id) GROUP BY group_id
""")

GROUP_JOINERS = f"""
SELECT {_GROUP_KEY}, *, (row_number() OVER (ORDER BY cnt_added_users, group_id))::INT AS sort_pos
FROM {_OLDEST_GROUPS} JOIN {_JOINER_COUNTS} USING (group_id)
"""

GROUP_INVITERS = f"""
SELECT {_GROUP_KEY}, *, (row_number() OVER (ORDER BY cnt_inviters DESC, group_id))::INT AS sort_pos
FROM (
    SELECT group_id, count(DISTINCT user_id_from) AS cnt_inviters
    FROM {MATCHED_LOG} JOIN {_OLDEST_GROUPS} USING (group_id) WHERE event = 'add' GROUP BY group_id
)
"""

GROUP_WRITERS = f"""
SELECT {_GROUP_KEY}, * EXCLUDE (place), CASE WHEN place <= 10 THEN place::INT END AS sort_pos
FROM (SELECT *, row_number() OVER (ORDER BY cnt_users_in_group_with_messages, group_id) AS place FROM {_WRITER_COUNTS})
"""

CONVERSION_ALL_GROUPS = f"""
SELECT *, CASE WHEN group_conversion IS NOT NULL THEN rank() OVER best_first END AS conversion_rank
FROM (
    SELECT *, cnt_users_in_group_with_messages / cnt_added_users AS group_conversion
    FROM {_JOINER_COUNTS} LEFT JOIN {_WRITER_COUNTS} USING (group_id)
)
WINDOW best_first AS (ORDER BY group_conversion DESC NULLS LAST)
"""

GROUP_PROFILE = f"""
WITH described AS (
    SELECT id AS group_id, min(group_name) AS group_name, bool_or(is_private) AS is_private,
        min(registration_dt) AS registration_dt, count(DISTINCT admin_id) FILTER (admin_id IN {USER_IDS}) AS admins
    FROM social_groups GROUP BY id
), traffic AS (
    SELECT message_group AS group_id, count(DISTINCT message_id) AS messages, max(sent_at) AS last_message_ts
    FROM (SELECT *, min(message_ts) OVER (PARTITION BY message_id) AS sent_at FROM dialogs WHERE message_id IS NOT NULL)
    GROUP BY message_group
)
SELECT described.*, coalesce(cnt_added_users, 0) AS joiners, coalesce(messages, 0) AS messages, last_message_ts
FROM described LEFT JOIN {_JOINER_COUNTS} USING (group_id) LEFT JOIN traffic USING (group_id)
"""

CONVERSION_AFTER_JOIN = f"""
SELECT group_id, count(DISTINCT user_id) AS joiners,
    count(DISTINCT user_id) FILTER (message_ts < joined_at + INTERVAL 24 HOUR) AS wrote_1d,
    count(DISTINCT user_id) FILTER (message_ts < joined_at + INTERVAL 168 HOUR) AS wrote_7d,
    count(DISTINCT message_from) AS wrote_ever, wrote_7d / joiners AS conversion_7d
FROM {JOINS} LEFT JOIN dialogs ON {_IS_POST_AFTER_JOIN} GROUP BY group_id
"""

CONVERSION_BY_AUDIENCE = f"""
WITH audience AS (
    SELECT id AS user_id, country, CASE WHEN age >= 0 THEN age // 10 * 10 END AS age_decade FROM social_users
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY registration_dt NULLS LAST, country NULLS LAST, age NULLS LAST
    ) = 1
), outcomes AS (
    SELECT *, EXISTS (FROM dialogs WHERE message_from = user_id AND message_group = group_id) AS wrote FROM {JOINERS}
)
SELECT CASE grouping(country, age_decade) WHEN 0 THEN 'country_age' WHEN 1 THEN 'country' WHEN 2 THEN 'age'
        ELSE 'total' END AS grouping_level,
    country, age_decade, count(*) AS join_count, count(*) FILTER (wrote) AS converted,
    converted / join_count AS conversion
FROM outcomes JOIN audience USING (user_id) GROUP BY CUBE (country, age_decade) HAVING count(*) > 0
"""

JOIN_COHORTS = f"""
WITH cohorts AS (
    SELECT *, date_trunc('month', joined_at)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY date_trunc('month', joined_at)) AS cohort_size
    FROM {JOINS}
)
SELECT cohort_month, date_diff('month', joined_at, message_ts)::INT AS months_since, cohort_size,
    count(DISTINCT (group_id, user_id)) AS active_joins, active_joins / cohort_size AS active_share
FROM cohorts JOIN dialogs ON {_IS_POST_AFTER_JOIN} WHERE message_ts < {RUN_TIME} GROUP BY 1, 2, 3
"""

INVITER_YIELD = f"""
WITH credited AS (
    SELECT group_id, user_id, joined_at, min(user_id_from) AS inviter_id
    FROM {JOINS} JOIN group_log USING (group_id, user_id)
    WHERE event = 'add' AND event_datetime = joined_at GROUP BY ALL
)
SELECT inviter_id, count(*) AS join_count, count(DISTINCT group_id) AS group_count,
    count(*) FILTER (wrote) AS converted, converted / join_count AS conversion
FROM (SELECT *, EXISTS (FROM dialogs WHERE {_IS_POST_AFTER_JOIN}) AS wrote FROM credited) GROUP BY inviter_id
"""

MEMBERSHIP_PERIODS = f"""
WITH changes AS (
    SELECT * FROM {MEMBERSHIP_EVENTS}
    QUALIFY event <> lag(event, 1, 'leave') OVER (PARTITION BY group_id, user_id ORDER BY event_datetime, event)
)
SELECT group_id, user_id, event_datetime AS joined_at,
    lead(event_datetime) OVER (PARTITION BY group_id, user_id ORDER BY event_datetime, event) AS left_at
FROM changes QUALIFY event = 'add'
"""

GROUP_SIZE_DAILY = f"""
WITH events AS (SELECT *, event_datetime::DATE AS event_day FROM {MEMBERSHIP_EVENTS}),
days AS (
    SELECT group_id, event_day, count(DISTINCT user_id) FILTER (event = 'add') AS users_added,
        count(DISTINCT user_id) FILTER (event = 'leave') AS users_left
    FROM events GROUP BY ALL
), states AS (
    SELECT *, lead(event_day) OVER (PARTITION BY group_id, user_id ORDER BY event_datetime, event) AS until FROM events
)
SELECT *, (
    SELECT count(*) FROM states WHERE states.group_id = days.group_id AND event = 'add'
        AND states.event_day <= days.event_day AND (until IS NULL OR until > days.event_day)
) AS member_count
FROM days
"""

SILENT_MEMBERS = f"""
SELECT group_id, user_id, event_datetime AS last_added_at,
    EXISTS (FROM dialogs WHERE message_from = user_id) AS writes_elsewhere
FROM (
    SELECT * FROM {MEMBERSHIP_EVENTS}
    QUALIFY row_number() OVER (PARTITION BY group_id, user_id ORDER BY event_datetime DESC, event DESC) = 1
)
WHERE event = 'add' AND NOT EXISTS (FROM dialogs WHERE message_from = user_id AND message_group = group_id)
"""

MESSAGES_BY_MEMBERSHIP_STATE = f"""
WITH instants AS (SELECT group_id, user_id, event_datetime, max(event) AS event FROM {MEMBERSHIP_EVENTS} GROUP BY ALL)
SELECT message_group AS group_id,
    CASE event WHEN 'add' THEN 'member' WHEN 'leave' THEN 'left' ELSE 'not_joined' END AS sender_state,
    count(*) AS messages, count(DISTINCT message_from) AS writers
FROM (
    SELECT * FROM dialogs WHERE message_from IN {USER_IDS} AND message_group IN {GROUP_IDS} AND message_ts IS NOT NULL
)
ASOF LEFT JOIN instants ON message_from = user_id AND message_group = instants.group_id AND message_ts >= event_datetime
GROUP BY 1, 2
"""

GROUP_OVERLAP = f"""
WITH audiences AS (SELECT *, count(*) OVER (PARTITION BY group_id) AS joiners FROM {JOINERS})
SELECT a.group_id AS group_a, b.group_id AS group_b, count(*) AS shared_joiners, a.joiners AS joiners_a,
    b.joiners AS joiners_b, shared_joiners / (a.joiners + b.joiners - shared_joiners) AS jaccard
FROM audiences a JOIN audiences b ON a.user_id = b.user_id AND a.group_id < b.group_id
GROUP BY 1, 2, 4, 5 HAVING count(*) >= 3
"""

SIMILAR_GROUPS = f"""
SELECT group_a, group_b, jaccard FROM ({GROUP_OVERLAP}) WHERE least(joiners_a, joiners_b) >= 5 AND jaccard >= 0.5
"""

MESSAGES_BY_DEMOGRAPHIC = """
SELECT gender, age, count(*) AS sent FROM member_dialogs JOIN members ON message_from = id
WHERE message_ts >= TIMESTAMP '2021-04-30 00:00:00' GROUP BY gender, age
"""

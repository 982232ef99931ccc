"""Routine reports for analysts and data stewards, written as plain Spark queries over full tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultloom.functions.dates import (
    day_start,
    month_diff,
    rebase_timestamp,
    shift_months,
    timestamp_literal,
)
from vaultloom.functions.numbers import exact_ratio
from vaultloom.jobs.members import (
    ARCHIVE_DIALECT,
    ARCHIVE_END,
    FIRST_REBASED_YEAR,
    UNKNOWN_TYPE,
)
from vaultloom.network.checks import NETWORK_LAUNCH_DATE
from vaultloom.network.facts import GROUP_USER_KEYS
from vaultloom.network.tables import MEMBER_DIALOGS
from vaultloom.operators.joins import skew_lookup_join, keep_known, keep_unknown
from vaultloom.operators.ranking import top_k
from vaultloom.plans.extract import RUN_TIME, Extract
from vaultloom.sources.delimited import parse_records
from vaultloom.sources.records import read_records

KNOWN_EVENTS = ("create", "add", "leave", "message")
RETENTION_YEARS = 3


def user_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a user directory for sharing with partners, excluding age and registration time."""
    users = Extract(spark, data_dir)["social_users"]
    return users.select(
        F.col("id").alias("user_id"),
        "chat_name",
        "country",
        F.lit("network").alias("origin"),
    )


def implausible_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user rows with an out-of-range age or registration time, or an empty chat name."""
    age = F.col("age")
    registered_at = F.col("registration_dt")
    in_date_range = (registered_at >= timestamp_literal(NETWORK_LAUNCH_DATE)) & (
        registered_at <= timestamp_literal(RUN_TIME)
    )
    users = Extract(spark, data_dir)["social_users"]
    return users.filter(
        (age < 0) | (age >= 120) | ~in_date_range | (F.col("chat_name") == "")
    )


def users_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count user rows by the age bands used in advertising rules."""
    age = F.col("age")
    band = (
        F.when(age >= 65, "senior")
        .when(age >= 18, "adult")
        .when(age >= 0, "minor")
        .otherwise("unknown")
    )
    return (
        Extract(spark, data_dir)["social_users"]
        .groupBy(band.alias("age_band"))
        .agg(F.count("*").alias("users"))
    )


def registrations_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by year of first registration."""
    by_year = _get_registration_times(Extract(spark, data_dir)).groupBy(
        F.year("registered_at").alias("registration_year")
    )
    return by_year.agg(F.count("*").alias("users"))


def users_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by calendar months since registration."""
    tenure = month_diff(F.col("registered_at"), timestamp_literal(RUN_TIME)).alias(
        "tenure_months"
    )
    return (
        _get_registration_times(Extract(spark, data_dir))
        .groupBy(tenure)
        .agg(F.count("*").alias("users"))
    )


def monthly_anniversaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's monthly registration anniversary in the month of the run."""
    registered_at = F.col("registered_at")
    anniversary = shift_months(
        registered_at, month_diff(registered_at, timestamp_literal(RUN_TIME))
    )
    return _get_registration_times(Extract(spark, data_dir)).withColumn(
        "anniversary", anniversary
    )


def _get_registration_times(extract: Extract) -> DataFrame:
    by_user = extract["social_users"].groupBy(F.col("id").alias("user_id"))
    return by_user.agg(F.min("registration_dt").alias("registered_at"))


def groups_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all group rows sorted by registration time, oldest first and nulls last."""
    groups = Extract(spark, data_dir)["social_groups"].select(
        "id", "group_name", "registration_dt"
    )
    return groups.orderBy(F.asc_nulls_last("registration_dt"), "id")


def groups_without_admin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return group rows whose admin is null or not a known user."""
    extract = Extract(spark, data_dir)
    return keep_unknown(
        extract["social_groups"], "admin_id", extract["social_users"], "id"
    )


def traffic_of_oldest_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count message rows in each of the ten oldest groups."""
    extract = Extract(spark, data_dir)
    return spark.sql(
        """
        WITH oldest AS (
            SELECT id AS group_id FROM {groups} GROUP BY id ORDER BY min(registration_dt) NULLS LAST, id LIMIT 10
        ), traffic AS (
            SELECT message_group AS group_id, count(*) AS messages FROM {dialogs} GROUP BY message_group
        )
        SELECT group_id, coalesce(messages, 0) AS messages FROM oldest LEFT JOIN traffic USING (group_id)
        """,
        groups=extract["social_groups"],
        dialogs=extract["dialogs"],
    )


def distinct_log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the membership log to remove redelivered events."""
    return Extract(spark, data_dir)["group_log"].distinct()


def unrecognised_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return log rows with an event type that no mart recognises, excluding null events."""
    return Extract(spark, data_dir)["group_log"].filter(
        ~F.col("event").isin(*KNOWN_EVENTS)
    )


def events_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log rows by group and event type."""
    return (
        Extract(spark, data_dir)["group_log"]
        .groupBy("group_id", "event")
        .agg(F.count("*").alias("log_rows"))
    )


def events_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log rows per calendar day."""
    by_day = Extract(spark, data_dir)["group_log"].groupBy(
        day_start(F.col("event_datetime")).alias("day_start")
    )
    return by_day.agg(F.count("*").alias("log_rows"))


def first_active_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten groups with the earliest first event, with their log row counts."""
    by_group = (
        Extract(spark, data_dir)["group_log"]
        .filter(F.col("group_id").isNotNull())
        .groupBy("group_id")
    )
    totals = by_group.agg(
        F.count("*").alias("log_rows"), F.min("event_datetime").alias("first_event")
    )
    return top_k(totals, 10, F.asc_nulls_last("first_event"), "group_id").drop(
        "first_event"
    )


def churn_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each group's ratio of leave events to add events, or null if it has no adds."""
    adds, leaves = (F.count_if(F.col("event") == event) for event in ("add", "leave"))
    by_group = Extract(spark, data_dir)["group_log"].groupBy("group_id")
    return by_group.agg(
        adds.alias("adds"),
        leaves.alias("leaves"),
        (leaves / F.nullif(adds, F.lit(0))).alias("churn"),
    )


def invited_share_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each group's add events that have an inviter, exact to 18 decimal places."""
    by_group = Extract(spark, data_dir).network.adds().groupBy("group_id")
    counts = by_group.agg(
        F.count("*").alias("adds"), F.count("user_id_from").alias("invited")
    )
    return counts.withColumn(
        "invited_share", exact_ratio(F.col("invited"), F.col("adds"))
    )


def activity_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union registrations, membership events and sent messages into a user activity timeline."""
    network = Extract(spark, data_dir).network
    return (
        network.group_log.selectExpr(
            "user_id", "event AS activity", "event_datetime AS happened_at"
        )
        .union(network.users.select("id", F.lit("register"), "registration_dt"))
        .union(network.dialogs.select("message_from", F.lit("send"), "message_ts"))
    )


def message_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count message rows and the non-null values in each column."""
    dialogs = Extract(spark, data_dir)["dialogs"]
    non_null_counts = [
        F.count(column).alias(f"with_{column}") for column in dialogs.columns
    ]
    return dialogs.agg(F.count("*").alias("row_count"), *non_null_counts)


def anonymous_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return group messages with a null sender, which are excluded from conversion metrics."""
    dialogs = Extract(spark, data_dir)["dialogs"]
    return dialogs.filter(
        F.col("message_group").isNotNull() & F.col("message_from").isNull()
    )


def posts_with_join_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each group message with the time its sender first joined the group, or null if they never did."""
    network = Extract(spark, data_dir).network
    return skew_lookup_join(network.posts(), network.joins(), GROUP_USER_KEYS, "left")


def future_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages dated at or after the run time, with the run time as ``checked_at``."""
    messages = Extract(spark, data_dir)["dialogs"].select("message_id", "message_ts")
    return messages.withColumn("checked_at", timestamp_literal(RUN_TIME)).filter(
        "message_ts >= checked_at"
    )


def messages_past_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages older than ``RETENTION_YEARS`` years."""
    cutoff = timestamp_literal(RUN_TIME) - F.make_ym_interval(
        years=F.lit(RETENTION_YEARS)
    )
    return (
        Extract(spark, data_dir)["dialogs"]
        .select("message_id", "message_ts")
        .filter(F.col("message_ts") < cutoff)
    )


def messages_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count message rows per calendar day."""
    by_day = Extract(spark, data_dir)["dialogs"].groupBy(
        F.col("message_ts").cast("date").alias("message_day")
    )
    return by_day.agg(F.count("*").alias("messages"))


def message_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count message rows by length in code points, to help choose a column length limit."""
    by_length = Extract(spark, data_dir)["dialogs"].groupBy(
        F.length("message").alias("code_points")
    )
    return by_length.agg(F.count("*").alias("messages"))


def members_who_wrote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return members who sent at least one message."""
    extract = Extract(spark, data_dir)
    return keep_known(
        extract["members"], "id", extract["member_dialogs"], "message_from"
    )


def increments_beside_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join incremental member records to their stored values for review before a merge."""
    extract = Extract(spark, data_dir)
    stored_members = extract["members"].toDF(
        "id", "stored_age", "stored_gender", "stored_email"
    )
    return extract["members_inc"].join(stored_members, "id", "left")


def messages_between_genders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages between known members by sender and receiver gender."""
    extract = Extract(spark, data_dir)
    genders = extract["members"].select("id", "gender")
    return (
        extract["member_dialogs"]
        .join(genders.toDF("message_from", "sender_gender"), "message_from")
        .join(genders.toDF("message_to", "receiver_gender"), "message_to")
        .groupBy("sender_gender", "receiver_gender")
        .agg(F.count("*").alias("messages"))
    )


def correspondents_per_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact count of distinct receivers per sender."""
    by_sender = Extract(spark, data_dir)["member_dialogs"].groupBy("message_from")
    return by_sender.agg(F.count_distinct("message_to").alias("correspondents"))


def member_activity_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sender's first and last message timestamps."""
    by_sender = Extract(spark, data_dir)["member_dialogs"].groupBy("message_from")
    return by_sender.agg(
        F.min("message_ts").alias("first_message_ts"),
        F.max("message_ts").alias("last_message_ts"),
    )


def latest_member_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent messages as a quick data freshness check."""
    return top_k(
        Extract(spark, data_dir)["member_dialogs"],
        10,
        F.desc("message_ts"),
        "message_id",
    )


def messages_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages by type, defaulting nulls to ``UNKNOWN_TYPE`` as the repair job does."""
    message_type = F.coalesce("message_type", F.lit(UNKNOWN_TYPE)).alias("message_type")
    return (
        Extract(spark, data_dir)["member_dialogs"]
        .groupBy(message_type)
        .agg(F.count("*").alias("messages"))
    )


def rebased_message_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the archive load's timestamp shift by returning each message's original and rebased timestamps."""
    records = read_records(
        spark,
        Extract(spark, data_dir).sandbox_files("dialogs_archive"),
        ARCHIVE_DIALECT,
    )
    messages = (
        parse_records(records, ARCHIVE_DIALECT, MEMBER_DIALOGS.fields)
        .filter("reason IS NULL")
        .select("row.*")
    )
    rebased_ts = rebase_timestamp(
        F.col("message_ts"),
        anchor=ARCHIVE_END,
        from_year=FIRST_REBASED_YEAR,
        as_of=RUN_TIME,
    )
    return messages.select("message_id", "message_ts", rebased_ts.alias("rebased_ts"))

"""Table constraints and data quality reports for an extract."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultloom.jobs.publishing import (
    publish_valid_rows,
    publish_if_valid,
    get_quarantine_table,
)
from vaultloom.network import checks
from vaultloom.network.model import NETWORK_VAULT
from vaultloom.operators.frames import add_label_columns, create_literal_df, union_all
from vaultloom.operators.joins import not_in
from vaultloom.operators.quality import (
    DataQualityError,
    Check,
    ForeignKey,
    Unique,
    count_matches,
    find_foreign_key_violations,
    find_primary_key_violations,
    value_counts,
)
from vaultloom.plans.extract import RUN_TIME, Extract
from vaultloom.session import run_concurrently
from vaultloom.sources.schema import TableSpec
from vaultloom.vault.audit import reconcile_link
from vaultloom.vault.model import VaultModel
from vaultloom.vault.stored import StoredVault

REQUIRED_COLUMNS = {
    "social_users": ("id",),
    "social_groups": ("id", "admin_id"),
    "dialogs": ("message_id", "message_ts", "message_from", "message_to"),
    "group_log": ("group_id", "user_id"),
}

PRIMARY_KEYS = (
    Unique("users_pk", "social_users", ("id",)),
    Unique("groups_pk", "social_groups", ("id",)),
    Unique("dialogs_pk", "dialogs", ("message_id",)),
    Unique("dialogs_id_ts", "dialogs", ("message_id", "message_ts")),
    Unique("members_pk", "members", ("id",)),
    Unique("members_inc_pk", "members_inc", ("id",), enabled=False),
)

MESSAGE_CONSTRAINTS = (
    Check("null_id", "dialogs", "message_id IS NOT NULL"),
    Unique("duplicate_id", "dialogs", ("message_id",)),
    Check("message_length", "dialogs", "length(message) <= 1000"),
    ForeignKey("unknown_sender", "dialogs", "message_from", "social_users"),
    ForeignKey("unknown_receiver", "dialogs", "message_to", "social_users"),
    ForeignKey("unknown_group", "dialogs", "message_group", "social_groups"),
)

FOREIGN_KEYS = (
    *[
        constraint
        for constraint in MESSAGE_CONSTRAINTS
        if isinstance(constraint, ForeignKey)
    ],
    ForeignKey("unknown_admin", "social_groups", "admin_id", "social_users"),
    ForeignKey("unknown_user", "group_log", "user_id", "social_users"),
    ForeignKey("unknown_actor", "group_log", "user_id_from", "social_users"),
    ForeignKey("unknown_group", "group_log", "group_id", "social_groups"),
    ForeignKey("unknown_sender", "member_dialogs", "message_from", "members"),
    ForeignKey("unknown_receiver", "member_dialogs", "message_to", "members"),
)

ROW_RULES = (
    Check("age_non_negative", "social_users", "age >= 0"),
    Check("chat_name_length", "social_users", "length(chat_name) <= 200"),
    Check("country_length", "social_users", "length(country) <= 200"),
    Check("group_name_length", "social_groups", "length(group_name) <= 100"),
    Check("is_private_check", "social_groups", "is_private IN (false, true)"),
    Check("message_length", "dialogs", "length(message) <= 1000"),
)

PUBLICATION_ASSERTIONS = (
    Check("no_negative_age", "social_users", "age >= 0"),
    Check(
        "no_group_before_opening",
        "social_groups",
        f"registration_dt >= TIMESTAMP_NTZ '{checks.NETWORK_LAUNCH_DATE}'",
    ),
    Check("no_message_without_id", "dialogs", "message_id IS NOT NULL"),
    Check(
        "no_future_event", "group_log", f"event_datetime < TIMESTAMP_NTZ '{RUN_TIME}'"
    ),
    Check(
        "no_recent_untyped_message",
        "member_dialogs",
        "message_type IS NOT NULL OR message_ts < DATE '2024-01-01'",
    ),
)


def key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and distinct keys in each staging table."""
    return checks.count_keys(Extract(spark, data_dir).network)


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for staged timestamps in the future or before the network launch date."""
    return checks.check_date_bounds(Extract(spark, data_dir).network, RUN_TIME)


def missing_admins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count group rows whose admin is not a known user."""
    return checks.count_missing_admins(Extract(spark, data_dir).network)


def user_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return four labelled referential integrity counts for admin, sender and receiver user IDs."""
    return checks.check_user_references(Extract(spark, data_dir).network)


def required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each required column, scanning each table once."""
    counts = union_all(
        add_label_columns(
            count_matches(
                Extract(spark, data_dir)[table],
                {column: F.isnull(column) for column in columns},
            ),
            table=table,
        )
        for table, columns in REQUIRED_COLUMNS.items()
    )
    report = counts.toDF("table_name", "column_name", "row_count", "null_rows")
    return report.withColumn("passed", F.col("null_rows") == 0)


def row_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each row-level rule, scanning each table once."""
    extract = Extract(spark, data_dir)
    rules_by_table = {}
    for rule in ROW_RULES:
        rules_by_table.setdefault(rule.table, {})[rule.name] = rule.broken()
    counts = union_all(
        count_matches(extract[table], rules) for table, rules in rules_by_table.items()
    )
    return counts.toDF("rule_name", "rows_checked", "violations")


def primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null or duplicate keys for each enabled primary key constraint."""
    extract, reports = Extract(spark, data_dir), []
    for key in PRIMARY_KEYS:
        if key.enabled:
            key_id, *other_columns = key.columns
            key_ts = (
                F.col(other_columns[0])
                if other_columns
                else F.lit(None).cast("timestamp_ntz")
            )
            violations = find_primary_key_violations(extract[key.table], key.columns)
            reports.append(
                violations.select(
                    F.lit(key.name), key_id, key_ts, "row_count", "problem"
                )
            )
    return union_all(
        report.toDF("rule_name", "key_id", "key_ts", "row_count", "problem")
        for report in reports
    )


def foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphaned foreign key values with their row counts."""
    extract = Extract(spark, data_dir)
    return union_all(
        add_label_columns(
            find_foreign_key_violations(
                extract[fk.table], fk.column, extract[fk.parent], fk.key
            ),
            child_table=fk.table,
            child_column=fk.column,
        )
        for fk in FOREIGN_KEYS
    )


def publish_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each of five tables if its assertion passes. One failed assertion does not block the other tables."""
    extract = Extract(spark, data_dir)
    warehouse = extract.new_warehouse()

    def try_publish(assertion: Check) -> tuple[int, bool, int]:
        df = extract[assertion.table]
        try:
            return (
                0,
                True,
                publish_if_valid(
                    warehouse.table(TableSpec.of(assertion.table, df)), df, [assertion]
                ),
            )
        except DataQualityError as error:
            return error.offending_rows, False, 0

    results = run_concurrently(
        spark,
        {check.table: partial(try_publish, check) for check in PUBLICATION_ASSERTIONS},
    )
    report = [(table, *result) for table, result in results.items()]
    schema = "table_name string, offending_rows bigint, published boolean, rows_published bigint"
    return create_literal_df(spark, report, schema)


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish messages that satisfy all constraints and return the quarantined rows with their rejection reasons."""
    extract = Extract(spark, data_dir)
    messages = extract["dialogs"]
    table = extract.new_warehouse().table(TableSpec.of("dialogs", messages))
    parent_tables = {name: extract[name] for name in ("social_users", "social_groups")}
    publish_valid_rows(table, messages, MESSAGE_CONSTRAINTS, parent_tables)
    return get_quarantine_table(table).read()


def reconcile_vault(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the hubs and links, reconcile source row counts, and check link-to-hub referential integrity."""
    extract = Extract(spark, data_dir)
    vault = StoredVault(extract.new_warehouse())
    sources = extract.network.tables
    vault.load(VaultModel.of(*NETWORK_VAULT.links), sources)
    return union_all(
        reconcile_link(vault, link, sources[link.source])
        for link in NETWORK_VAULT.links
    )


def absent_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run four ``NOT IN`` checks using SQL three-valued logic, where a null in the subquery excludes every row."""
    network = Extract(spark, data_dir).network
    future_users = network.users.filter(
        f"registration_dt >= TIMESTAMP_NTZ '{RUN_TIME}'"
    )
    cases = {
        "unknown_receiver": (network.dialogs, "message_to", network.users, "id"),
        "never_admin": (network.users, "id", network.groups, "admin_id"),
        "never_wrote": (
            network.users,
            "id",
            network.dialogs.filter("message_from IS NOT NULL"),
            "message_from",
        ),
        "not_future_user": (network.group_log, "user_id_from", future_users, "id"),
    }
    tasks = {
        name: partial(
            not_in,
            value_counts(df, column).toDF("tested_id", "row_count"),
            "tested_id",
            lookup_df,
            key,
        )
        for name, (df, column, lookup_df, key) in cases.items()
    }
    return union_all(
        add_label_columns(unmatched_df, case_name=name)
        for name, unmatched_df in run_concurrently(spark, tasks).items()
    )

"""All plans that can be expressed in SQL, each paired with its reference query."""

from vaultloom.plans import (
    ingest,
    ingest_sql,
    maintenance,
    maintenance_sql,
    marts,
    marts_sql,
    orders_vault,
    quality,
    quality_sql,
    reports,
    reports_sql,
    satellites,
    satellites_sql,
    streams,
    streams_sql,
    vault,
    vault_sql,
    warehouse,
    warehouse_sql,
)

PLANS_WITH_REFERENCE_SQL = [
    (warehouse.audit_two_deliveries, warehouse_sql.CONSTRAINT_AUDITS),
    (warehouse.activity_from_star, warehouse_sql.DAILY_ACTIVITY),
    (warehouse.erase_departed_users, warehouse_sql.ERASURE_COUNTS),
    (ingest.stage_all, ingest_sql.STAGING_SUMMARY),
    (ingest.staging_row_counts, ingest_sql.STAGING_ROW_COUNTS),
    (ingest.delivery_rejects, ingest_sql.DELIVERY_REJECTS),
    (ingest.load_quoted_messages, ingest_sql.STAGED_MESSAGES),
    (ingest.reload_group_log, ingest_sql.STAGED_GROUP_LOG),
    (ingest.load_with_inferred_types, ingest_sql.INFERRED_TYPES),
    (ingest.load_members, ingest_sql.LOADED_MEMBERS),
    (ingest.member_rejects, ingest_sql.MEMBER_REJECTS),
    (ingest.load_narrow_members, ingest_sql.NARROW_MEMBERS),
    (ingest.load_rebased_archive, ingest_sql.REBASED_ARCHIVE),
    (ingest.append_member_messages, ingest_sql.MESSAGES_AFTER_APPEND),
    (vault.build_vault, vault_sql.VAULT_SIZES),
    (vault.take_next_delivery, vault_sql.GROWTH_BY_NEXT_DELIVERY),
    (vault.files_to_conversion_mart, vault_sql.CONVERSION_FROM_FILES),
    (vault.refresh_links, vault_sql.REFRESHED_LINKS),
    (vault.refresh_links_and_events, vault_sql.GROWTH_BY_REFRESH),
    (vault.retry_quarantined_events, vault_sql.RECOVERED_EVENTS),
    (orders_vault.build_orders_vault, vault_sql.ORDERS_VAULT_SIZES),
    (vault.hub_users, vault_sql.HUB_USERS),
    (vault.hub_groups, vault_sql.HUB_GROUPS),
    (vault.hub_dialogs, vault_sql.HUB_DIALOGS),
    (vault.hub_dialogs_guarded, vault_sql.HUB_DIALOGS_GUARDED),
    (vault.link_user_message, vault_sql.LINK_USER_MESSAGE),
    (vault.link_groups_dialogs, vault_sql.LINK_GROUPS_DIALOGS),
    (vault.link_admins, vault_sql.LINK_ADMINS),
    (vault.link_user_group_activity, vault_sql.LINK_USER_GROUP_ACTIVITY),
    (vault.hash_keys, vault_sql.HASH_KEYS),
    (satellites.admins, satellites_sql.ADMINS),
    (satellites.group_name, satellites_sql.GROUP_NAME),
    (satellites.group_private_status, satellites_sql.GROUP_PRIVATE_STATUS),
    (satellites.dialog_info, satellites_sql.DIALOG_INFO),
    (satellites.user_socdem, satellites_sql.USER_SOCDEM),
    (satellites.user_chatinfo, satellites_sql.USER_CHATINFO),
    (satellites.auth_history, satellites_sql.AUTH_HISTORY),
    (satellites.auth_history_distinct, satellites_sql.AUTH_HISTORY_DISTINCT),
    (satellites.user_socdem_history, satellites_sql.USER_SOCDEM_HISTORY),
    (quality.key_counts, quality_sql.KEY_COUNTS),
    (quality.date_bounds, quality_sql.DATE_BOUNDS),
    (quality.missing_admins, quality_sql.MISSING_ADMINS),
    (quality.user_mentions, quality_sql.USER_REFERENCE_COUNTS),
    (quality.required_columns, quality_sql.REQUIRED_COLUMNS),
    (quality.primary_keys, quality_sql.PRIMARY_KEYS),
    (quality.foreign_keys, quality_sql.FOREIGN_KEYS),
    (quality.row_rules, quality_sql.ROW_RULES),
    (quality.publish_gate, quality_sql.PUBLISH_GATE),
    (quality.quarantine_messages, quality_sql.QUARANTINED_MESSAGES),
    (quality.reconcile_vault, quality_sql.VAULT_RECONCILIATION),
    (quality.absent_ids, quality_sql.ABSENT_IDS),
    (maintenance.merge_members, maintenance_sql.MERGED_MEMBERS),
    (maintenance.preview_null_safe_merge, maintenance_sql.NULL_SAFE_CHANGES),
    (maintenance.merge_member_backlog, maintenance_sql.MEMBERS_AFTER_BACKLOG),
    (maintenance.look_up_members, maintenance_sql.SPOT_CHECKED_MEMBERS),
    (maintenance.clone_reachable_members, maintenance_sql.MEMBERS_WITH_EMAIL),
    (maintenance.backfill_message_type, maintenance_sql.BACKFILLED_MESSAGES),
    (maintenance.swap_recent_days, maintenance_sql.SWAPPED_TABLES),
    (maintenance.store_by_day, maintenance_sql.DAY_PARTITIONS),
    (maintenance.store_in_calendar_tiers, maintenance_sql.TIER_PARTITIONS),
    (maintenance.roll_over_log_tiers, maintenance_sql.ROLLED_OVER_PARTITIONS),
    (marts.group_conversion, marts_sql.GROUP_CONVERSION),
    (marts.event_conversion, marts_sql.EVENT_CONVERSION),
    (marts.group_joiners, marts_sql.GROUP_JOINERS),
    (marts.group_inviters, marts_sql.GROUP_INVITERS),
    (marts.group_writers, marts_sql.GROUP_WRITERS),
    (marts.conversion_all_groups, marts_sql.CONVERSION_ALL_GROUPS),
    (marts.group_profile, marts_sql.GROUP_PROFILE),
    (marts.conversion_after_join, marts_sql.CONVERSION_AFTER_JOIN),
    (marts.conversion_by_audience, marts_sql.CONVERSION_BY_AUDIENCE),
    (marts.join_cohorts, marts_sql.JOIN_COHORTS),
    (marts.inviter_yield, marts_sql.INVITER_YIELD),
    (marts.group_size_daily, marts_sql.GROUP_SIZE_DAILY),
    (marts.group_overlap, marts_sql.GROUP_OVERLAP),
    (marts.messages_by_demographic, marts_sql.MESSAGES_BY_DEMOGRAPHIC),
    (marts.membership_periods, marts_sql.MEMBERSHIP_PERIODS),
    (marts.silent_members, marts_sql.SILENT_MEMBERS),
    (marts.messages_by_membership_state, marts_sql.MESSAGES_BY_MEMBERSHIP_STATE),
    (marts.similar_groups, marts_sql.SIMILAR_GROUPS),
    (streams.stage_log_files, streams_sql.LANDED_LOG),
    (streams.load_events, streams_sql.DISTINCT_EVENTS),
    (streams.load_messages, streams_sql.LINKS_PER_MESSAGE),
    (streams.upsert_members, streams_sql.LATEST_MEMBER_VERSIONS),
    (streams.track_memberships, streams_sql.MEMBERSHIPS),
    (streams.count_half_hours, streams_sql.HALF_HOURLY_ACTIVITY),
    (streams.track_conversion, streams_sql.CURRENT_CONVERSION),
    (streams.attribute_messages, streams_sql.ATTRIBUTED_MESSAGES),
    (reports.user_directory, reports_sql.USER_DIRECTORY),
    (reports.implausible_users, reports_sql.IMPLAUSIBLE_USERS),
    (reports.anonymous_posts, reports_sql.ANONYMOUS_POSTS),
    (reports.unrecognised_events, reports_sql.UNRECOGNISED_EVENTS),
    (reports.traffic_of_oldest_groups, reports_sql.TRAFFIC_OF_OLDEST_GROUPS),
    (reports.messages_between_genders, reports_sql.MESSAGES_BETWEEN_GENDERS),
    (reports.increments_beside_members, reports_sql.INCREMENTS_WITH_STORED_VALUES),
    (reports.posts_with_join_time, reports_sql.POSTS_WITH_JOIN_TIME),
    (reports.members_who_wrote, reports_sql.MEMBERS_WHO_WROTE),
    (reports.groups_without_admin, reports_sql.GROUPS_WITHOUT_ADMIN),
    (reports.message_completeness, reports_sql.MESSAGE_COMPLETENESS),
    (reports.correspondents_per_member, reports_sql.CORRESPONDENTS_PER_MEMBER),
    (reports.member_activity_spans, reports_sql.MEMBER_ACTIVITY_SPANS),
    (reports.events_per_group, reports_sql.EVENTS_PER_GROUP),
    (reports.distinct_log_events, reports_sql.DISTINCT_LOG_EVENTS),
    (reports.groups_by_age, reports_sql.GROUPS_BY_AGE),
    (reports.latest_member_messages, reports_sql.LATEST_MEMBER_MESSAGES),
    (reports.first_active_groups, reports_sql.FIRST_ACTIVE_GROUPS),
    (reports.activity_timeline, reports_sql.ACTIVITY_TIMELINE),
    (reports.rebased_message_times, reports_sql.REBASED_MESSAGE_TIMES),
    (reports.future_messages, reports_sql.FUTURE_MESSAGES),
    (reports.messages_per_day, reports_sql.MESSAGES_PER_DAY),
    (reports.users_by_tenure, reports_sql.USERS_BY_TENURE),
    (reports.monthly_anniversaries, reports_sql.MONTHLY_ANNIVERSARIES),
    (reports.registrations_per_year, reports_sql.REGISTRATIONS_PER_YEAR),
    (reports.events_per_day, reports_sql.EVENTS_PER_DAY),
    (reports.messages_past_retention, reports_sql.MESSAGES_PAST_RETENTION),
    (reports.users_by_age_band, reports_sql.USERS_BY_AGE_BAND),
    (reports.messages_per_type, reports_sql.MESSAGES_PER_TYPE),
    (reports.churn_per_group, reports_sql.CHURN_PER_GROUP),
    (reports.invited_share_per_group, reports_sql.INVITED_SHARE_PER_GROUP),
    (reports.message_lengths, reports_sql.MESSAGE_LENGTHS),
]

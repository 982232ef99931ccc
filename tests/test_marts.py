"""Tests for the data marts on small inputs with hand-computed expected results."""

from collections import Counter
from datetime import date
from decimal import Decimal

from tests.support import data_dir, get_final_plan, network, collect_row_multiset, ts
from vaultloom.marts import conversion, funnels, membership
from vaultloom.network.model import NETWORK_VAULT
from vaultloom.plans import marts, reports
from vaultloom.vault.stored import StoredVault
from vaultloom.vault.virtual import VirtualVault


def january_ts(day, time="00:00:00"):
    return ts(f"2024-01-{day:02d} {time}")


def group_row(group_id, registration_dt):
    return group_id, None, None, registration_dt, None


def event_row(group_id, user_id, event_type, event_ts=None, actor_id=None):
    return group_id, user_id, actor_id, event_type, event_ts


def group_message_row(message_id, user_id, group_id, message_ts=None):
    return message_id, message_ts, user_id, None, None, group_id


def test_conversion_matches_between_stored_and_virtual_vaults(spark, warehouse):
    joins = [(20, 1), (20, 1), (20, 2), (30, 3), (40, 4), (50, 4)]
    messages = [
        (1, 1, 20),
        (2, 1, 20),
        (3, 3, 30),
        (4, 5, 30),
        (5, 2, None),
        (6, 99, 20),
        (7, 99, 50),
    ]
    tables = network(
        spark,
        users=range(1, 6),
        groups=[group_row(10 * i, january_ts(i)) for i in range(1, 6)],
        group_log=[
            event_row(10, 1, "other"),
            event_row(20, 1, "leave"),
            *[event_row(*join, "add") for join in joins],
        ],
        dialogs=[group_message_row(*message) for message in messages],
    ).tables
    stored_vault = StoredVault(warehouse)
    stored_vault.load(NETWORK_VAULT, tables)

    expected = [
        (30, 1, 2, 2, 1),
        (20, 2, 1, Decimal("0.5"), 2),
        (50, 1, 0, 0, 3),
        (40, 1, None, None, 4),
    ]
    for vault in (stored_vault, VirtualVault(tables)):
        assert [
            tuple(row)[1:] for row in conversion.group_conversion(vault).collect()
        ] == expected
    for build_mart in (conversion.group_profile, conversion.conversion_all_groups):
        assert collect_row_multiset(build_mart(stored_vault)) == collect_row_multiset(
            build_mart(VirtualVault(tables))
        )


def test_oldest_groups_break_ties_by_id_and_sort_nulls_last(spark):
    groups = [
        group_row(1, None),
        group_row(2, january_ts(9)),
        group_row(3, january_ts(5)),
        group_row(4, january_ts(5)),
        group_row(5, january_ts(9)),
        group_row(5, january_ts(1)),
    ]
    tables = network(
        spark,
        [1],
        groups,
        group_log=[event_row(group_id, 1, "add") for group_id in range(1, 6)],
    ).tables
    assert collect_row_multiset(
        conversion.group_joiners(VirtualVault(tables), groups=2), "group_id"
    ) == Counter([(5,), (3,)])


def test_duplicate_message_id_links_all_its_senders_to_all_its_groups(spark):
    messages = [
        group_message_row(0, 1, 10),
        group_message_row(0, 2, 20),
        group_message_row(0, 3, None),
        group_message_row(None, 3, 10),
    ]
    writers_df = conversion.group_writers(
        VirtualVault(network(spark, [1, 2, 3], [10, 20], messages).tables)
    )
    assert collect_row_multiset(
        writers_df, "group_id", conversion.WRITER_COUNT_COL
    ) == Counter([(10, 3), (20, 3)])


def test_funnel_windows_are_start_inclusive_and_end_exclusive(spark):
    message_ts_by_user = {
        1: january_ts(2),
        2: january_ts(2, "23:59:59.999999"),
        3: january_ts(3),
        4: january_ts(9),
        5: january_ts(1, "23:59:59.999999"),
    }
    join_events = [
        event_row(10, user_id, "add", january_ts(2)) for user_id in message_ts_by_user
    ]
    messages = [
        group_message_row(None, user_id, 10, message_ts)
        for user_id, message_ts in message_ts_by_user.items()
    ]
    funnel_df = funnels.conversion_after_join(
        network(spark, message_ts_by_user, [10], messages, join_events)
    )
    assert collect_row_multiset(funnel_df) == Counter([(10, 5, 2, 3, 4, 0.6)])


def test_membership_follows_events_and_leave_takes_precedence_on_ties(spark):
    history = [
        (1, "leave"),
        (2, "add"),
        (3, "add"),
        (4, "leave"),
        (5, "leave"),
        (6, "leave"),
        (6, "add"),
        (8, "add"),
    ]
    events = [
        event_row(10, 1, event_type, january_ts(day)) for day, event_type in history
    ]
    messages = [
        group_message_row(1, 1, 10, message_ts)
        for message_ts in (
            ts("2023-12-31"),
            january_ts(2),
            january_ts(2),
            january_ts(6),
            january_ts(9),
        )
    ]
    tables = network(spark, [1], [10], messages, events * 2)

    periods = collect_row_multiset(
        membership.membership_periods(tables), "joined_at", "left_at"
    )
    assert periods == Counter(
        [
            (january_ts(2), january_ts(4)),
            (january_ts(6), january_ts(6)),
            (january_ts(8), None),
        ]
    )
    sizes = collect_row_multiset(
        membership.group_size_daily(tables), "event_day", "member_count"
    )
    assert sizes == Counter(
        (date(2024, 1, day), int(day in (2, 3, 8))) for day in (1, 2, 3, 4, 5, 6, 8)
    )
    states = collect_row_multiset(
        membership.messages_by_membership_state(tables), "sender_state", "messages"
    )
    assert states == Counter([("not_joined", 1), ("member", 3), ("left", 1)])


def test_conversion_mart_pushes_down_filters_and_prunes_message_column(
    spark, monkeypatch
):
    captured_dfs = []
    original_oldest = conversion._oldest
    monkeypatch.setattr(
        conversion,
        "_oldest",
        lambda *args: captured_dfs.append(original_oldest(*args)) or captured_dfs[0],
    )
    plan = get_final_plan(
        marts.group_conversion(spark, data_dir("sf0.001"))
    ) + get_final_plan(captured_dfs[0])
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert any("EqualTo(event,add)" in scan for scan in scans)
    assert any("PushedFilters" in scan and "In(message_group" in scan for scan in scans)
    assert not any("message#" in scan for scan in scans)


def test_groups_by_age_sorts_by_registration_date_then_id(spark, awkward_dir):
    groups = reports.groups_by_age(spark, awkward_dir).collect()
    sort_keys = [(row.registration_dt or ts("9999-01-01"), row.id) for row in groups]
    assert sort_keys == sorted(sort_keys)

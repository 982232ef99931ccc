"""End-to-end job tests, including reruns after failures. Deliveries and member email addresses are synthetic."""

import json
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import create_df, collect_row_multiset, ts
from vaultloom.cli import main
from vaultloom.jobs import deliveries, erasure, members, upkeep
from vaultloom.jobs.publishing import (
    publish_valid_rows,
    publish_if_valid,
    get_quarantine_table,
)
from vaultloom.network.tables import MEMBER_INCREMENTS, MEMBERS
from vaultloom.operators.quality import DataQualityError, Check
from vaultloom.sources.tables import Warehouse

DAY = "2024-04-01 00:00:00"
FILES = {
    "users": [
        "id,chat_name,registration_dt,country,age",
        f"1,a,{DAY},X,20",
        f"2,b,{DAY},Y,",
        "broken",
    ],
    "groups": [
        "id,admin_id,group_name,registration_dt,is_private",
        f"10,1,g,{DAY},true",
        f"20,9,h,{DAY},",
    ],
    "dialogs": [
        "message_id,message_ts,message_from,message_to,message,message_group",
        f'5,{DAY},1,2,"a\nb",10',
    ],
    "group_log": [
        "group_id,user_id,user_id_from,event,time",
        f"10,1,,add,{DAY}",
        f"10,2,1,add,{DAY}",
        "10,9,,add,",
    ],
}


def write_delivery(folder, files):
    for dataset, records in files.items():
        (folder / dataset).mkdir(parents=True)
        (folder / dataset / "part.csv").write_text(
            "".join(f"{record}\n" for record in records)
        )
    return str(folder)


def snapshot_warehouse(warehouse):
    return {
        name: collect_row_multiset(warehouse.read(name))
        for name in warehouse.table_names()
    }


@pytest.fixture(scope="module")
def delivery(tmp_path_factory):
    return write_delivery(tmp_path_factory.mktemp("delivery"), FILES)


@pytest.fixture(scope="module")
def undisturbed(spark, tmp_path_factory, delivery):
    warehouse = Warehouse(
        spark, str(tmp_path_factory.mktemp("undisturbed")), ts("2024-04-30 12:00:00")
    )
    row_counts = deliveries.run_warehouse(warehouse, delivery)
    tables = snapshot_warehouse(warehouse)
    assert row_counts == {name: rows.total() for name, rows in tables.items()}
    return tables


def test_full_run_builds_mart_from_source_files(undisturbed):
    assert len(undisturbed) == 31
    assert [row[1:] for row in undisturbed[deliveries.CONVERSION_MART]] == [
        (10, 2, 1, 0.5, 1)
    ]
    assert undisturbed["check_missing_admins"] == Counter([(1,)])


def test_rerun_after_failure_at_each_stage_matches_clean_run(
    warehouse, delivery, undisturbed, stopped_before
):
    for table in (
        "users_rejects",
        "h_groups",
        "l_admins",
        "s_auth_history",
        deliveries.CONVERSION_MART,
    ):
        with stopped_before(table):
            deliveries.run_warehouse(warehouse, delivery)
    deliveries.run_warehouse(warehouse, delivery)
    assert snapshot_warehouse(warehouse) == undisturbed


def test_publishing_mart_requires_loaded_vault(warehouse):
    with pytest.raises(LookupError, match="load the vault first"):
        deliveries.publish_conversion_mart(warehouse)
    assert warehouse.table_names() == []


def test_rejects_timezone_aware_run_time(warehouse):
    with pytest.raises(ValueError, match="zone"):
        warehouse.at(ts("2024-05-01 01:00:00+03:00"))


def test_refresh_appends_only_new_links_and_events(warehouse, delivery, tmp_path):
    deliveries.take_delivery(warehouse.at(ts(DAY)), delivery)
    log_dir = write_delivery(
        tmp_path / "next",
        {"group_log": [*FILES["group_log"][:2], "20,2,,leave,", "30,2,,add,", "x"]},
    )
    row_counts = deliveries.refresh_group_log(warehouse, log_dir, with_events=True)
    assert row_counts == {
        "group_log": 3,
        "group_log_rejects": 1,
        "l_user_group_activity": 1,
        "l_user_group_activity_quarantine": 1,
        "s_auth_history": 1,
    }
    first_snapshot = snapshot_warehouse(warehouse)
    deliveries.refresh_group_log(warehouse, log_dir, with_events=True)
    assert snapshot_warehouse(warehouse) == first_snapshot


def test_quarantine_retry_links_rows_for_late_arriving_user(
    warehouse, delivery, tmp_path
):
    assert deliveries.retry_quarantine(warehouse) == {}
    deliveries.take_delivery(warehouse.at(ts(DAY)), delivery)
    late_user_files = {name: records[:1] for name, records in FILES.items()} | {
        "users": ["header", "9,,,,"]
    }
    deliveries.take_delivery(
        warehouse, write_delivery(tmp_path / "next", late_user_files)
    )
    assert deliveries.retry_quarantine(warehouse) == {
        "l_admins": 1,
        "l_user_group_activity": 1,
        "s_auth_history": 1,
    }
    assert not any(deliveries.retry_quarantine(warehouse).values())

    for _ in range(2):
        deliveries.load_vault(warehouse)
        assert collect_row_multiset(
            warehouse.read("s_auth_history"), "user_id", "group_id", "event"
        ) == Counter([(9, 10, "add")])
    deliveries.take_delivery(warehouse, delivery)
    assert collect_row_multiset(warehouse.read("s_auth_history"), "user_id") == Counter(
        [(1,), (2,), (9,)]
    )


def test_quarantine_stores_each_orphan_occurrence_once(warehouse, tmp_path):
    def refresh_and_read_quarantine(name, as_of, *records):
        (tmp_path / name).mkdir(exist_ok=True)
        (tmp_path / name / "group_log.csv").write_text(
            "\r\n".join(["header", *records])
        )
        deliveries.refresh_group_log(
            warehouse.at(ts(as_of)), str(tmp_path / name / "group_log.csv")
        )
        return collect_row_multiset(
            warehouse.read("l_user_group_activity_quarantine"), "user_id"
        )

    assert refresh_and_read_quarantine("first", DAY, "10,7,,add,", "10,7,,add,") == {
        (7,): 2
    }
    assert refresh_and_read_quarantine("second", DAY, "10,8,,add,", "10,,,add,") == {
        (7,): 2,
        (8,): 1,
        (None,): 1,
    }
    assert refresh_and_read_quarantine(
        "second", "2024-04-02", "10,8,,add,", "10,,,add,"
    ) == {(7,): 2, (8,): 1, (None,): 1}
    assert refresh_and_read_quarantine("first", "2024-04-03", *["10,7,,add,"] * 3) == {
        (7,): 3,
        (8,): 1,
        (None,): 1,
    }
    assert (
        upkeep.roll_over_tables(warehouse.at(ts("2024-08-01")))[
            "l_user_group_activity_quarantine"
        ]
        == 5
    )
    assert len(warehouse.version("l_user_group_activity_quarantine").folders) == 1


def test_full_run_records_constraint_violations(undisturbed):
    violations = {
        (*row[1:5], json.loads(row[5])[row[3]])
        for row in undisturbed["constraint_violations"]
    }
    assert violations == {
        ("groups", "unknown_admin", "admin_id", "foreign_key", 9),
        ("group_log", "unknown_user", "user_id", "foreign_key", 9),
    }
    assert Counter(row[-2:] for row in undisturbed["constraint_audits"]) == {
        (0, True): 14,
        (1, False): 2,
    }


def test_staging_flat_files_matches_staging_folders(
    spark, warehouse, undisturbed, tmp_path, monkeypatch
):
    monkeypatch.setattr("vaultloom.cli.build_session", lambda cores: spark)
    for (name, records), line_ending in zip(
        FILES.items(), ["\r\n", "\n", "\r\n", "\r\n"]
    ):
        (tmp_path / f"{name}.csv").write_text(
            line_ending.join(records).replace(",", ";" if name == "users" else ",")
        )
    main(
        [
            "--warehouse",
            warehouse.root,
            "stage",
            str(tmp_path),
            "--delimiter",
            "users=;",
        ]
    )
    assert all(
        collect_row_multiset(warehouse.read(name)) == undisturbed[name]
        for name in FILES
    )
    assert collect_row_multiset(warehouse.read("users_rejects")) == Counter(
        [("users.csv", "broken", "field_count")]
    )


def test_erasure_resumes_after_failure_and_purges_copies_from_same_run(
    spark, warehouse, delivery, stopped_before
):
    deliveries.take_delivery(warehouse, delivery)
    first_user_df, second_user_df = (
        create_df(spark, [(user_id,), (None,)], "user_id bigint") for user_id in (1, 2)
    )
    with stopped_before("l_admins"):
        erasure.erase_users(warehouse, first_user_df)
    assert erasure.erase_users(warehouse, first_user_df).folders_to_delete == []

    assert collect_row_multiset(
        warehouse.read("s_dialog_info"), "message_id", "message", "message_to"
    ) == {(5, None, 2): 1}
    assert collect_row_multiset(
        warehouse.read("s_auth_history"), "user_id", "user_id_from"
    ) == {(2, None): 1}
    vault_files = Path(warehouse.root, "data").glob("load_folder=[hls]_*/**/*.parquet")
    rows = [
        row for file in vault_files for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert rows and all(
        row.get(name) != 1
        for row in rows
        for name in ("user_id", "user_id_from", "message_from")
    )

    later_result = erasure.erase_users(Warehouse(spark, warehouse.root), second_user_df)
    assert later_result.tables[-1] == ("h_users", 1, 1, 0, 0)
    assert later_result.folders_to_delete and all(
        Path(folder).exists() for folder in later_result.folders_to_delete
    )


def test_each_message_source_is_appended_once_per_run(warehouse, tmp_path):
    sandbox = write_delivery(
        tmp_path / "sandbox", {"a": [f"1,{DAY},1,1,hi,"], "b": [f"2,{DAY},1,1,ho,"]}
    )
    assert [
        members.append_messages(warehouse, f"{sandbox}/{name}")["member_dialogs"]
        for name in "aba"
    ] == [1, 1, 0]


def test_cli_runs_jobs_and_reports_row_counts(
    spark, warehouse, delivery, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr("vaultloom.cli.build_session", lambda cores: spark)

    def run_cli(*args, as_of=DAY):
        main(["--warehouse", warehouse.root, "--as-of", as_of, *args])
        return json.loads(capsys.readouterr().out)

    assert run_cli("stage", delivery)["users_rejects"] == 1
    assert run_cli(
        "sql", "SELECT id FROM users WHERE age IS NULL", "--into", "ageless"
    ) == {"ageless": 1}
    assert run_cli("record-history") == {"s_user_socdem_history": 2}
    with pytest.raises(DataQualityError):
        run_cli("load-vault", "--strict")
    assert run_cli("watch-log", f"{delivery}/group_log", "--link") == {"batches": 1}
    assert collect_row_multiset(
        warehouse.read("l_user_group_activity"), "user_id", "group_id"
    ) == Counter([(1, 10), (2, 10)])
    rewritten_counts = {
        "groups": 2,
        "dialogs": 1,
        "group_log": 2,
        "h_users": 2,
        "h_groups": 2,
        "h_dialogs": 1,
    }
    assert run_cli("roll-over", as_of="2024-08-01") == rewritten_counts | {
        "s_user_socdem_history": 2
    }

    sandbox = write_delivery(
        tmp_path / "sandbox",
        {"members": ["1,20,F,a@example.org"], "messages": [f"1,{DAY},1,1,hi,"]},
    )
    create_df(
        spark, [(1, None, "F", "a@example.org", 1)], MEMBER_INCREMENTS.ddl
    ).write.parquet(f"{sandbox}/increment")
    assert run_cli("load-members", f"{sandbox}/members")["members"] == 1
    assert (
        run_cli("merge-members", f"{sandbox}/increment")["members_merge_changes"] == 0
    )
    assert (
        run_cli("merge-backlog", f"{sandbox}/increment")["members_backlog_changes"] == 1
    )
    assert [
        run_cli("append-messages", f"{sandbox}/messages")["member_dialogs"]
        for _ in range(2)
    ] == [1, 0]
    assert run_cli("backfill-types") == {"member_dialogs": 1}
    assert run_cli("retired-folders") == []


EXISTING_ROWS = [
    (1, 20, "F", "a"),
    (2, None, "M", "b"),
    (3, 30, "F", "c"),
    (4, 40, "M", "d"),
    (5, 50, "F", "e"),
]


@pytest.fixture
def stored_members(spark, warehouse):
    table = warehouse.table(MEMBERS)
    table.replace(create_df(spark, EXISTING_ROWS, MEMBERS.ddl))
    return table


@pytest.mark.parametrize(
    ("null_safe", "second"), [(False, EXISTING_ROWS[1]), (True, (2, 25, "M", "b"))]
)
def test_merge_upserts_rows_and_quarantines_conflicts(
    spark, warehouse, stored_members, stopped_before, null_safe, second
):
    conflicts = [
        (4, 41, "M", "d"),
        (4, 41, "M", "d"),
        (4, None, "M", "d"),
        (7, 1, None, None),
        (7, 2, None, None),
    ]
    changes = [(1, 20, "f", None), (6, None, None, None)]
    increment_df = create_df(
        spark,
        [*changes, changes[1], (2, 25, "M", "b"), EXISTING_ROWS[2], *conflicts],
        MEMBERS.ddl,
    )

    with stopped_before("members"):
        members.merge_members(warehouse, increment_df, null_safe=null_safe)
    assert collect_row_multiset(stored_members.read()) == Counter(EXISTING_ROWS)

    members.merge_members(warehouse, increment_df, null_safe=null_safe)
    assert collect_row_multiset(stored_members.read()) == Counter(
        [*changes, second, *EXISTING_ROWS[2:]]
    )
    assert collect_row_multiset(
        warehouse.read(members.MERGE_CONFLICTS.name)
    ) == Counter(conflicts)

    merged_version = stored_members.version()
    members.merge_members(warehouse, increment_df, null_safe=null_safe)
    assert stored_members.version() == merged_version
    assert set(
        collect_row_multiset(warehouse.read(members.MERGE_CHANGES.name), "id")
    ) == {(1,), (6,), *[(2,)] * null_safe}


def test_backlog_retry_with_new_batches_applies_each_batch_once(
    spark, warehouse, stored_members, stopped_before
):
    initial_rows = [
        (1, None, "F", "a", 1),
        (1, 20, "F", "a", 2),
        (2, 1, "M", "b", 2),
        (2, 2, "M", "b", 2),
    ]
    new_rows = [(1, 20, "F", "a", 3), (2, 3, "M", "b", 3), (6, None, None, None, 3)]
    with stopped_before("members"):
        members.merge_member_backlog(
            warehouse, create_df(spark, initial_rows, MEMBER_INCREMENTS.ddl)
        )
    members.merge_member_backlog(
        warehouse, create_df(spark, initial_rows + new_rows, MEMBER_INCREMENTS.ddl)
    )

    assert collect_row_multiset(stored_members.read()) == Counter(
        [EXISTING_ROWS[0], (2, 3, "M", "b"), *EXISTING_ROWS[2:], (6, None, None, None)]
    )
    changes_df = warehouse.read(members.BACKLOG_CHANGES.name)
    assert collect_row_multiset(changes_df, "id", "batch_no") == Counter(
        [(1, 1), (1, 2), (2, 3), (6, 3)]
    )
    assert collect_row_multiset(
        warehouse.read(members.BACKLOG_CONFLICTS.name)
    ) == Counter(initial_rows[2:])
    assert (
        members.merge_member_backlog(
            warehouse, create_df(spark, initial_rows + new_rows, MEMBER_INCREMENTS.ddl)
        )
        == {}
    )


def test_backlog_merge_handles_late_arriving_rows_from_earlier_batches(
    spark, warehouse, stored_members
):
    initial_rows = [(1, 20, "F", "a", 3), (2, 5, "M", "b", 2), (8, 1, None, None, 2)]
    late_rows = [
        (1, 21, "F", "a", 1),
        (2, 6, "M", "b", 2),
        (3, 31, "F", "c", 2),
        (8, 2, None, None, 2),
        (9, 1, "M", "i", 1),
    ]
    for rows in (initial_rows, late_rows):
        members.merge_member_backlog(
            warehouse, create_df(spark, rows, MEMBER_INCREMENTS.ddl)
        )
    assert collect_row_multiset(stored_members.read()) == Counter(
        [*EXISTING_ROWS[:2], (3, 31, "F", "c"), *EXISTING_ROWS[3:], (9, 1, "M", "i")]
    )
    changes_df = warehouse.read(members.BACKLOG_CHANGES.name)
    assert collect_row_multiset(changes_df, "id", "batch_no") == Counter(
        [(1, 1), (1, 3), (3, 2), (9, 1)]
    )
    assert collect_row_multiset(
        warehouse.read(members.BACKLOG_CONFLICTS.name), "id"
    ) == {(2,): 2, (8,): 2}


def test_failed_check_reports_its_name_and_leaves_target_unchanged(
    spark, stored_members
):
    adult_check = Check("only_adults", "members", "age >= 18")
    with pytest.raises(DataQualityError, match="only_adults is broken by 2 rows"):
        publish_if_valid(
            stored_members,
            create_df(spark, [(9, 5, None, None)] * 2, MEMBERS.ddl),
            [adult_check],
        )
    assert collect_row_multiset(stored_members.read()) == Counter(EXISTING_ROWS)
    assert (
        publish_if_valid(
            stored_members,
            create_df(spark, [(9, None, None, None)], MEMBERS.ddl),
            [adult_check],
        )
        == 1
    )


def test_publish_splits_input_into_valid_and_quarantined_rows(stored_members):
    publish_valid_rows(
        stored_members,
        stored_members.read(),
        [Check("young", "members", "age < 40")],
        {},
    )
    assert collect_row_multiset(stored_members.read()) == Counter(EXISTING_ROWS[:3])
    assert collect_row_multiset(get_quarantine_table(stored_members).read()) == Counter(
        (*row, "young") for row in EXISTING_ROWS[3:]
    )

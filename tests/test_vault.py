"""Tests for the generic vault loaders, using a small model of airports and flights with string business keys."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.support import create_df, collect_row_multiset, ts
from vaultloom.operators.quality import DataQualityError
from vaultloom.vault import history
from vaultloom.vault.audit import find_dangling_references, reconcile_link
from vaultloom.vault.model import (
    Attribute,
    Hub,
    Link,
    OrphanPolicy,
    Satellite,
    LinkSide,
    VaultModel,
)
from vaultloom.vault.stored import StoredVault
from vaultloom.vault.virtual import VirtualVault

PORT = Hub(
    "h_port",
    "hk_port",
    "ports",
    Attribute("port", "string", source="code"),
    (Attribute("opened", "int"),),
)
ROUTE = Link(
    "l_route",
    "hk_route",
    "flights",
    (LinkSide(PORT, "a", "from"), LinkSide(PORT, "b", "to")),
    OrphanPolicy.QUARANTINE,
)
CITY = Satellite("s_city", PORT, (Attribute("city", "string"),))
FLIGHT = Satellite("s_flight", ROUTE, (Attribute("seats", "int"),))
SINCE = Satellite(
    "s_since",
    ROUTE,
    (Attribute("since", "int", "opened + 1"),),
    from_hub=PORT,
    key_name="hk_since",
)
MODEL = VaultModel.of(
    CITY, FLIGHT, SINCE, replace(FLIGHT, name="s_flight_distinct", distinct=True)
)

EARLIER = ts("2024-01-01")
NOW = ts("2024-04-30 12:00:00")
PORTS = [
    ("A", 5, "x"),
    ("A", 3, "y"),
    ("A", None, "y"),
    ("B", None, None),
    (None, 1, "z"),
]
FLIGHTS = [
    ("A", "B", 1),
    ("A", "B", 1),
    ("B", "A", None),
    ("A", "C", 2),
    (None, "B", 3),
]


def sources(spark, ports=PORTS, flights=FLIGHTS):
    return {
        "ports": create_df(spark, ports, "code string, opened int, city string"),
        "flights": create_df(spark, flights, "a string, b string, seats int"),
    }


@pytest.fixture
def vault(warehouse):
    return StoredVault(warehouse)


def test_initial_load_matches_virtual_vault(spark, vault):
    rows_written = vault.load(MODEL, sources(spark))
    assert rows_written == {
        "h_port": 2,
        "l_route": 2,
        "s_city": 4,
        "s_flight": 3,
        "s_since": 2,
        "s_flight_distinct": 2,
        "l_route_quarantine": 2,
    }
    assert collect_row_multiset(vault.read(PORT), "port", "opened") == Counter(
        [("A", 3), ("B", None)]
    )
    assert collect_row_multiset(vault.read(SINCE), "from_port", "since") == Counter(
        [("A", 4), ("B", None)]
    )
    assert collect_row_multiset(vault.quarantined(ROUTE)) == Counter(
        [
            ("A", "C", 2, "unknown_to_port", NOW, "s3"),
            (None, "B", 3, "null_from_port", NOW, "s3"),
        ]
    )
    for entity in MODEL.entities:
        columns = entity.spec.columns[:-2]
        assert collect_row_multiset(
            vault.read(entity), *columns
        ) == collect_row_multiset(VirtualVault(sources(spark)).read(entity), *columns)


@pytest.mark.parametrize("as_if_large", [False, True])
def test_incremental_load_inserts_new_keys_and_retains_keys_missing_from_source(
    spark, warehouse, vault, monkeypatch, as_if_large
):
    if as_if_large:
        monkeypatch.setattr("vaultloom.operators.narrowing._MIN_STORED_BYTES", 0)
        monkeypatch.setattr("vaultloom.operators.narrowing._MIN_SIZE_RATIO", 0)
    StoredVault(warehouse.at(EARLIER)).load(MODEL, sources(spark))
    vault.load(
        MODEL,
        sources(
            spark, [("A", 1, "new"), ("C", 9, "c")], [("A", "B", 7), ("B", "C", 8)]
        ),
    )

    assert collect_row_multiset(
        vault.read(PORT), "port", "opened", "load_dt"
    ) == Counter([("A", 3, EARLIER), ("B", None, EARLIER), ("C", 9, NOW)])
    assert collect_row_multiset(
        vault.read(ROUTE), "from_port", "to_port", "load_dt"
    ) == Counter([("A", "B", EARLIER), ("B", "A", EARLIER), ("B", "C", NOW)])
    assert collect_row_multiset(vault.read(CITY), "port", "city") == Counter(
        [("A", "new"), ("B", None), ("C", "c")]
    )
    assert collect_row_multiset(vault.read(FLIGHT), "seats") == Counter([(7,), (8,)])
    assert len(vault.table(PORT).version().folders) == 2


def test_hubs_outside_model_are_looked_up_but_not_loaded(spark, vault):
    vault.load(VaultModel.of(PORT), sources(spark))
    vault.load(
        VaultModel(satellites=(CITY,)), sources(spark, [("A", 1, "a"), ("C", 1, "c")])
    )
    assert collect_row_multiset(vault.read(CITY), "port", "city") == Counter(
        [("A", "a"), ("B", None)]
    )


def test_satellite_only_load_quarantines_rows_without_parent_link(
    spark, warehouse, vault
):
    StoredVault(warehouse.at(EARLIER)).load(
        VaultModel.of(ROUTE), sources(spark, flights=FLIGHTS[:1])
    )
    assert (
        vault.load(
            VaultModel(satellites=(FLIGHT,)), sources(spark, flights=FLIGHTS[:3])
        )["s_flight"]
        == 2
    )
    assert collect_row_multiset(
        vault.quarantined(ROUTE), "a", "b", "reasons"
    ) == Counter([("B", "A", "no_link")])


@pytest.mark.parametrize("orphan", [("A", "C", 1), ("A", None, 1)])
def test_strict_link_fails_on_orphan_and_writes_nothing(
    spark, warehouse, vault, orphan
):
    with pytest.raises(DataQualityError, match="l_route_has_no_orphans"):
        vault.load(MODEL.strict(), sources(spark, flights=[("A", "B", 1), orphan]))
    assert warehouse.table_names() == ["h_port"]
    assert (
        vault.load(
            VaultModel.of(ROUTE).strict(), sources(spark, flights=[("A", "B", 1)])
        )["l_route"]
        == 1
    )


def test_hash_collisions_drop_no_rows_and_are_reported_by_audit(
    spark, warehouse, vault, monkeypatch
):
    monkeypatch.setattr(
        "vaultloom.vault.rows.hash_key", lambda *args, **kwargs: F.lit(0)
    )
    StoredVault(warehouse.at(EARLIER)).load(
        VaultModel.of(ROUTE), sources(spark, PORTS[:1], [])
    )
    rows_written = vault.load(VaultModel.of(ROUTE), sources(spark))
    assert (rows_written["h_port"], rows_written["l_route"]) == (1, 2)
    assert (
        reconcile_link(vault, ROUTE, sources(spark)["flights"]).first().key_collisions
        == 1
    )


def test_audit_reconciles_all_source_rows_and_finds_dangling_links(spark, vault):
    vault.load(VaultModel.of(ROUTE), sources(spark))
    assert tuple(reconcile_link(vault, ROUTE, sources(spark)["flights"]).first()) == (
        "l_route",
        5,
        1,
        1,
        1,
        2,
        0,
        0,
    )
    vault.rebuild_hub(PORT, sources(spark, PORTS[:1])["ports"])
    assert (
        reconcile_link(vault, ROUTE, sources(spark)["flights"]).first().dangling_links
        == 2
    )


def test_dangling_reference_check_scales_task_count_with_row_count(
    spark, vault, monkeypatch
):
    monkeypatch.setattr("vaultloom.operators.frames._TASK_ROWS", 50, raising=False)
    ports = [(f"P{n}", n, "x") for n in range(300)]
    flights = [("P0", code, seats) for code, _, _ in ports for seats in (1, 2)]
    model = VaultModel.of(PORT, ROUTE, FLIGHT)
    vault.load(model, sources(spark, ports, flights))
    vault.rebuild_hub(PORT, sources(spark, ports[200:])["ports"])

    dangling_df = find_dangling_references(vault, model)
    assert collect_row_multiset(dangling_df) == {("l_route", "h_port"): 1 + 200}
    assert (
        max(collect_row_multiset(dangling_df.select(F.spark_partition_id())).values())
        <= 50
    )


def test_history_appends_versions_only_for_new_or_changed_rows(spark, warehouse, vault):
    def create_snapshot(**cities):
        return sources(spark, [(code, None, city) for code, city in cities.items()])[
            "ports"
        ]

    initial_df = create_snapshot(A="same", B=None, C="unset", D=None, E="gone")
    updated_df = create_snapshot(A="same", B="set", C=None, D=None, F=None)
    history.append_changes(StoredVault(warehouse.at(EARLIER)), CITY, initial_df)
    assert history.append_changes(vault, CITY, updated_df) == 3
    assert (
        history.append_changes(
            StoredVault(warehouse.at(ts("2024-05-01"))), CITY, updated_df
        )
        == 0
    )
    closed_versions_df = history.read_version_history(vault, CITY).filter(
        "load_end_dt IS NOT NULL"
    )
    assert collect_row_multiset(
        closed_versions_df, "port", "city", "load_end_dt"
    ) == Counter([("B", None, NOW), ("C", "unset", NOW)])
    with pytest.raises(ValueError, match="later than"):
        history.append_changes(vault, CITY, updated_df)


def test_model_rejects_duplicate_column_and_table_names():
    with pytest.raises(ValueError, match="columns of l_route"):
        VaultModel.of(replace(ROUTE, sides=(LinkSide(PORT, "a"), LinkSide(PORT, "b"))))
    with pytest.raises(ValueError, match="tables"):
        VaultModel.of(CITY, replace(FLIGHT, name="s_city"))

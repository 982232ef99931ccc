"""An example Data Vault over customers, orders and parts that shows how to model other source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultloom.plans.extract import Extract
from vaultloom.vault.audit import table_sizes
from vaultloom.vault.model import Attribute, Hub, Link, Satellite, LinkSide, VaultModel
from vaultloom.vault.stored import StoredVault

CUSTOMER = Hub(
    "h_customer",
    "hk_customer",
    "customer",
    Attribute("customer_id", "bigint", source="c_custkey"),
)
ORDER = Hub(
    "h_order",
    "hk_order",
    "orders",
    Attribute("order_id", "bigint", source="o_orderkey"),
)
PART = Hub(
    "h_part", "hk_part", "part", Attribute("part_id", "bigint", source="p_partkey")
)

CUSTOMER_ORDER = Link(
    "l_customer_order",
    "hk_customer_order",
    "orders",
    (LinkSide(CUSTOMER, "o_custkey"), LinkSide(ORDER, "o_orderkey")),
)
ORDER_PART = Link(
    "l_order_part",
    "hk_order_part",
    "lineitem",
    (LinkSide(ORDER, "l_orderkey"), LinkSide(PART, "l_partkey")),
)

ORDERS_VAULT = VaultModel.of(
    CUSTOMER_ORDER,
    Satellite(
        "s_customer",
        CUSTOMER,
        (Attribute("c_name", "string"), Attribute("c_acctbal", "double")),
    ),
    Satellite(
        "s_order_line",
        ORDER_PART,
        (Attribute("l_quantity", "double"), Attribute("l_shipdate", "timestamp_ntz")),
    ),
)


def build_orders_vault(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the orders vault and return row and key counts for its seven tables."""
    extract = Extract(spark, data_dir)
    vault = StoredVault(extract.new_warehouse())
    vault.load(ORDERS_VAULT, {name: extract[name] for name in ORDERS_VAULT.sources})
    return table_sizes(vault, ORDERS_VAULT.entities)

"""Access to an extract: a folder with one Parquet table per source, captured for a run at ``RUN_TIME``."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from vaultloom.network import tables
from vaultloom.network.facts import Network
from vaultloom.session import configure
from vaultloom.sources.archive import ARCHIVE_SCHEMA, restore_files
from vaultloom.sources.schema import TableSpec
from vaultloom.sources.scratch import create_scratch_dir
from vaultloom.sources.tables import Warehouse
from vaultloom.vault.virtual import VirtualVault

RUN_TIME = datetime(2024, 4, 30, 12)
# Load time of the typed tables, which precedes the delivery archived in ``landing_csv``.
PREVIOUS_DELIVERY_TIME = datetime(2024, 4, 1)

_SCHEMAS = {
    "social_users": tables.USERS.ddl,
    "social_groups": tables.GROUPS.ddl,
    "dialogs": tables.DIALOGS.ddl,
    "group_log": tables.GROUP_LOG.ddl,
    "members": tables.MEMBERS.ddl,
    "members_inc": tables.MEMBER_INCREMENTS.ddl,
    "member_dialogs": tables.MEMBER_DIALOGS.ddl,
    "landing_csv": ARCHIVE_SCHEMA,
    "sandbox_csv": ARCHIVE_SCHEMA,
}


@dataclass(frozen=True)
class Extract:
    """Reads the tables at ``<folder>/<name>.parquet`` by name, e.g. ``extract["dialogs"]``."""

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        configure(self.spark)

    def __getitem__(self, name: str) -> DataFrame:
        reader = (
            self.spark.read.schema(_SCHEMAS[name])
            if name in _SCHEMAS
            else self.spark.read
        )
        return reader.parquet(f"{self.folder}/{name}.parquet")

    @cached_property
    def network(self) -> Network:
        return Network(
            self["social_users"],
            self["social_groups"],
            self["dialogs"],
            self["group_log"],
        )

    @property
    def virtual_vault(self) -> VirtualVault:
        return VirtualVault(self.network.tables)

    def delivery(self, *specs: TableSpec) -> str:
        """Restore the delivery files for the given staging tables (all by default) and return their folder."""
        return restore_files(
            self["landing_csv"],
            [spec.name for spec in specs or tables.DELIVERY_DIALECTS],
        )

    def sandbox_files(self, dataset: str) -> str:
        """Restore the files of one sandbox dataset and return their folder."""
        return f"{restore_files(self['sandbox_csv'], [dataset])}/{dataset}"

    def new_warehouse(self) -> Warehouse:
        """Create an empty warehouse in the shared scratch folder, with ``RUN_TIME`` as its as-of time."""
        return Warehouse(
            self.spark, create_scratch_dir(self.spark, "warehouse"), RUN_TIME
        )

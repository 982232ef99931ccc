"""Load a vault into a warehouse, appending to hubs and links and rebuilding satellites."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.functions.dates import timestamp_literal
from vaultloom.operators.joins import (
    skew_lookup_join,
    find_new_rows,
    find_new_rows_bucketed,
)
from vaultloom.operators.pruning import (
    is_worth_pruning,
    get_value_ranges,
    build_range_filter,
)
from vaultloom.operators.quality import assert_empty
from vaultloom.session import run_concurrently
from vaultloom.sources.partitioning import BY_LOAD_DATE
from vaultloom.sources.schema import TableSpec
from vaultloom.sources.tables import RowsWritten, Table, Warehouse
from vaultloom.vault import rows
from vaultloom.vault.model import (
    Entity,
    Hub,
    Link,
    OrphanPolicy,
    Satellite,
    LinkSide,
    VaultModel,
    business_key_names,
)


@dataclass(frozen=True)
class StoredVault:
    """The vault tables of a warehouse. Loads add the warehouse's run timestamp and ``load_src`` to each row."""

    warehouse: Warehouse
    load_src: str = "s3"

    def table(self, entity: Entity) -> Table:
        return self.warehouse.table(entity.spec)

    def read(self, entity: Entity) -> DataFrame:
        return self.table(entity).read()

    def follow(self, link: Link, df: DataFrame, join_key: str) -> DataFrame:
        """Join ``df`` to the link to replace ``join_key`` with the link's other keys, then deduplicate."""
        return rows.follow(
            self.read(link).select(*business_key_names(link)), df, join_key
        )

    def has_quarantine(self, link: Link) -> bool:
        return bool(self.warehouse.version(quarantine_name(link)).folders)

    def quarantined(self, link: Link) -> DataFrame:
        """Return the source rows that could not be linked, with their ``reasons`` and load timestamp."""
        return self.warehouse.read(quarantine_name(link))

    def stamp(self, df: DataFrame) -> DataFrame:
        """Add the audit columns for this run."""
        audit_columns = {
            "load_dt": timestamp_literal(self.warehouse.as_of),
            "load_src": F.lit(self.load_src),
        }
        return df.withColumns(audit_columns)

    def load(
        self,
        model: VaultModel,
        sources: Mapping[str, DataFrame],
        marks: Mapping[str, Any] | None = None,
    ) -> RowsWritten:
        """Load hubs, then links, then satellites, and return the number of rows written per table.

        Each step is idempotent, so an interrupted load can be completed by rerunning it. Sources are treated as
        snapshots: only orphan occurrences not already quarantined are added. A stream delivers each row once, so it
        passes its batch's ``marks`` instead, and every orphan in the batch is quarantined exactly once.
        """
        return _ModelLoad(self, model, sources, marks).run()

    def append_unseen(
        self, entity: Hub | Link, candidates: DataFrame, source: DataFrame
    ) -> int:
        """Append candidates with new business keys. ``candidates`` must be distinct rows derived from ``source``."""
        return self.table(entity).append(
            self.stamp(self._lacking(entity, candidates, source))
        )

    def append_events(self, satellite: Satellite, source: DataFrame) -> int:
        """Append the distinct ``source`` rows that have a parent and are not yet in the satellite.

        The same files are registered in the satellite's journal so that the rows survive rebuilds from staging.
        """
        table = self.table(satellite)
        journal = self.warehouse.table(journal_spec(satellite))
        keys = business_key_names(satellite)
        attributes = [attribute.name for attribute in satellite.attributes]
        incoming = rows.build_satellite_rows(satellite, source)
        table_version = table.version()
        stored = table.read(table_version.folders)
        if satellite.spec.day_index and is_worth_pruning(stored):
            stored = table.read_near(
                get_value_ranges(incoming, satellite.spec.day_index),
                table_version.folders,
            )
        events = find_new_rows(
            incoming.distinct(), stored, keys, attributes, repeats=True
        )

        parent_keys = rows.with_hash_keys(
            satellite.parent, incoming.select(*keys).distinct()
        )
        events = skew_lookup_join(
            events, self._lacking(satellite.parent, parent_keys, source), keys, "anti"
        )
        write_result = table.write(self.stamp(rows.with_hash_keys(satellite, events)))
        journal_version = journal.version()
        journal.publish(journal_version, journal_version.folders + write_result.folders)
        table.publish(table_version, table_version.folders + write_result.folders)
        return write_result.rows

    def _lacking(
        self, entity: Hub | Link, candidates: DataFrame, source: DataFrame
    ) -> DataFrame:
        """Return the candidates whose business keys are not in the table.

        Ordered tables are pruned to the source's value ranges. Tables bucketed by their own hash key are not shuffled.
        """
        table = self.table(entity)
        is_bucketed_by_key = entity.spec.bucket_by == entity.hash_key
        stored = table.read_in_buckets() if is_bucketed_by_key else table.read()
        if (
            entity.ordered_by in business_key_names(entity)
            and not entity.spec.day_index
            and is_worth_pruning(stored)
        ):
            value_ranges = get_value_ranges(
                rows.select_rows_with_keys(source, entity.keys), entity.ordered_by
            )
            stored = stored.filter(build_range_filter(entity.ordered_by, value_ranges))
        if is_bucketed_by_key:
            return find_new_rows_bucketed(
                candidates, stored, entity.hash_key, business_key_names(entity)
            )
        return find_new_rows(candidates, stored, business_key_names(entity))

    def relink_quarantined(self, link: Link) -> int:
        """Append new links for quarantined rows whose keys now exist in the hubs."""
        hubs = {side: self.read(side.hub) for side in link.sides}
        source = self.quarantined(link)
        return self.append_unseen(
            link, rows.build_link_rows(link, source, hubs), source
        )

    def rebuild_hub(self, hub: Hub, source: DataFrame) -> int:
        """Overwrite a hub with the keys from ``source``, regardless of its existing rows or schema."""
        return self.table(hub).replace(self.stamp(rows.build_hub_rows(hub, source)))


@dataclass(frozen=True)
class _ModelLoad:
    """A single load of a vault model.

    A hub populated by this load contains every key in its source, so joins that would only confirm this are
    skipped. As a result, the largest tables, such as message texts, are shuffled only for bucketing.
    """

    vault: StoredVault
    model: VaultModel
    sources: Mapping[str, DataFrame]
    marks: Mapping[str, Any] | None

    def run(self) -> RowsWritten:
        # Keys missing from staging can only come from previous loads, so an initial load has none to check.
        previous_parents = {
            satellite.name: self.vault.read(satellite.parent)
            for satellite in self.model.satellites
        }

        hub_tasks = {hub.name: partial(self._load_hub, hub) for hub in self.model.hubs}
        link_tasks = {
            link.name: partial(self._load_link, link) for link in self.model.links
        }
        quarantine_tasks = {
            quarantine_name(link): partial(self._quarantine, link)
            for link in self._quarantining_links()
        }
        satellite_tasks = {
            satellite.name: partial(
                self._rebuild_satellite, satellite, previous_parents[satellite.name]
            )
            for satellite in self.model.satellites
        }
        spark = self.vault.warehouse.spark
        rows_written = run_concurrently(spark, hub_tasks)
        self._refuse_orphans()
        return (
            rows_written
            | run_concurrently(spark, link_tasks | quarantine_tasks)
            | run_concurrently(spark, satellite_tasks)
        )

    def _quarantining_links(self) -> list[Link]:
        parents = [
            satellite.parent
            for satellite in self.model.satellites
            if not satellite.from_hub
        ]
        links = {
            link.name: link
            for link in (*parents, *self.model.links)
            if isinstance(link, Link)
        }
        return [
            link for link in links.values() if link.orphans is OrphanPolicy.QUARANTINE
        ]

    def _load_hub(self, hub: Hub) -> int:
        source = self.sources[hub.source]
        return self.vault.append_unseen(hub, rows.build_hub_rows(hub, source), source)

    def _refuse_orphans(self) -> None:
        for link in self.model.links:
            if link.orphans is OrphanPolicy.FAIL:
                orphans = rows.find_orphan_rows(
                    link, self.sources[link.source], self._hubs_to_check(link)
                )
                assert_empty(orphans, f"{link.name}_has_no_orphans")

    def _load_link(self, link: Link) -> int:
        source = self.sources[link.source]
        return self.vault.append_unseen(
            link, rows.build_link_rows(link, source, self._hubs_to_check(link)), source
        )

    def _hubs_to_check(self, link: Link) -> dict[LinkSide, DataFrame]:
        sides = [
            side
            for side in link.sides
            if not (link.feeds_hub(side) and side.hub in self.model.hubs)
        ]
        return {side: self.vault.read(side.hub) for side in sides}

    def _quarantine(self, link: Link) -> int:
        source = self.sources[link.source]
        orphans = self._orphans(link, source)
        if not self.marks and self.vault.has_quarantine(link):
            # Exclude reasons from the comparison because they can change as hubs gain keys.
            new_orphans = orphans.select(source.columns).exceptAll(
                self.vault.quarantined(link).select(source.columns)
            )
            orphans = self._orphans(link, new_orphans)
        orphans = self.vault.stamp(orphans)
        table = self.vault.warehouse.table(
            TableSpec.of(quarantine_name(link), orphans, BY_LOAD_DATE)
        )
        return table.append(orphans, self.marks)

    def _orphans(self, link: Link, source: DataFrame) -> DataFrame:
        if link in self.model.links:
            return rows.find_orphan_rows(link, source, self._hubs_to_check(link))
        return rows.find_unlinked_rows(link, source, self.vault.read(link))

    def _rebuild_satellite(
        self, satellite: Satellite, previous_parent: DataFrame
    ) -> int:
        return self.vault.table(satellite).replace(
            self.vault.stamp(self._satellite_rows(satellite, previous_parent))
        )

    def _satellite_rows(
        self, satellite: Satellite, previous_parent: DataFrame
    ) -> DataFrame:
        parent = self.vault.read(satellite.parent)
        if satellite.from_hub:
            return rows.build_satellite_rows_from_hub(
                satellite, parent, self.vault.read(satellite.from_hub)
            )

        source = self.sources[satellite.parent.source]
        satellite_rows = rows.build_satellite_rows(satellite, source)
        if journal_folders := self.vault.warehouse.version(
            journal_spec(satellite).name
        ).folders:
            journal_rows = (
                self.vault.table(satellite)
                .read(journal_folders)
                .select(satellite_rows.columns)
                .distinct()
            )
            attributes = [attribute.name for attribute in satellite.attributes]
            satellite_rows = satellite_rows.union(
                find_new_rows(
                    journal_rows,
                    satellite_rows,
                    business_key_names(satellite),
                    attributes,
                    repeats=True,
                )
            )
        if satellite.parent in self.model.hubs:
            satellite_rows = rows.with_hash_keys(satellite, satellite_rows)
        else:
            satellite_rows = rows.attach(satellite, satellite_rows, parent)
        if isinstance(satellite.parent, Link):
            return satellite_rows
        return satellite_rows.unionByName(
            rows.find_keys_missing_from_source(satellite, source, previous_parent),
            allowMissingColumns=True,
        )


def journal_spec(satellite: Satellite) -> TableSpec:
    """Return the spec of the journal table, which tracks rows appended to a satellite between rebuilds."""
    return replace(satellite.spec, name=f"{satellite.name}_journal", bucket_by=None)


def quarantine_name(link: Link) -> str:
    return f"{link.name}_quarantine"

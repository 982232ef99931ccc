"""A virtual vault, computed from staging on read and never materialized."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from vaultloom.vault import rows
from vaultloom.vault.model import Entity, Hub, Link, Satellite, LinkSide


@dataclass(frozen=True)
class VirtualVault:
    """Vault tables as views over staging, equivalent to an initial load without the audit columns.

    Marts read it like a stored vault, with filters and projections pushed down to the sources.
    """

    sources: Mapping[str, DataFrame]

    def read(self, entity: Entity) -> DataFrame:
        match entity:
            case Hub():
                return rows.build_hub_rows(entity, self.sources[entity.source])
            case Link():
                return rows.build_link_rows(
                    entity, self.sources[entity.source], self._hubs_to_check(entity)
                )
            case Satellite(from_hub=Hub() as hub):
                return rows.build_satellite_rows_from_hub(
                    entity, self.read(entity.parent), self.read(hub)
                )
            case Satellite(parent=parent):
                satellite_rows = rows.build_satellite_rows(
                    entity, self.sources[parent.source]
                )
                if isinstance(parent, Link):
                    satellite_rows = rows.filter_resolved_rows(
                        satellite_rows, self._hubs_to_check(parent)
                    )
                return rows.with_hash_keys(entity, satellite_rows)

    def follow(self, link: Link, df: DataFrame, join_key: str) -> DataFrame:
        """Join ``df`` to the link to replace ``join_key`` with the link's other keys, then deduplicate.

        Staging is joined to ``df`` first, so only matching rows are deduplicated and checked against the hubs.
        """
        matched = rows.follow(
            rows.select_rows_with_keys(self.sources[link.source], link.keys),
            df,
            join_key,
        )
        hubs = {
            side: hub
            for side, hub in self._hubs_to_check(link).items()
            if side.key.name != join_key
        }
        return rows.filter_resolved_rows(matched, hubs)

    def _hubs_to_check(self, link: Link) -> dict[LinkSide, DataFrame]:
        return {
            side: self.read(side.hub) for side in link.sides if not link.feeds_hub(side)
        }

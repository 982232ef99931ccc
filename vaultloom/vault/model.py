"""Declarative Data Vault model over arbitrary staging tables.

Every vault table stores its business keys alongside their hash keys. Loads detect new rows by business key,
so hash collisions, which are expected among billions of 63-bit link keys, can never cause rows to be
dropped or merged.

Tables are partitioned by load date, bucketed by hash key and sorted by load time. A table may also set
``ordered_by`` to an integer key or event timestamp that mostly increases as rows arrive. Its files are then
sorted by that column, so an incremental load can skip data outside the incoming value ranges.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from enum import Enum

from vaultloom.sources.partitioning import BY_LOAD_DATE
from vaultloom.sources.schema import Field, TableSpec

AUDIT_FIELDS = (
    Field("load_dt", "timestamp_ntz", required=True),
    Field("load_src", "string", required=True),
)


class OrphanPolicy(Enum):
    """How a load handles source rows whose key is null or missing from the hub."""

    DROP = "drop"
    QUARANTINE = "quarantine"
    FAIL = "fail"


@dataclass(frozen=True)
class Attribute:
    """A stored column, populated from the SQL expression ``source`` or, by default, the column of the same name."""

    name: str
    type: str
    source: str | None = None

    @property
    def expression(self) -> str:
        return self.source or self.name

    @property
    def selection(self) -> str:
        """The SQL select expression that casts and aliases the column."""
        return f"CAST({self.expression} AS {self.type}) AS `{self.name}`"


@dataclass(frozen=True)
class Hub:
    """A table with one row per business ``key`` in the staging table ``source``, holding each attribute's minimum."""

    name: str
    hash_key: str
    source: str
    key: Attribute
    attributes: tuple[Attribute, ...] = ()
    ordered_by: str | None = None

    @property
    def keys(self) -> tuple[Attribute, ...]:
        return (self.key,)

    @property
    def spec(self) -> TableSpec:
        return _build_table_spec(self, [self.hash_key], self.keys + self.attributes)


@dataclass(frozen=True)
class LinkSide:
    """One side of a link: a hub and the staging ``column`` that references it.

    ``role`` prefixes the stored column names, for links that reference the same hub twice.
    """

    hub: Hub
    column: str
    role: str | None = None

    @property
    def key(self) -> Attribute:
        return Attribute(
            self._prefixed(self.hub.key.name), self.hub.key.type, self.column
        )

    @property
    def hash_key(self) -> str:
        return self._prefixed(self.hub.hash_key)

    def _prefixed(self, name: str) -> str:
        return f"{self.role}_{name}" if self.role else name


@dataclass(frozen=True)
class Link:
    """A table with one row per combination of hub keys in ``source``, keyed by their hash in ``sides`` order.

    Set ``spread_by`` to bucket the link by a side's hash key instead of its own.
    """

    name: str
    hash_key: str
    source: str
    sides: tuple[LinkSide, ...]
    orphans: OrphanPolicy = OrphanPolicy.DROP
    ordered_by: str | None = None
    spread_by: str | None = None

    @property
    def keys(self) -> tuple[Attribute, ...]:
        return tuple(side.key for side in self.sides)

    @property
    def spec(self) -> TableSpec:
        return _build_table_spec(
            self,
            [self.hash_key, *[side.hash_key for side in self.sides]],
            self.keys,
            self.spread_by,
        )

    def feeds_hub(self, side: LinkSide) -> bool:
        """Return whether the side and its hub are loaded from the same staging table and column."""
        return (self.source, side.column) == (side.hub.source, side.hub.key.expression)


@dataclass(frozen=True)
class Satellite:
    """Attributes of a hub or link, with one row per row of the parent's staging table.

    ``distinct`` deduplicates identical rows. ``from_hub`` takes a link's attributes from one of its hubs
    instead of from staging. ``key_name`` renames the parent's hash key.
    """

    name: str
    parent: Hub | Link
    attributes: tuple[Attribute, ...]
    distinct: bool = False
    from_hub: Hub | None = None
    key_name: str | None = None
    ordered_by: str | None = None

    @property
    def hash_key(self) -> str:
        return self.key_name or self.parent.hash_key

    @property
    def keys(self) -> tuple[Attribute, ...]:
        return self.parent.keys

    @property
    def spec(self) -> TableSpec:
        return _build_table_spec(self, [self.hash_key], self.keys + self.attributes)


Entity = Hub | Link | Satellite


@dataclass(frozen=True)
class VaultModel:
    """The target tables of a load. Unlisted hubs and links that they depend on are left unchanged."""

    hubs: tuple[Hub, ...] = ()
    links: tuple[Link, ...] = ()
    satellites: tuple[Satellite, ...] = ()

    def __post_init__(self) -> None:
        _require_unique_names(
            [entity.name for entity in self.entities], "the model's tables"
        )
        for entity in self.entities:
            _require_unique_names(entity.spec.columns, f"the columns of {entity.name}")

    @classmethod
    def of(cls, *entities: Entity) -> VaultModel:
        """Build a model from the given entities and every hub and link they depend on."""
        satellites = [entity for entity in entities if isinstance(entity, Satellite)]
        required = [*entities, *[satellite.parent for satellite in satellites]]
        links = [entity for entity in required if isinstance(entity, Link)]
        required += [side.hub for link in links for side in link.sides]
        hubs = [entity for entity in required if isinstance(entity, Hub)]
        return cls(
            *[tuple(dict.fromkeys(layer)) for layer in (hubs, links, satellites)]
        )

    @property
    def sources(self) -> set[str]:
        """The names of the staging tables that a load reads."""
        parents = [
            satellite.parent for satellite in self.satellites if not satellite.from_hub
        ]
        return {entity.source for entity in (*self.hubs, *self.links, *parents)}

    @property
    def entities(self) -> tuple[Entity, ...]:
        return (*self.hubs, *self.links, *self.satellites)

    def strict(self) -> VaultModel:
        """Return a copy of the model in which links that would quarantine orphans fail instead."""
        links = [
            (
                replace(link, orphans=OrphanPolicy.FAIL)
                if link.orphans is OrphanPolicy.QUARANTINE
                else link
            )
            for link in self.links
        ]
        return replace(self, links=tuple(links))


def business_key_names(entity: Entity) -> list[str]:
    """Return the names of a vault table's business key columns."""
    return [key.name for key in entity.keys]


def _build_table_spec(
    entity: Entity,
    hash_keys: list[str],
    attributes: tuple[Attribute, ...],
    bucket_by: str | None = None,
) -> TableSpec:
    key_fields = tuple(Field(key, "bigint", required=True) for key in hash_keys)
    attribute_fields = tuple(
        Field(attribute.name, attribute.type) for attribute in attributes
    )
    sort_columns = ("load_dt", entity.ordered_by or entity.keys[0].name)
    is_ordered_by_time = Field(entity.ordered_by, "timestamp_ntz") in attribute_fields
    return TableSpec(
        entity.name,
        key_fields + attribute_fields + AUDIT_FIELDS,
        BY_LOAD_DATE,
        sort_by=sort_columns,
        bucket_by=bucket_by or entity.hash_key,
        day_index=entity.ordered_by if is_ordered_by_time else None,
    )


def _require_unique_names(names: list[str], description: str) -> None:
    duplicates = sorted({name for name in names if names.count(name) > 1})
    if duplicates:
        raise ValueError(f"{description} repeat the names {duplicates}")

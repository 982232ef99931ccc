"""DataFrame transformations that build hub, link and satellite rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.functions.keys import hash_key
from vaultloom.operators.joins import skew_lookup_join
from vaultloom.operators.narrowing import prefilter_by_keys
from vaultloom.vault.model import (
    Attribute,
    Hub,
    Link,
    Satellite,
    LinkSide,
    business_key_names,
)


def build_hub_rows(hub: Hub, source: DataFrame) -> DataFrame:
    """Return one row per non-null business key."""
    keyed = select_rows_with_keys(source, hub.keys, hub.attributes)
    min_exprs = [
        F.min(attribute.name).alias(attribute.name) for attribute in hub.attributes
    ]
    return with_hash_keys(
        hub,
        keyed.groupBy(hub.key.name).agg(*min_exprs) if min_exprs else keyed.distinct(),
    )


def build_link_rows(
    link: Link, source: DataFrame, hubs: Mapping[LinkSide, DataFrame]
) -> DataFrame:
    """Return one row per distinct combination of non-null keys that has a match in each of the given ``hubs``."""
    return with_hash_keys(
        link,
        filter_resolved_rows(select_rows_with_keys(source, link.keys).distinct(), hubs),
    )


def follow(link_keys: DataFrame, df: DataFrame, join_key: str) -> DataFrame:
    """Join ``df`` to ``link_keys`` to replace ``join_key`` with the link's other keys, then deduplicate."""
    return skew_lookup_join(link_keys, df, join_key).drop(join_key).distinct()


def filter_resolved_rows(
    df: DataFrame, hubs: Mapping[LinkSide, DataFrame]
) -> DataFrame:
    """Return the rows whose business keys exist in the hubs."""
    for side, hub in hubs.items():
        df = _join_vault_table(
            df,
            hub.select(F.col(side.hub.key.name).alias(side.key.name)),
            [side.key.name],
            "semi",
        )
    return df


def find_orphan_rows(
    link: Link, source: DataFrame, hubs: Mapping[LinkSide, DataFrame]
) -> DataFrame:
    """Return source rows with a key that is null or not in ``hubs``, adding ``reasons`` such as ``unknown_user_id``."""
    flagged, reasons = source, []
    for side in link.sides:
        join_key = f"_key_{side.key.name}"
        found_column = f"_found_{side.key.name}"
        key_expr = F.expr(side.column).cast(side.key.type).alias(join_key)
        flagged = flagged.select("*", key_expr)
        reason = F.when(F.isnull(join_key), f"null_{side.key.name}")
        if side in hubs:
            hub_keys = hubs[side].select(
                F.col(side.hub.key.name).alias(join_key),
                F.lit(True).alias(found_column),
            )
            flagged = skew_lookup_join(
                flagged,
                prefilter_by_keys(hub_keys, source.select(key_expr), [join_key]),
                join_key,
                "left",
            )
            reason = reason.when(F.isnull(found_column), f"unknown_{side.key.name}")
        reasons.append(reason)
    return flagged.select(
        *source.columns, F.concat_ws(",", *reasons).alias("reasons")
    ).filter("reasons <> ''")


def find_unlinked_rows(
    link: Link, source: DataFrame, link_rows: DataFrame
) -> DataFrame:
    """Return source rows whose keys have no match in ``link_rows``, with ``reasons`` set to 'no_link'."""
    key_aliases = {key.name: f"_key_{key.name}" for key in link.keys}
    keyed = source.withColumns(
        {
            key_aliases[key.name]: F.expr(key.expression).cast(key.type)
            for key in link.keys
        }
    )
    unlinked = _join_vault_table(
        keyed,
        link_rows.select(*key_aliases).withColumnsRenamed(key_aliases),
        list(key_aliases.values()),
        "anti",
    )
    return unlinked.select(*source.columns, F.lit("no_link").alias("reasons"))


def build_satellite_rows(satellite: Satellite, source: DataFrame) -> DataFrame:
    """Select the business keys and attributes from source rows with no null keys."""
    satellite_rows = select_rows_with_keys(source, satellite.keys, satellite.attributes)
    return satellite_rows.distinct() if satellite.distinct else satellite_rows


def attach(
    satellite: Satellite, satellite_rows: DataFrame, parent: DataFrame
) -> DataFrame:
    """Inner join satellite rows to ``parent`` on the business keys to add its hash key."""
    keys = business_key_names(satellite)
    parent_keys = parent.select(
        F.col(satellite.parent.hash_key).alias(satellite.hash_key), *keys
    )
    return _join_vault_table(satellite_rows, parent_keys, keys, "inner")


def find_keys_missing_from_source(
    satellite: Satellite, source: DataFrame, hub: DataFrame
) -> DataFrame:
    """Return the hub keys that are no longer in the source."""
    keys = business_key_names(satellite)
    missing = hub.join(
        select_rows_with_keys(source, satellite.keys).distinct(), keys, "anti"
    )
    return missing.select(
        F.col(satellite.parent.hash_key).alias(satellite.hash_key), *keys
    )


def build_satellite_rows_from_hub(
    satellite: Satellite, link: DataFrame, hub: DataFrame
) -> DataFrame:
    """Return one row per link row, with attributes derived from the matching row in ``satellite.from_hub``."""
    side = next(
        side
        for side in satellite.parent.sides
        if side.hub.name == satellite.from_hub.name
    )
    hub_attributes = hub.select(
        F.col(side.hub.key.name).alias(side.key.name),
        *[attribute.name for attribute in side.hub.attributes],
    )
    return skew_lookup_join(link, hub_attributes, side.key.name, "left").select(
        F.col(satellite.parent.hash_key).alias(satellite.hash_key),
        *business_key_names(satellite),
        *[F.expr(attribute.selection) for attribute in satellite.attributes],
    )


def with_hash_keys(entity: Hub | Link | Satellite, df: DataFrame) -> DataFrame:
    """Add a vault table's hash keys to a DataFrame that contains its business keys."""
    parent = entity.parent if isinstance(entity, Satellite) else entity
    hub_hashes = [
        hash_key(key.name, value_type=_hash_input_type(key)) for key in parent.keys
    ]
    if isinstance(parent, Hub):
        return df.withColumn(entity.hash_key, hub_hashes[0])
    side_hashes = {side.hash_key: key for side, key in zip(parent.sides, hub_hashes)}
    hashed = df.withColumns(side_hashes).withColumn(
        entity.hash_key, hash_key(*side_hashes)
    )
    return hashed if entity is parent else hashed.drop(*side_hashes)


def _join_vault_table(
    incoming: DataFrame, stored: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join incoming rows to a vault table, prefiltering the table because it may be much larger."""
    return skew_lookup_join(
        incoming, prefilter_by_keys(stored, incoming, keys), keys, how
    )


def _hash_input_type(key: Attribute) -> str:
    return (
        "bigint" if key.type in ("tinyint", "smallint", "int", "bigint") else "string"
    )


def select_rows_with_keys(
    source: DataFrame, keys: tuple[Attribute, ...], attributes: Iterable[Attribute] = ()
) -> DataFrame:
    selected = source.selectExpr(
        *[attribute.selection for attribute in (*keys, *attributes)]
    )
    return selected.filter(" AND ".join(f"`{key.name}` IS NOT NULL" for key in keys))

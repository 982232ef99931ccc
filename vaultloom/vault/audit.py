"""Row counts, referential integrity checks and source reconciliation for a stored vault."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultloom.functions.dates import timestamp_literal
from vaultloom.operators.frames import (
    add_label_columns,
    repartition_by_row_count,
    union_all,
)
from vaultloom.operators.joins import skew_lookup_join
from vaultloom.operators.quality import key_counts, value_counts
from vaultloom.session import run_concurrently
from vaultloom.vault.model import Entity, Link, VaultModel, business_key_names
from vaultloom.vault.rows import filter_resolved_rows
from vaultloom.vault.stored import StoredVault


def table_sizes(vault: StoredVault, entities: Iterable[Entity]) -> DataFrame:
    """Return each table's ``table_name``, ``row_count`` and ``key_count`` (distinct values of its own hash key)."""
    sizes = [
        add_label_columns(
            key_counts(vault.read(entity), entity.hash_key), table_name=entity.name
        )
        for entity in entities
    ]
    return union_all(sizes).withColumnRenamed("distinct_keys", "key_count")


def table_growth(vault: StoredVault, entities: Iterable[Entity]) -> DataFrame:
    """Return each table's row count before the current run, the rows added by the run, and the total."""
    is_current_run = F.col("load_dt") == timestamp_literal(vault.warehouse.as_of)
    counts = [
        F.count_if(~is_current_run).alias("rows_before"),
        F.count_if(is_current_run).alias("rows_added"),
        F.count("*").alias("rows_after"),
    ]
    return union_all(
        add_label_columns(vault.read(entity).agg(*counts), table_name=entity.name)
        for entity in entities
    )


def find_dangling_references(vault: StoredVault, model: VaultModel) -> DataFrame:
    """Return a (``table_name``, ``parent``) row for each link or satellite key missing from its parent."""
    references = [
        (link, [side.key.name], side.hub) for link in model.links for side in link.sides
    ]
    references += [
        (satellite, business_key_names(satellite), satellite.parent)
        for satellite in model.satellites
    ]
    entities = {
        entity.name: entity
        for child, _, parent in references
        for entity in (child, parent)
    }
    stored = {name: vault.read(entity) for name, entity in entities.items()}
    row_counts = run_concurrently(
        vault.warehouse.spark, {name: df.count for name, df in stored.items()}
    )
    return union_all(
        _find_missing_keys(
            stored[child.name].select(*keys),
            stored[parent.name].select(*business_key_names(parent)).toDF(*keys),
            row_counts[child.name] + row_counts[parent.name],
        ).select(
            F.lit(child.name).alias("table_name"), F.lit(parent.name).alias("parent")
        )
        for child, keys, parent in references
    )


def _find_missing_keys(
    child: DataFrame, parent: DataFrame, total_rows: int
) -> DataFrame:
    """Return distinct ``child`` rows that contain a null or are not in ``parent``. ``total_rows`` counts both inputs."""
    keys = child.columns
    # Deduplicate within each input partition first, so that no single task receives every row of a skewed key.
    child_keys = repartition_by_row_count(
        child.withColumn("_split", F.spark_partition_id()), total_rows, *keys, "_split"
    ).distinct()
    all_keys = child_keys.select(*keys, F.lit(False).alias("_found")).union(
        parent.dropna().select(*keys, F.lit(True))
    )
    return (
        repartition_by_row_count(all_keys, total_rows, *keys)
        .groupBy(*keys)
        .agg(F.max("_found").alias("_found"))
        .filter("NOT _found")
    )


def reconcile_link(vault: StoredVault, link: Link, source: DataFrame) -> DataFrame:
    """Reconcile a stored link's row counts with its source, and validate the link against its hubs.

    If the link was loaded from ``source`` alone, ``null_key_rows``, ``unknown_key_rows``,
    ``repeated_rows`` and ``link_rows`` add up to ``source_rows``. A consistent vault has no
    ``dangling_links`` (links with a missing hub row) and no ``key_collisions`` (different pairs sharing a hash key).
    """
    keys = business_key_names(link)
    row_count = F.col("row_count")
    has_null = reduce(or_, [F.col(key).isNull() for key in keys])
    stored = vault.read(link)
    hubs = {side: vault.read(side.hub) for side in link.sides}
    pair_counts = value_counts(
        source.selectExpr(*[key.selection for key in link.keys]), *keys
    )

    matched_links = stored
    for side, hub in hubs.items():
        hub_keys = hub.select(F.col(side.hub.hash_key).alias(side.hash_key))
        matched_links = skew_lookup_join(matched_links, hub_keys, side.hash_key, "semi")
    has_collision = reduce(or_, [F.min(key) != F.max(key) for key in keys])

    metrics = [
        pair_counts.select(
            row_count.alias("all"), F.when(has_null, row_count).alias("with_null")
        ),
        filter_resolved_rows(pair_counts, hubs).select(
            row_count.alias("resolved"), (row_count - 1).alias("repeated")
        ),
        stored.groupBy(link.hash_key).agg(
            F.count("*").alias("stored"), has_collision.cast("int").alias("collided")
        ),
        matched_links.select(F.lit(1).alias("anchored")),
    ]
    report = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metrics
    ).agg(
        _total("all").alias("source_rows"),
        _total("with_null").alias("null_key_rows"),
        (_total("all") - _total("with_null") - _total("resolved")).alias(
            "unknown_key_rows"
        ),
        _total("repeated").alias("repeated_rows"),
        _total("stored").alias("link_rows"),
        (_total("stored") - _total("anchored")).alias("dangling_links"),
        _total("collided").alias("key_collisions"),
    )
    return add_label_columns(report, link_name=link.name)


def _total(column_name: str) -> Column:
    return F.coalesce(F.sum(column_name), F.lit(0))

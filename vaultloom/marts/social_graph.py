"""Graph analytics on invitations and messages between users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.graph.communities import modularity_communities
from vaultloom.graph.components import connected_components
from vaultloom.graph.pagerank import pagerank
from vaultloom.graph.roots import nearest_roots
from vaultloom.network.facts import GROUP_USER_KEYS, Network
from vaultloom.operators.joins import skew_lookup_join, keep_known
from vaultloom.operators.quality import value_counts
from vaultloom.sources.scratch import materialize

# A direct message signals a stronger tie than a group message, which may only reflect shared membership.
DIRECT_MESSAGE_WEIGHT = 2


def invitation_chains(network: Network) -> DataFrame:
    """Return each joiner's ``depth`` from the uninvited root of their invitation chain, and the cascade size."""
    joiners = materialize(
        network.joiners().select(*GROUP_USER_KEYS).toDF("graph", "node")
    )
    invitations = (
        network.adds()
        .select("group_id", "user_id_from", "user_id")
        .toDF("graph", "src", "dst")
    )
    invitations = invitations.filter("src <> dst").distinct()
    for endpoint in ("src", "dst"):
        invitations = skew_lookup_join(
            invitations, joiners.toDF("graph", endpoint), ["graph", endpoint], "semi"
        )

    chains = nearest_roots(joiners, invitations).toDF(
        *GROUP_USER_KEYS, "depth", "root_user_id"
    )
    cascade_sizes = value_counts(chains, "group_id", "root_user_id").withColumnRenamed(
        "row_count", "cascade_size"
    )
    return skew_lookup_join(chains, cascade_sizes, ["group_id", "root_user_id"], "left")


def message_components(network: Network) -> DataFrame:
    """Find the connected components of the direct message graph."""
    direct_edges = _build_message_edges(
        network, network.dialogs.filter(F.col("message_group").isNull())
    )
    return connected_components(_get_user_nodes(network), direct_edges).toDF(
        "user_id", "component_id", "component_size"
    )


def influence_rank(network: Network) -> DataFrame:
    """Compute each user's PageRank in the sender-to-receiver message graph."""
    edges = _build_message_edges(network, network.dialogs).drop("weight")
    return pagerank(_get_user_nodes(network), edges).withColumnRenamed(
        "node", "user_id"
    )


def communities(network: Network) -> DataFrame:
    """Detect each user's community in the message graph and measure how well a single group covers it.

    ``top_group_id`` is the group with the most writers from the community, and ``top_group_share`` is the
    share of members who post there. A large community with a low share is not well served by any existing group.
    """
    assignments = modularity_communities(
        _get_user_nodes(network), _build_message_edges(network, network.dialogs)
    )
    members = assignments.toDF("user_id", "community_id", "community_size")
    writers = skew_lookup_join(
        network.posts().select(*GROUP_USER_KEYS).distinct(), members, "user_id"
    )
    top_group_expr = F.min(
        F.struct((-F.col("row_count")).alias("negated_writers"), "group_id")
    )
    top_groups = value_counts(writers, "community_id", "group_id").groupBy(
        "community_id"
    )
    top_groups = top_groups.agg(
        top_group_expr["group_id"].alias("top_group_id"),
        F.max("row_count").alias("writers"),
    )
    share = F.coalesce("writers", F.lit(0)) / F.col("community_size")
    return (
        skew_lookup_join(members, top_groups, "community_id", "left")
        .withColumn("top_group_share", share)
        .drop("writers")
    )


def _get_user_nodes(network: Network) -> DataFrame:
    return network.user_ids().toDF("node")


def _build_message_edges(network: Network, messages: DataFrame) -> DataFrame:
    """Build (``src``, ``dst``) edges between known users with their total message ``weight``, excluding self-loops."""
    weight = F.when(F.col("message_group").isNull(), DIRECT_MESSAGE_WEIGHT).otherwise(1)
    edges = messages.filter("message_from <> message_to").groupBy(
        "message_from", "message_to"
    )
    edges = edges.agg(F.sum(weight)).toDF("src", "dst", "weight")
    return keep_known(
        keep_known(edges, "src", network.users, "id"), "dst", network.users, "id"
    )

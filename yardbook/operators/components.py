"""Connected components for clustering directly or transitively linked records."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardbook.operators.joins import lookup_join
from yardbook.session import materialize


def cluster_by_shared_links(
    memberships: DataFrame, max_link_size: int | None = None
) -> DataFrame:
    """Label each ``member`` with the smallest member of its connected component as ``cluster``.

    ``memberships`` has ``member`` and ``link`` columns. Members that share a link are connected;
    null links and links with more than ``max_link_size`` members are ignored. Each member is
    connected only to its link's smallest member, so a link of n members needs O(n) edges.
    """
    memberships = materialize(memberships.select("member", "link").distinct())
    linked = memberships.filter(F.col("link").isNotNull())
    link_size = F.col("sharers")
    link_roots = (
        linked.groupBy("link")
        .agg(F.min("member").alias("lower"), F.count("*").alias("sharers"))
        .filter(
            link_size.between(2, max_link_size) if max_link_size else link_size >= 2
        )
    )
    edges = lookup_join(linked, link_roots, "link").filter(
        F.col("member") > F.col("lower")
    )
    star_edges = flatten_to_stars(
        edges.select("member", "lower"), lambda df: df.distinct()
    )
    self_loops = memberships.select("member", F.col("member").alias("lower"))
    return (
        star_edges.unionByName(self_loops)
        .groupBy("member")
        .agg(F.min("lower").alias("cluster"))
    )


def flatten_to_stars(
    edges: DataFrame, prune_edges: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Rewrite edges (``member`` > ``lower``) until each points to its component's smallest node.

    A node's parent is its smallest neighbour. Each iteration redirects parent edges to the
    grandparent and every other edge to the parents of its endpoints. This is the connect, shortcut
    and alter scheme of Liu and Tarjan (2019), which halves a chain's length per iteration.

    ``prune_edges`` reduces the edges before each iteration and must preserve connectivity. Any
    duplicates it leaves may remain in the result.
    """
    member = F.col("member")
    lower = F.col("lower")
    parent = F.col("parent")
    source = F.when(lower == parent, member).otherwise(parent)
    target = F.coalesce("next_lower", "lower")
    while True:
        edges = prune_edges(edges)
        # Materialize so both joins can split skewed partitions without rebalancing the parents.
        parents = materialize(
            edges.groupBy("member").agg(F.min("lower").alias("parent"))
        )
        joined = edges.join(parents, "member")
        joined = materialize(
            joined.join(parents.toDF("lower", "next_lower"), "lower", "left")
        )
        if joined.filter((source != member) | (target != lower)).isEmpty():
            return joined.select("member", "lower")
        edges = joined.filter(source != target).select(
            F.greatest(source, target).alias("member"),
            F.least(source, target).alias("lower"),
        )

"""Graph queries over rows linked by shared values, such as invoices with the same bank account.

The input is a membership table, ``(node bigint, link string)``: all nodes with the same link are
neighbours. A node has only a few links, but a link may be shared by most nodes, so neighbour pairs
are never enumerated. Instead, each shared link becomes one *hub* vertex, and the algorithms run on
the much smaller graph of hubs that have a node in common.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    isnotnull,
    lit,
    monotonically_increasing_id,
)

from billwarden.scaling.graphs import (
    min_label_per_node,
    connected_components,
    shortest_paths,
)
from billwarden.scaling.joins import lookup_join, salted_lookup
from billwarden.sources.storage import materialize, materialize_with_stats


def explode_links(
    df: DataFrame, link_cols: Mapping[str, Column], *keep_cols: Column | str
) -> DataFrame:
    """Return ``keep_cols`` and a ``link`` column, with one row per non-null value in ``link_cols``.

    Values are prefixed with their link type, so only values of the same type match.
    """
    prefixed_values = [
        concat(lit(f"{link_type}:"), value) for link_type, value in link_cols.items()
    ]
    return df.select(*keep_cols, explode(array(*prefixed_values)).alias("link")).where(
        isnotnull("link")
    )


@dataclass(frozen=True)
class LinkGraph:
    """A graph defined by ``memberships``, which is scanned repeatedly and should be cheap to read.

    ``ignored`` optionally lists links that must not connect nodes. It must not contain duplicates.
    """

    memberships: DataFrame
    ignored: DataFrame | None = None
    edges_per_task: int | None = None

    def groups(self) -> DataFrame:
        """Return ``(node, component)`` for every node with a neighbour.

        The component id is its lowest node id.
        """
        hubs = self._shared_links(self.memberships, F.min("node").alias("hub"))
        node_hubs = self._hubs_of_nodes(hubs).withColumn("hub", array_min("hubs"))
        components = connected_components(
            _build_hub_edges(node_hubs), self.edges_per_task
        )
        return salted_lookup(
            node_hubs, components.toDF("hub", "component"), ["hub"]
        ).select("node", coalesce("component", "hub").alias("component"))

    def nearest(self, sources: DataFrame) -> DataFrame:
        """Return ``(node, hops, source)`` for the ``sources`` and all nodes reachable from them.

        ``sources`` has a single column, ``node``. Each node gets its nearest source, with ties
        broken by lowest source id.
        """
        initial_label = {"hops": lit(0), "source": col("node")}
        source_labels = materialize_with_stats(
            sources.distinct().withColumns(initial_label)
        )
        labelled_memberships = lookup_join(self.memberships, source_labels, ["node"])
        shared_links = self._shared_links(
            labelled_memberships, F.min("source").alias("source")
        )
        hubs = materialize(
            shared_links.withColumn("hub", monotonically_increasing_id())
        )
        members = self._hubs_of_nodes(hubs).withColumn("hub", explode("hubs"))
        # A hub holds the label that its members inherit, so hop counts start at 1.
        seed_labels = hubs.dropna().select(
            col("hub").alias("node"), lit(1).alias("hops"), "source"
        )
        hub_labels = shortest_paths(
            _build_hub_edges(members), seed_labels, self.edges_per_task
        )
        member_labels = salted_lookup(
            members, hub_labels.toDF("hub", "hops", "source"), ["hub"], "inner"
        )
        return min_label_per_node(
            member_labels.select("node", "hops", "source").unionByName(source_labels)
        )

    def _shared_links(self, memberships: DataFrame, agg_expr: Column) -> DataFrame:
        """Return the non-ignored links shared by multiple nodes, aggregated with ``agg_expr``."""
        is_shared = (F.min("node") < F.max("node")).alias("is_shared")
        shared_links = (
            memberships.groupBy("link").agg(agg_expr, is_shared).where("is_shared")
        )
        return (
            shared_links
            if self.ignored is None
            else shared_links.join(self.ignored, "link", "left_anti")
        )

    def _hubs_of_nodes(self, hubs: DataFrame) -> DataFrame:
        hub_memberships = salted_lookup(
            self.memberships, hubs.select("link", "hub"), ["link"], "inner"
        )
        return materialize(
            hub_memberships.groupBy("node").agg(collect_set("hub").alias("hubs"))
        )


def _build_hub_edges(node_hubs: DataFrame) -> DataFrame:
    """Return the distinct edges to each node's ``hub`` from its other ``hubs``."""
    return node_hubs.select(explode(array_remove("hubs", col("hub"))), "hub").distinct()

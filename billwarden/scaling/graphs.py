"""Connected components and shortest paths. Nodes are ``bigint`` ids.

Both algorithms alternate two steps. Each task first solves a bounded partition of the edges
locally, then a shuffle exchanges the results between tasks. Every iteration ends in a checkpoint,
and there is no limit on the number of iterations.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from billwarden.scaling.joins import lookup_join, salted_lookup
from billwarden.scaling.partitions import get_shuffle_partitions
from billwarden.services.shipping import register_pickle_by_value
from billwarden.sources.storage import materialize, materialize_with_stats

register_pickle_by_value(__name__)

# Maximum number of edges that one task holds in memory, unless overridden in the session config.
EDGES_PER_TASK = 1_000_000
EDGES_PER_TASK_SETTING = "spark.billwarden.graph.edgesPerTask"

# Labels from this many iterations are merged into one table to keep query plans small.
_PASSES_PER_MERGE = 8

_LABEL_TYPE = pa.struct(
    [("hops", pa.int32()), ("source", pa.int64()), ("node", pa.int64())]
)


def connected_components(
    edges: DataFrame, edges_per_task: int | None = None, min_tasks: int | None = None
) -> DataFrame:
    """Return ``(node, component)`` for the nodes connected by a two-column edge list.

    The component id is its lowest node id. Each iteration hooks nodes onto lower ones and then
    shortcuts them to their grandparents (pointer jumping), so the number of iterations is
    logarithmic in the length of the longest chain. The edges are distributed over at least
    ``min_tasks`` tasks, by default one per core.
    """
    edges = materialize(edges.toDF("node", "parent"))
    num_tasks = _compute_task_count(
        edges, edges_per_task or _get_edges_per_task(edges), min_tasks
    )
    # Partition by both endpoints at first, since one node may have most of the edges. After one
    # iteration it has at most one edge per task.
    partitioned_edges = edges.repartition(num_tasks, "node", "parent")
    while True:
        edges = materialize(
            partitioned_edges.mapInArrow(
                _find_partition_components, "node bigint, parent bigint"
            )
        )
        if num_tasks == 1 or _is_star_forest(edges):
            break
        # Without fresh statistics, this self-join would square Spark's size estimate each iteration.
        partitioned_edges = materialize_with_stats(
            _shortcut_to_grandparents(edges)
        ).repartition(num_tasks, "node")
    roots = edges.select(col("parent").alias("node"), "parent").distinct()
    return edges.unionByName(roots).withColumnRenamed("parent", "component")


def shortest_paths(
    edges: DataFrame, seed_labels: DataFrame, edges_per_task: int | None = None
) -> DataFrame:
    """Propagate the ``(node, hops, source)`` seed labels along a two-column, directed edge list.

    Every reachable node gets the label with the fewest hops, with ties broken by lowest source. A
    component that fits in one task is solved in the first iteration, regardless of chain length. A
    larger one advances by one hop or chain segment per iteration. Its edges are materialized once,
    and each iteration only joins them to the frontier and only writes the labels that improved.
    """
    edges_per_task = edges_per_task or _get_edges_per_task(edges)
    edges = materialize(edges.toDF("node", "next"))
    num_tasks = _compute_task_count(edges, edges_per_task)
    edges = materialize_with_stats(_assign_edge_partitions(edges, edges_per_task))
    candidates = _propagate_labels(
        lookup_join(edges, seed_labels, ["node"]).repartition(num_tasks, "share")
    )
    split_edges = edges.where("divided")
    merged_labels = [seed_labels]
    recent_labels = []
    while not (
        frontier := materialize_with_stats(
            _filter_improved_labels(candidates, merged_labels + recent_labels)
        )
    ).isEmpty():
        recent_labels.append(frontier)
        if len(recent_labels) == _PASSES_PER_MERGE:
            merged_labels = [
                *merged_labels,
                materialize_with_stats(_union_labels(recent_labels)),
            ]
            recent_labels = []
        active_partitions = materialize_with_stats(
            split_edges.join(frontier, "node", "left_semi").select("share").distinct()
        )
        active_edges = split_edges.join(active_partitions, "share", "left_semi")
        candidates = _propagate_labels(
            lookup_join(active_edges, frontier, ["node"]).repartition(
                num_tasks, "share"
            )
        )
    return min_label_per_node(_union_labels(merged_labels + recent_labels))


def min_label_per_node(labels: DataFrame) -> DataFrame:
    """Return the minimum label for each node, comparing the other columns from left to right."""
    min_label = F.min(struct(*labels.drop("node").columns)).alias("best")
    return labels.groupBy("node").agg(min_label).select("node", "best.*")


def _union_labels(label_dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, label_dfs).select("node", "hops", "source")


def _filter_improved_labels(
    candidates: DataFrame, known_labels: list[DataFrame]
) -> DataFrame:
    """Return the candidate labels that improve on all known labels for their node.

    Known labels are only shuffled for nodes that have a candidate.
    """
    candidates = materialize_with_stats(_union_labels([candidates]))
    existing_labels = (
        _union_labels(known_labels)
        .join(candidates, "node", "left_semi")
        .withColumn("new", lit(False))
    )
    return (
        min_label_per_node(
            existing_labels.union(candidates.withColumn("new", lit(True)))
        )
        .where("new")
        .drop("new")
    )


def _get_edges_per_task(edges: DataFrame) -> int:
    return int(edges.sparkSession.conf.get(EDGES_PER_TASK_SETTING, str(EDGES_PER_TASK)))


def _compute_task_count(
    edges: DataFrame, edges_per_task: int, min_tasks: int | None = None
) -> int:
    parallelism = min(
        get_shuffle_partitions(edges),
        edges.sparkSession.sparkContext.defaultParallelism,
    )
    return max(min_tasks or parallelism, math.ceil(edges.count() / edges_per_task))


def _assign_edge_partitions(edges: DataFrame, edges_per_task: int) -> DataFrame:
    """Add a partition key, ``share``, that co-locates the edges of each component.

    A component too large for one task is flagged as ``divided`` and hash-partitioned by edge. Its
    chain segments stay together, since splitting them would cost one iteration per hop.
    """
    component_edges = materialize(
        lookup_join(edges, connected_components(edges, edges_per_task), ["node"])
    )
    split_flags = component_edges.groupBy("component").agg(
        (count("*") > edges_per_task).alias("divided")
    )
    flagged_edges = materialize(
        salted_lookup(component_edges, split_flags, ["component"])
    )
    segments = _find_chain_segments(flagged_edges.where("divided"), edges_per_task)
    split_key = coalesce("stretch", xxhash64("node", "next"))
    partition_key = when(col("divided"), split_key).otherwise(col("component"))
    return lookup_join(flagged_edges, segments, ["node"]).withColumn(
        "share", partition_key
    )


def _find_chain_segments(edges: DataFrame, edges_per_task: int) -> DataFrame:
    """Return ``(node, stretch)``, where ``stretch`` identifies a segment of an unbranched chain.

    Chains are split at nodes selected by hash so that each segment fits in a task.
    """
    is_split_point = pmod(xxhash64("node"), lit(math.ceil(edges_per_task / 10))) == 0
    chain_nodes = (
        edges.groupBy("node").count().where((col("count") <= 2) & ~is_split_point)
    )
    for endpoint in ("node", "next"):
        edges = lookup_join(
            edges,
            chain_nodes.select(col("node").alias(endpoint)),
            [endpoint],
            "left_semi",
        )
    components = connected_components(edges.select("node", "next"), edges_per_task)
    return components.withColumnRenamed("component", "stretch")


def _propagate_labels(labelled_edges: DataFrame) -> DataFrame:
    input_df = labelled_edges.select("node", "next", "hops", "source")
    return input_df.mapInArrow(
        _propagate_partition_labels, "hops int, source bigint, node bigint"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node has exactly one parent and every parent is a root."""
    endpoints = edges.select(posexplode(array("node", "parent")).alias("side", "end"))
    node_stats = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), count("*").alias("edges")
    )
    return node_stats.where((col("side") == 0) & (col("edges") > 1)).isEmpty()


def _shortcut_to_grandparents(edges: DataFrame) -> DataFrame:
    grandparents = (
        edges.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    return lookup_join(edges, grandparents, ["parent"]).select(
        "node", coalesce("grandparent", "parent").alias("parent")
    )


def _find_partition_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batch_list := list(batches):
        edges = pa.Table.from_batches(batch_list)
        yield compute_spanning_stars(
            edges["node"].to_numpy(), edges["parent"].to_numpy()
        )


def compute_spanning_stars(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Reduce a partition's edges to ``(node, parent)``, with the lowest connected node as parent."""
    nodes, endpoint_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    pairs = endpoint_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while pairs.size:
        np.minimum.at(root, pairs.max(axis=0), pairs.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        pairs = root[pairs]
        pairs = pairs[:, pairs[0] != pairs[1]]
    is_child = nodes[root] != nodes
    return pa.record_batch({"node": nodes[is_child], "parent": nodes[root][is_child]})


def _propagate_partition_labels(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run multi-source Dijkstra over one partition's edges, starting from its labelled nodes."""
    adjacency, labels = defaultdict(list), {}
    for batch in batches:
        for node, neighbour, hops, source in zip(
            *batch.to_pydict().values(), strict=True
        ):
            adjacency[node].append(neighbour)
            if hops is not None:
                labels[node] = (hops, source, node)
    queue = sorted(labels.values())
    while queue:
        hops, source, node = heapq.heappop(queue)
        for neighbour in adjacency.pop(node, ()):
            label = (hops + 1, source, neighbour)
            if neighbour not in labels or label < labels[neighbour]:
                labels[neighbour] = label
                heapq.heappush(queue, label)
    yield pa.RecordBatch.from_struct_array(pa.array(labels.values(), _LABEL_TYPE))

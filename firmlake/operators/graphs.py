"""Shuffle-based graph algorithms. Each iteration is written to the shared checkpoint directory."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmlake.functions.measures import total
from firmlake.functions.shipping import register_pickle_by_value
from firmlake.operators.frames import union_all
from firmlake.operators.joins import join_summary
from firmlake.store.scratch import materialize, materialize_measured

register_pickle_by_value(__name__)


def connected_components(
    edges: DataFrame, chunk_edges: int = 2_000_000, edge_count: int | None = None
) -> DataFrame:
    """Label each ``node`` of the undirected edges (``a``, ``b``) with its ``component`` id.

    The id is that of an arbitrary member. Each iteration ranks the nodes by a new hash, merges the
    edges within each task into clusters labeled by their lowest-ranked node, and continues with the
    graph of overlapping clusters. This contracts the graph by a constant factor on average, so even
    a long chain takes a logarithmic number of iterations (Łącki, Mirrokni and Włodarczyk,
    "Connected Components at Scale via Local Contractions", 2018).

    A task merges ``chunk_edges`` edges at a time, and a hub's edges are split across many tasks.
    Fuller chunks mean fewer iterations, so pass ``edge_count`` if it is known.
    """
    levels: list[DataFrame] = []
    while True:
        memberships, metrics = materialize_measured(
            _assign_clusters(edges, len(levels), chunk_edges, edge_count),
            overlaps=F.expr("count_if(cluster <> component)"),
        )
        levels.append(
            memberships.filter("cluster = component").select("node", "component")
        )
        if metrics["overlaps"] == 0:
            break
        edges = memberships.filter("cluster <> component").selectExpr(
            "cluster a", "component b"
        )
        edge_count = metrics["overlaps"]

    components = levels.pop()
    for level in reversed(levels):
        merged = level.join(
            components.toDF("component", "merged_into"), "component", "left"
        )
        components = merged.selectExpr(
            "node", "coalesce(merged_into, component) as component"
        )
    return materialize(components) if levels else components


def _assign_clusters(
    edges: DataFrame, seed: int, chunk_edges: int, edge_count: int | None
) -> DataFrame:
    """Return (``node``, ``cluster``) pairs; ``component`` is the node's lowest-ranked cluster."""
    ranked = edges.withColumns(
        {f"{end}_rank": F.xxhash64(F.lit(seed), end) for end in ("a", "b")}
    )
    partitioned = ranked.withColumn("later_end", F.greatest("a_rank", "b_rank"))
    partitioned = partitioned.hint("rebalance", "later_end")
    memberships = (
        (
            partitioned
            if edge_count is None
            else partitioned.coalesce(edge_count // chunk_edges + 1)
        )
        # Use a total order so that a retried task produces identical chunks.
        .sortWithinPartitions("later_end", "a_rank", "b_rank").mapInArrow(
            partial(_cluster_edge_chunks, chunk_edges), "node string, cluster string"
        )
    )
    # A node has one row per chunk that it occurs in, regardless of its degree.
    component = F.min_by("cluster", F.xxhash64(F.lit(seed), "cluster")).over(
        Window.partitionBy("node")
    )
    return memberships.withColumn("component", component).distinct()


def _cluster_edge_chunks(
    chunk_edges: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunk: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        for start in range(0, len(batch), chunk_edges):
            chunk.append(batch.slice(start, chunk_edges))
            size += len(chunk[-1])
            if size >= chunk_edges:
                yield _find_local_components(pa.concat_batches(chunk))
                chunk, size = [], 0
    if chunk:
        yield _find_local_components(pa.concat_batches(chunk))


def _find_local_components(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Map each node in a batch of edges to the lowest-ranked node in its local component."""
    endpoints = pa.concat_arrays([edges["a"], edges["b"]]).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[codes] = np.concatenate([edges["a_rank"], edges["b_rank"]])
    rank_order = np.argsort(ranks)
    a, b = np.split(np.argsort(rank_order)[codes], 2)
    parent = np.arange(len(ranks))
    while (unmerged := a != b).any():
        a, b = a[unmerged], b[unmerged]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        a, b = parent[a], parent[b]
    nodes = endpoints.dictionary.take(rank_order)
    return pa.record_batch({"node": nodes, "cluster": nodes.take(parent)})


def distances_to_sinks(edges: DataFrame, max_branches: int = 8) -> DataFrame:
    """Compute the shortest ``distance`` from each ``node`` to each reachable ``sink``.

    Edges are directed from ``a`` to ``b``, and a sink has no outgoing edges. Each iteration joins
    every unfinished path to the paths that start at its endpoint. This doubles the path length, so
    a chain takes a logarithmic number of iterations. The search stops when an iteration makes no
    improvement, so it also terminates on cycles.

    Doubling through a hub would cross join its incoming and outgoing paths. A path therefore pauses
    at a node with more than ``max_branches`` unfinished outgoing paths, and reuses that node's
    results as they finish. Once unfinished paths exceed twice the edge count, they pause at every
    branching node. Pausing only costs extra iterations.
    """
    edges = materialize(edges)
    non_sinks = edges.selectExpr("a as b", "false as done").distinct()
    flagged_edges = join_summary(edges, non_sinks, ["b"], "left")
    paths, metrics = _materialize_shortest_paths(
        flagged_edges.selectExpr("a", "b", "done is null as done", "1 as distance")
    )
    path_limit, improved = 2 * metrics["rows"], True
    while improved and metrics["unfinished"] > 0:
        branch_limit = max_branches if metrics["unfinished"] <= path_limit else 1
        previous_progress = metrics["finished"], metrics["length"]
        paths, metrics = _materialize_shortest_paths(_extend_paths(paths, branch_limit))
        improved = (metrics["finished"], metrics["length"]) != previous_progress
    return paths.filter("done").selectExpr("a as node", "b as sink", "distance")


def _materialize_shortest_paths(paths: DataFrame) -> tuple[DataFrame, dict]:
    """Materialize the shortest path for each pair of endpoints, and collect progress metrics."""
    return materialize_measured(
        paths.groupBy("a", "b", "done").agg(F.min("distance").alias("distance")),
        unfinished=F.count_if(~F.col("done")),
        finished=F.count_if("done"),
        length=total(F.when(F.col("done"), F.col("distance"))),
    )


def _extend_paths(paths: DataFrame, max_branches: int) -> DataFrame:
    """Keep finished paths, and extend the others with the paths that start at their endpoints."""
    finished = paths.filter("done")
    unfinished = paths.filter("not done")
    hubs = unfinished.groupBy("a").count().filter(F.col("count") > max_branches)
    self_loops = hubs.selectExpr("a", "a as b", "false as done", "0 as distance")
    suffixes = union_all(
        [finished, self_loops, join_summary(unfinished, hubs, ["a"], "left_anti")]
    )
    extended = (
        unfinished.selectExpr("a as start", "b as a", "distance as so_far")
        .join(suffixes, "a")
        .filter("start <> b")
        .selectExpr("start as a", "b", "done", "so_far + distance as distance")
    )
    return finished.unionByName(extended)

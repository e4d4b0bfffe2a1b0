"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from refinery.operators.lookup import lookup
from refinery.session import task_rows
from refinery.sources.scratch import MaterializedFrame, stage

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` of each connected `node`, given undirected bigint edges (a, b).

    A component is identified by one of its nodes. Each iteration merges every node into the
    neighbour with the smallest hash, shrinking the graph by a constant factor, so long chains take
    a logarithmic number of iterations. Every iteration is materialized to shared storage. Once
    the remaining edges fit in one task, they are resolved with union-find.
    """
    edges = stage(_deduplicate_edges(edges)).rows
    leader_mappings: list[MaterializedFrame] = []
    while edges.count() > task_rows(edges.sparkSession):
        leaders = stage(_select_leaders(edges, seed=len(leader_mappings)))
        leader_mappings.append(leaders)
        for endpoint in ("a", "b"):
            edges = lookup(edges.withColumnRenamed(endpoint, "node"), leaders, "node")
            edges = edges.drop("node").withColumnRenamed("leader", endpoint)
        edges = stage(_deduplicate_edges(edges)).rows

    labels = edges.coalesce(1).mapInArrow(_union_find, "node bigint, component bigint")
    for leaders in reversed(leader_mappings):
        labels = lookup(
            leaders.rows, labels.withColumnRenamed("node", "leader"), "leader"
        )
        labels = labels.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the smallest hash among itself and its neighbours."""
    candidates = [
        struct(xxhash64(col, lit(seed)), F.col(col).alias("id")) for col in ("a", "b")
    ]
    return (
        edges.select(
            explode(array("a", "b")).alias("node"), least(*candidates).alias("draw")
        )
        .groupBy("node")
        .agg(F.min("draw")["id"].alias("leader"))
    )


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parent: dict[int, int] = {}

    def find_root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = node = parent[parent[node]]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            parent[find_root(a)] = find_root(b)
    nodes = list(parent)
    columns = [pa.array(nodes, pa.int64()), pa.array(map(find_root, nodes), pa.int64())]
    yield pa.record_batch(columns, ["node", "component"])

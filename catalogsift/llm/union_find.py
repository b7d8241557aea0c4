"""Distributed union-find: each task unions its local edges, and joins perform path compression."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogsift.llm.arrays import Batches
from catalogsift.operators.skew import join_salted
from catalogsift.sources.workspace import stash

LINK_SCHEMA = "node long, root long"


def find_roots(edges: DataFrame, nodes_in_memory: int = 500_000) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    Each edge must point from a ``node`` to a smaller ``root``. Iterates until all trees are flat.
    """
    while True:
        by_node = edges.repartition("node").sortWithinPartitions("node")
        merged = by_node.mapInArrow(
            lambda batches: _union_links(batches, nodes_in_memory), LINK_SCHEMA
        )
        forest = stash(merged, "forest")
        if _is_flat(forest):
            return forest
        parents = forest.groupBy("node").agg(F.min("root")).toDF("root", "above")
        joined = join_salted(forest, parents, ["root"], ["node"], "left")
        edges = joined.select("node", F.coalesce("above", "root").alias("root"))


def _is_flat(forest: DataFrame) -> bool:
    """Return whether no node has two parents, or both a parent and a child."""
    children = forest.select("node", F.lit(True).alias("is_child"))
    nodes = children.union(forest.select("root", F.lit(False)))
    not_flat = F.bool_or("is_child") & (F.count("*") > 1)
    return (
        nodes.groupBy("node")
        .agg(not_flat.alias("is_tangled"))
        .filter("is_tangled")
        .count()
        == 0
    )


def _union_links(batches: Batches, nodes_in_memory: int) -> Batches:
    sets, previous_node = _DisjointSets(), None
    for batch in batches:
        for node, root in zip(batch["node"].to_pylist(), batch["root"].to_pylist()):
            # Flush only between nodes, or a node's parents might never be merged.
            if node != previous_node and len(sets.parents) >= nodes_in_memory:
                yield sets.links()
                sets = _DisjointSets()
            sets.unite(node, root)
            previous_node = node
    yield sets.links()


class _DisjointSets:
    def __init__(self) -> None:
        self.parents: dict[int, int] = {}

    def find(self, node: int) -> int:
        path = []
        while node in self.parents:
            path.append(node)
            node = self.parents[node]
        self.parents.update(dict.fromkeys(path, node))
        return node

    def unite(self, left: int, right: int) -> None:
        low, high = sorted((self.find(left), self.find(right)))
        if low != high:
            self.parents[high] = low

    def links(self) -> pa.RecordBatch:
        nodes = list(self.parents)
        schema = pa.schema({"node": pa.int64(), "root": pa.int64()})
        return pa.record_batch(
            {"node": nodes, "root": list(map(self.find, nodes))}, schema=schema
        )

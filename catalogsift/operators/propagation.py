"""Pregel-style message passing over graph edges, with one join and one aggregation per hop.

In each hop, every ``active`` node sends its row to its neighbours, and each node aggregates the
incoming messages with its own row, if any. A node enters the state when it is first reached and
is removed when it is finished, so only the frontier is shuffled.

Partial aggregation handles skew from nodes with a high in-degree. For nodes with a high out-degree,
neighbours are split into bounded-size salt buckets (``lane``), which form separate join keys.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogsift.operators.skew import join_salted
from catalogsift.sources.workspace import checkpoint, stash

LANE_SIZE = 50_000
HOPS_PER_CHECKPOINT = 5
# Compact finished rows into one table once they span this many DataFrames.
MAX_FINISHED_PARTS = 4

_FACTS = ["links_out", "links_in"]


def own(column: str) -> Column:
    """Aggregate to the node's own value before the hop, or null if it was not in the state."""
    return F.max(F.when(F.col("is_own"), F.col(column)))


def node_degree(column: str) -> Column:
    """Aggregate to the node's ``links_out`` or ``links_in``, even if it was not in the state."""
    return F.max(f"target.{column}")


def message_value(value: Column) -> Column:
    """Return an aggregation input: ``value`` for incoming messages, null for the node's own row."""
    return F.when(~F.col("is_own"), value)


class AdjacencyGraph:
    """A directed graph, materialized once as adjacency lists and reused across hops.

    Attributes:
        nodes: One row per ``node`` at either end of an edge, with ``links_out`` and ``links_in``.
            A state is a subset of these rows plus ``active`` and any value columns.
    """

    def __init__(self, edges: DataFrame, graph: Sequence[str] = ("db",)) -> None:
        """Build from distinct, materialized ``src`` to ``dst`` edges within each ``graph``."""
        self._graph = list(graph)
        self._node = [*graph, "node"]
        endpoints = edges.select(
            *graph, F.posexplode(F.array("src", "dst")).alias("end", "node")
        )
        degrees = F.count_if(F.col("end") == 0).alias("links_out"), F.sum("end").alias(
            "links_in"
        )
        self.nodes = stash(endpoints.groupBy(*self._node).agg(*degrees), "nodes")

        targets = self.nodes.select(
            *graph, F.col("node").alias("dst"), _node_struct().alias("target")
        )
        skewed_nodes = self.nodes.filter(_salt_bucket_count() > 1).select(
            *self._node, _salt_bucket_count().alias("lanes")
        )
        salt = F.pmod(F.xxhash64("dst"), F.coalesce("lanes", F.lit(1)))
        adjacency_lists = (
            join_salted(edges, targets, [*graph, "dst"], spread_by=["src"])
            .withColumnRenamed("src", "node")
            .join(skewed_nodes, self._node, "left")
            .groupBy(*self._node, salt.alias("lane"))
            .agg(F.collect_list("target").alias("neighbours"))
        )
        self._lists = stash(adjacency_lists, "neighbours")

    def spread(
        self,
        state: DataFrame,
        updates: Mapping[str, Column],
        final: Column | None = None,
        max_hops: float = inf,
        revisits: bool = False,
    ) -> DataFrame:
        """Propagate until no node is active or ``max_hops`` is reached; return all visited nodes.

        ``updates`` holds the aggregates that compute a node's new columns in each hop. Inactive
        nodes that satisfy ``final`` are moved out of the working state. Set ``revisits`` if
        finished nodes can be reached again, so that those visits are ignored.
        """
        run_hop = self._hop(updates)
        finished_dfs = []
        while True:
            for _ in range(min(HOPS_PER_CHECKPOINT, max_hops)):
                state, max_hops = run_hop(state), max_hops - 1
            if revisits and finished_dfs:
                state = state.join(
                    reduce(DataFrame.unionByName, finished_dfs), self._node, "left_anti"
                )
            state = checkpoint(state)
            if max_hops == 0 or state.filter("active").isEmpty():
                return reduce(DataFrame.unionByName, finished_dfs, state)
            if final is not None:
                is_finished = final & ~F.col("active")
                finished_dfs.append(state.filter(is_finished))
                state = state.filter(~is_finished)
            if len(finished_dfs) >= MAX_FINISHED_PARTS:
                finished_dfs = [
                    stash(reduce(DataFrame.unionByName, finished_dfs), "finished")
                ]

    def _hop(self, updates: Mapping[str, Column]) -> Callable[[DataFrame], DataFrame]:
        is_active = F.col("active")
        salt = F.explode(
            F.sequence(
                F.lit(0), F.when(is_active, _salt_bucket_count() - 1).otherwise(0)
            )
        )
        recipients = F.coalesce(F.when(is_active, F.col("neighbours")), F.array())
        targets = F.posexplode(F.concat(F.array(_node_struct()), recipients)).alias(
            "position", "target"
        )
        is_own = F.col("position") == 0
        target_key = [*self._graph, F.col("target.node").alias("node")]
        degrees = {name: node_degree(name) for name in _FACTS}
        aggregates = [
            value.alias(name) for name, value in {**degrees, **updates}.items()
        ]

        def run_hop(state: DataFrame) -> DataFrame:
            return (
                state.withColumn("lane", salt)
                .join(self._lists, [*self._node, "lane"], "left")
                .select("*", targets)
                .withColumn("is_own", is_own)
                .groupBy(*target_key)
                .agg(*aggregates)
            )

        return run_hop


def _node_struct() -> Column:
    return F.struct("node", *_FACTS)


def _salt_bucket_count() -> Column:
    return F.greatest(F.ceil(F.col("links_out") / LANE_SIZE), F.lit(1))

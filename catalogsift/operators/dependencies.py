"""Dependency graph algorithms over mentions: distinct ``db``, ``from_id``, ``to_id`` edges.

The graph has no self-loops or cross-database edges. All databases are traversed together, one
distributed hop at a time and to any depth, so no graph has to fit in a single task.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogsift.operators.propagation import (
    AdjacencyGraph,
    node_degree,
    own,
    message_value,
)
from catalogsift.operators.skew import join_salted
from catalogsift.sources.schemas import OBJECT_KEY
from catalogsift.sources.workspace import checkpoint, stash

DAMPING = 0.85
BASE_IMPORTANCE = 0.15
MERGE_HOPS = 5

_NODE = ["db", "node"]
_DIRECTIONS = [True, False]


def dependents(mentions: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the ``seeds``, which must be distinct, and all their transitive dependents.

    ``hops`` is the shortest path length to a seed; ``seed_id`` is the lowest seed at that distance.
    """
    graph = AdjacencyGraph(
        stash(_to_directed_edges(mentions, "to_id", "from_id"), "links")
    )
    initial_state = (
        seeds.select("db", F.col("object_id").alias("node"))
        .join(graph.nodes, _NODE, "left")
        .withColumns(
            {"hops": F.lit(0), "seed_id": F.col("node"), "active": F.lit(True)}
        )
    )
    updates = {
        "hops": F.coalesce(own("hops"), F.min("hops") + 1),
        "seed_id": F.coalesce(own("seed_id"), F.min("seed_id")),
        "active": own("hops").isNull(),
    }
    visited = graph.spread(initial_state, updates, final=F.lit(True), revisits=True)
    return _key_by_object(visited, "hops", "seed_id")


def waves(mentions: DataFrame) -> DataFrame:
    """Return each linked object's topological level (``wave``) and dependency count (``needs``).

    An object's level is one above the highest of its dependencies, and is propagated once all of
    them are resolved. Objects in or leading to a cycle never resolve and get a null ``wave``.
    """
    graph = AdjacencyGraph(
        stash(_to_directed_edges(mentions, "to_id", "from_id"), "links")
    )
    roots = graph.nodes.filter(F.col("links_in") == 0).withColumns(
        {"reports": F.lit(0), "wave": F.lit(0), "active": F.lit(True)}
    )
    new_messages = F.count(message_value(F.col("wave")))
    total_messages = F.coalesce(own("reports"), F.lit(0)) + new_messages
    updates = {
        "reports": total_messages,
        "wave": F.greatest(own("wave"), F.max(message_value(F.col("wave"))) + 1),
        "active": (new_messages > 0) & (total_messages == node_degree("links_in")),
    }
    is_ready = F.col("reports") == F.col("links_in")
    levels = (
        graph.spread(roots, updates, final=is_ready)
        .filter(is_ready)
        .select(*_NODE, "wave")
    )
    dependency_count = F.col("links_in").alias("needs")
    return _key_by_object(
        graph.nodes.join(levels, _NODE, "left"), "wave", dependency_count
    )


def importance(
    mentions: DataFrame, objects: DataFrame, iterations: int = 20
) -> DataFrame:
    """Compute unnormalized PageRank for the distinct ``objects``, with an initial rank of 1.

    ``mentioned_by`` is the object's in-degree. The rank is accumulated as a series, where ``flow``
    is the contribution from paths of the current length. An object has converged once no path of
    that length reaches it, which happens early for most objects.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    graph = AdjacencyGraph(
        stash(_to_directed_edges(mentions, "from_id", "to_id"), "links")
    )
    initial = {"flow": F.lit(1.0), "earlier": F.lit(0.0), "active": F.lit(True)}
    flow = F.col("flow")
    inflow = DAMPING * F.sum(message_value(F.try_divide(flow, "links_out")))
    updates = {
        "flow": inflow,
        "earlier": own("earlier") + F.coalesce(own("flow"), F.lit(0.0)),
        "active": inflow.isNotNull(),
    }
    ranks = _key_by_object(
        graph.spread(
            graph.nodes.withColumns(initial),
            updates,
            flow.isNull(),
            max_hops=iterations,
        ),
        (BASE_IMPORTANCE * F.col("earlier") + F.coalesce(flow, F.lit(0.0))).alias(
            "importance"
        ),
        F.col("links_in").alias("mentioned_by"),
    )
    defaults = {"importance": BASE_IMPORTANCE, "mentioned_by": 0}
    return objects.select(*OBJECT_KEY).join(ranks, OBJECT_KEY, "left").fillna(defaults)


def connected_components(mentions: DataFrame) -> DataFrame:
    """Return the lowest id and the size of each linked object's weakly connected component.

    Each pass runs a few hops of label propagation, then contracts nodes that share a label. The
    graph shrinks by a constant factor per pass, so even a long chain needs few passes.
    """
    undirected = _with_reverse_edges(_to_directed_edges(mentions, "from_id", "to_id"))
    edges = stash(undirected.drop("forward").distinct(), "links")
    mappings = []
    while not mappings or not edges.isEmpty():
        graph = AdjacencyGraph(edges)
        state = graph.spread(
            _init_labels(graph), _min_hash_label(), max_hops=MERGE_HOPS
        )
        labels = state.select(*_NODE, "label")
        mappings.append(labels)
        cross_edges = _join_endpoint_labels(edges, labels).filter(
            "src_label != dst_label"
        )
        edges = stash(
            _to_directed_edges(cross_edges, "src_label", "dst_label").distinct(),
            "links",
        )

    def relabel(coarser: DataFrame, finer: DataFrame) -> DataFrame:
        lookup = coarser.toDF("db", "label", "merged_into")
        joined = join_salted(
            finer, lookup, ["db", "label"], spread_by=["node"], how="left"
        )
        return joined.select(*_NODE, F.coalesce("merged_into", "label").alias("label"))

    return _with_component_stats(
        checkpoint(reduce(relabel, reversed(mappings))), "group"
    )


def rings(mentions: DataFrame) -> DataFrame:
    """Return objects in cycles, with the lowest id and size of their strongly connected component.

    The minimum-hash label is propagated forward and backward among objects with no topological
    level. An object that gets the same label in both directions is in that label's component. Any
    other component shares one label pair, so edges between pairs are dropped before the next pass.
    """
    mentions = stash(mentions.select("db", "from_id", "to_id"), "mentions")
    unresolved = (
        waves(mentions).filter(F.isnull("wave")).withColumnRenamed("object_id", "to_id")
    )
    candidate_edges = mentions.join(unresolved, ["db", "to_id"], "left_semi")
    edges = stash(_to_directed_edges(candidate_edges, "from_id", "to_id"), "links")
    forward, backward = (
        F.max(F.when(F.col("forward") == d, F.col("label"))) for d in _DIRECTIONS
    )
    in_scc = F.col("label")[0] == F.col("label")[1]
    components = []
    while not components or not edges.isEmpty():
        graph = AdjacencyGraph(_with_reverse_edges(edges), graph=["db", "forward"])
        state = graph.spread(_init_labels(graph), _min_hash_label())
        labels = state.groupBy(*_NODE).agg(F.array(forward, backward).alias("label"))
        components.append(labels.filter(in_scc).withColumn("label", F.col("label")[0]))
        pending = _join_endpoint_labels(edges, labels.filter(~in_scc)).filter(
            "src_label = dst_label"
        )
        edges = stash(_to_directed_edges(pending, "src", "dst"), "links")
    members = checkpoint(reduce(DataFrame.unionByName, components))
    return _with_component_stats(members, "ring").filter(F.col("ring_size") > 1)


def _to_directed_edges(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    return df.select("db", src_col, dst_col).toDF("db", "src", "dst")


def _key_by_object(state: DataFrame, *columns: Column | str) -> DataFrame:
    return state.select("db", F.col("node").alias("object_id"), *columns)


def _with_reverse_edges(edges: DataFrame) -> DataFrame:
    """Emit each three-column edge in both directions; ``forward`` marks the original."""
    edges = edges.toDF("db", "one", "other").withColumn(
        "forward", F.explode(F.lit(_DIRECTIONS))
    )
    src = F.col("one")
    dst = F.col("other")
    is_forward = F.col("forward")
    return edges.select(
        "db",
        F.when(is_forward, src).otherwise(dst).alias("src"),
        F.when(is_forward, dst).otherwise(src).alias("dst"),
        is_forward,
    )


def _init_labels(graph: AdjacencyGraph) -> DataFrame:
    return graph.nodes.withColumns(
        {"label": F.col("node"), "active": F.col("links_out") > 0}
    )


def _min_hash_label() -> dict[str, Column]:
    """Pick the label with the lowest hash; raw ids ascending along a chain merge one at a time."""
    min_label = F.min_by("label", F.xxhash64("label"))
    return {"label": min_label, "active": min_label != own("label")}


def _join_endpoint_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``src_label`` and ``dst_label``, dropping edges with an unlabelled endpoint."""
    labelled = edges
    for endpoint, other_endpoint in [("src", "dst"), ("dst", "src")]:
        lookup = labels.toDF("db", endpoint, f"{endpoint}_label")
        labelled = join_salted(
            labelled, lookup, ["db", endpoint], [other_endpoint], among=edges
        )
    return labelled


def _with_component_stats(members: DataFrame, prefix: str) -> DataFrame:
    aggs = {f"{prefix}_id": F.min("node"), f"{prefix}_size": F.count("*")}
    stats = members.groupBy("db", "label").agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )
    return _key_by_object(
        join_salted(members, stats, ["db", "label"], spread_by=["node"]), *aggs
    )

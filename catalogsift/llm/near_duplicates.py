"""Near-duplicate detection using SuperMinHash banding, exact verification and union-find.

Identical texts collapse into one node. Nodes that share an LSH bucket are candidates, and are
grouped into a neighbourhood by the bucket's minimum node id, its pivot. Each neighbourhood is
verified in tiles of bounded size, so candidate pairs are never materialised as rows, and pairs that
are already connected are skipped.

A text may belong to dozens of neighbourhoods, but the first pass shuffles it only to that of its
minimum pivot, its home partition. This resolves most neighbourhoods, and connects a large cluster
of true duplicates in linear time. Members that are still disconnected and have not been compared
are then screened tile by tile using compact sketches. Overlapping neighbourhoods are merged for
this pass, and each pair is considered only in its first matching band. Only texts that the sketches
cannot rule out are shuffled again, so no link is lost.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from catalogsift.llm.arrays import (
    Batches,
    counts_to_offsets,
    split_batches,
    concat_ranges,
    release_memory,
    with_memory_release,
)
from catalogsift.llm.bloom import BloomFilter, bloom_join
from catalogsift.llm.columns import WORD, text_digest, text_or_empty
from catalogsift.llm.parity_sketches import (
    fold_to_common_width,
    symmetric_difference_lower_bounds,
    build_sketches,
)
from catalogsift.llm.superminhash import (
    ShingleSets,
    band_buckets,
    rows_per_band,
    signatures,
)
from catalogsift.llm.union_find import LINK_SCHEMA, find_roots
from catalogsift.operators.skew import join_salted
from catalogsift.sources.workspace import materialize_with_cleanup, stash

# A text's weight is its shingle count plus this overhead, which also bounds the texts per tile.
# Weights are capped so that any two texts fit in one tile, regardless of length.
_TEXT_WEIGHT = 256
_PORTION_BYTES = 1 << 19
_SKETCHES_AT_ONCE = 64
_SEAT = ["pivot", "tile", "node", "root"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose ``width``-word shingle sets meet a Jaccard ``threshold``.

    ``tile_shingles`` is roughly how many shingles a task compares at once. It does not affect
    results.
    """

    width: int = 5
    threshold: float = 0.8
    tile_shingles: int = 400_000

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and a threshold above 0 and at most 1"
            )

    def holds(
        self, intersection: np.ndarray | Column, union: np.ndarray | Column
    ) -> np.ndarray | Column:
        """Check intersection and union sizes against the threshold, using integer arithmetic."""
        ratio = Fraction(str(self.threshold)).limit_denominator()
        return intersection * ratio.denominator >= union * ratio.numerator


def group_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Words are split on ASCII whitespace, with A to Z lowercased. Every link is verified on the full
    shingle sets. ``component_id`` is the minimum id in the connected component, and the document
    with that id is marked ``kept``.

    A text that is null or has no words has no shingles or links. Each input row produces one output
    row, and rows are linked only by text, not by matching ids. A component's id is null only if all
    its ids are null. Other columns are ignored, and empty input returns no rows. Texts are never
    truncated, so each must fit in the memory of one task.
    """
    signature_df, groups = _group_texts(documents, similarity)
    rows = signature_df.select("doc_id", "n_shingles", "digest", "row")
    component = F.coalesce("component_id", "doc_id")
    return join_salted(rows, groups, ["digest"], ["row"], "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one full row per group found by `group_near_duplicates`, even if several tie on id."""
    groups = materialize_with_cleanup(
        lambda: _group_texts(documents, similarity)[1], "groups"
    )
    has_words = text_or_empty().rlike(WORD)
    wrapped = documents.filter(has_words).select(
        "doc_id", text_digest().alias("digest"), F.struct("*").alias("row")
    )
    possible_duplicates, unique = BloomFilter(groups, "digest").split(wrapped)
    # Identical texts are aggregated map-side, which avoids shuffling every copy in a large group.
    first_row = F.min_by("row", F.struct(F.isnull("doc_id"), "doc_id")).alias("row")
    is_false_positive = F.isnull("root")
    deduplicated = (
        possible_duplicates.groupBy("digest")
        .agg(first_row)
        .join(groups, "digest", "left")
        .filter(
            is_false_positive | F.col("row.doc_id").eqNullSafe(F.col("component_id"))
        )
        .groupBy("root", F.when(is_false_positive, F.col("digest")))
        .agg(F.min_by("row", "digest").alias("row"))
    )
    return (
        documents.filter(~has_words)
        .union(unique.select("row.*"))
        .union(deduplicated.select("row.*"))
    )


def _group_texts(
    documents: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the per-row signatures and the duplicate groups.

    The groups hold ``root`` and ``component_id`` for each digest with exact or near duplicates.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"),
        text_digest().alias("digest"),
        text_or_empty().alias("text"),
    )
    signature_df = texts.mapInArrow(
        lambda batches: with_memory_release(_compute_signatures(batches, similarity)),
        "doc_id long, digest binary, n_shingles long, buckets array<long>",
    )
    signature_df = stash(
        signature_df.withColumn("row", F.monotonically_increasing_id()), "signatures"
    )
    by_digest = signature_df.filter(F.col("n_shingles") > 0).groupBy("digest")
    max_weight = F.ceil(F.lit(similarity.tile_shingles / 2))
    nodes = by_digest.agg(
        F.min("row").alias("node"),
        F.min("doc_id").alias("first_id"),
        F.count("*").alias("copies"),
        F.least(F.min("n_shingles") + _TEXT_WEIGHT, max_weight).alias("weight"),
        F.first("buckets").alias("buckets"),
    )
    nodes = stash(nodes, "nodes")

    neighbours = _build_neighbourhoods(nodes)
    homes = _assign_home_partitions(neighbours, similarity)
    candidate_nodes = stash(nodes.join(homes.select("node"), "node"), "candidate-nodes")
    prefiltered = BloomFilter(candidate_nodes, "digest").possible(texts.drop("doc_id"))
    candidate_texts = prefiltered.dropDuplicates(["digest"]).join(
        candidate_nodes, "digest"
    )
    candidates = stash(
        candidate_texts.select("node", "buckets", "text"), "candidate-texts"
    )

    roots = find_roots(_verify(_assign_initial_tiles(homes), candidates, similarity))
    unresolved = _find_unresolved_neighbourhoods(neighbours, homes, roots, similarity)
    if not unresolved.isEmpty():
        members = stash(
            _prune_unlinkable_texts(
                _merge_neighbourhoods(unresolved), candidates, similarity
            ),
            "crowds",
        )
        tile_candidates = _filter_tile_candidates(members, candidates, similarity)
        links = stash(_verify(tile_candidates, candidates, similarity), "links")
        roots = roots if links.isEmpty() else find_roots(roots.union(links))

    members = _with_root(nodes.drop("buckets"), roots)
    components = members.groupBy("root").agg(
        F.min("first_id").alias("component_id"), F.sum("copies").alias("size")
    )
    grouped = join_salted(
        members, components.filter(F.col("size") > 1), ["root"], ["node"]
    )
    return signature_df, stash(
        grouped.select("digest", "root", "component_id"), "groups"
    )


def _build_neighbourhoods(nodes: DataFrame) -> DataFrame:
    """Return ``pivot``, ``node``, ``weight`` and the ``bands`` in which the node has that pivot."""
    members = nodes.select(
        "node", "weight", F.posexplode("buckets").alias("band", "bucket")
    )
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("n")
    )
    pivots = stash(buckets.filter(F.col("n") > 1).drop("n"), "pivots")
    grouped = bloom_join(members, pivots, "bucket", "node").groupBy(
        "pivot", "node", "weight"
    )
    return stash(grouped.agg(F.collect_list("band").alias("bands")), "neighbourhoods")


def _assign_home_partitions(
    neighbours: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each ``node`` with its ``home`` partition and that partition's number of ``tiles``."""
    homes = neighbours.groupBy("node", "weight").agg(F.min("pivot").alias("home"))
    n_tiles = F.ceil(F.sum("weight") / similarity.tile_shingles).alias("tiles")
    with_tile_counts = join_salted(
        homes, homes.groupBy("home").agg(n_tiles), ["home"], ["node"]
    )
    return stash(with_tile_counts.drop("weight"), "homes")


def _assign_initial_tiles(homes: DataFrame) -> DataFrame:
    """Hash the nodes of each home partition into tiles, adding the pivot to every tile.

    Multi-tile partitions are hashed with two salts, so each assignment connects the other's tiles.
    """
    salt = F.explode(F.sequence(F.lit(1), F.least("tiles", F.lit(2))))
    tile = F.array("deal", F.pmod(F.xxhash64("deal", "node"), "tiles")).alias("tile")
    with_pivot = F.explode(F.array("node", "home")).alias("node")
    non_pivots = homes.filter(F.col("node") != F.col("home")).withColumn("deal", salt)
    assignments = non_pivots.select(F.col("home").alias("pivot"), tile, with_pivot)
    return assignments.distinct().withColumn("root", F.col("node"))


def _find_unresolved_neighbourhoods(
    neighbours: DataFrame,
    homes: DataFrame,
    roots: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return neighbourhoods that span several components and did not share one initial tile.

    ``n`` is the member count, ``is_crowd`` is true if the members need several tiles, and
    ``district`` is the pivot's home partition.
    """
    members = neighbours.join(_with_root(homes, roots), "node")
    is_pivot = F.col("node") == F.col("pivot")
    all_in_home_partition = F.every(is_pivot | (F.col("home") == F.col("pivot")))
    already_compared = (all_in_home_partition | (F.min("home") == F.max("home"))) & (
        F.max("tiles") == 1
    )
    is_unresolved = (F.min("root") != F.max("root")) & ~already_compared
    pivot_stats = members.groupBy("pivot").agg(
        is_unresolved.alias("is_open"),
        F.count("*").alias("n"),
        (F.sum("weight") > similarity.tile_shingles).alias("is_crowd"),
        F.min_by("home", "node").alias("district"),
    )
    unresolved_pivots = pivot_stats.filter("is_open").drop("is_open")
    unresolved = join_salted(
        members, unresolved_pivots, ["pivot"], ["node"], among=neighbours
    )
    return stash(unresolved.drop("home", "tiles"), "unsettled")


def _merge_neighbourhoods(members: DataFrame) -> DataFrame:
    """Merge each ``district`` under one negative pivot id if that reduces the number of pairs."""
    merge_flags = (
        members.groupBy("district", "node")
        .agg(F.sum(F.col("n").cast("double")).alias("pairs"))
        .groupBy("district")
        .agg((F.count("*") ** 2 < F.sum("pairs")).alias("merges"))
    )
    pivot = F.when(F.col("merges"), -1 - F.col("district")).otherwise(F.col("pivot"))
    return (
        join_salted(members, merge_flags, ["district"], ["node"])
        .groupBy(pivot.alias("pivot"), "node", "root", "weight")
        .agg(
            F.flatten(F.collect_list("bands")).alias("bands"),
            F.max("is_crowd").alias("is_crowd"),
        )
    )


def _assign_remaining_tiles(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign tiles that pair each node outside its pivot's main component with all other nodes."""
    main_weight = F.col("main.weight")
    layouts = (
        members.groupBy("pivot", "root")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("pivot")
        .agg(
            F.max(F.struct("weight", "root")).alias("main"),
            F.sum("weight").alias("total"),
        )
        .filter(F.col("total") > main_weight)
        .select(
            "pivot",
            F.col("main.root").alias("main_root"),
            F.ceil(main_weight / similarity.tile_shingles).alias("main_parts"),
            F.ceil((F.col("total") - main_weight) / similarity.tile_shingles).alias(
                "stray_parts"
            ),
        )
    )
    # Parts of the main component have negative ids, and are paired only with parts outside it.
    is_outside_main = F.col("root") != F.col("main_root")
    node_hash = F.xxhash64("node")
    part = F.when(is_outside_main, F.pmod(node_hash, "stray_parts")).otherwise(
        -1 - F.pmod(node_hash, "main_parts")
    )
    first_partner = F.when(is_outside_main, -F.col("main_parts")).otherwise(0)
    return (
        join_salted(members, layouts, ["pivot"], ["node"])
        .withColumn(
            "partner", F.explode(F.sequence(first_partner, F.col("stray_parts") - 1))
        )
        .filter(F.col("partner") != part)
        .withColumns({"part": part, "tile": F.sort_array(F.array(part, "partner"))})
        .select("pivot", "tile", "part", "node", "root", "bands")
    )


def _prune_unlinkable_texts(
    members: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop texts with too many unique shingles to match anything from multi-tile neighbourhoods.

    This eliminates the oversized buckets caused by shared boilerplate.
    """

    def explode_shingles(batches: Batches) -> Batches:
        for batch in split_batches(batches, _PORTION_BYTES):
            sets = ShingleSets(batch["text"], similarity.width)
            node, size = (
                np.repeat(values, sets.sizes) for values in (batch["node"], sets.sizes)
            )
            hashes = sets.hashes().view(np.int64)
            yield pa.record_batch({"node": node, "size": size, "hash": hashes})

    unlinkable = (
        candidates.join(members.filter("is_crowd"), "node", "left_semi")
        .mapInArrow(explode_shingles, "node long, size long, hash long")
        .groupBy("hash")
        .agg(
            F.count("*").alias("n"),
            F.min("node").alias("node"),
            F.min("size").alias("size"),
        )
        .filter(F.col("n") == 1)
        .groupBy("node", "size")
        .count()
        .filter(~similarity.holds(F.col("size") - F.col("count"), F.col("size")))
        .withColumn("is_crowd", F.lit(True))
    )
    return members.join(unlinkable, ["node", "is_crowd"], "left_anti")


def _filter_tile_candidates(
    members: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the assignments from `_assign_remaining_tiles` that may still produce a link."""

    def compute_sketches(batches: Batches) -> Batches:
        for batch in split_batches(batches, _PORTION_BYTES):
            sets = ShingleSets(batch["text"], similarity.width)
            columns = {
                "size": sets.sizes,
                "sketch": build_sketches(sets.hashes(), sets.sizes),
            }
            yield pa.record_batch(
                {"node": batch["node"], "buckets": batch["buckets"], **columns}
            )

    def filter_tile(tile: pa.Table) -> pa.Table:
        return tile.select(_SEAT).filter(_has_candidate_link(tile, similarity))

    sketches = candidates.join(members, "node", "left_semi").mapInArrow(
        compute_sketches, "node long, buckets array<long>, size long, sketch binary"
    )
    assignments = _assign_remaining_tiles(members, similarity).join(sketches, "node")
    schema = "pivot long, tile array<long>, node long, root long"
    return stash(
        _group_by_tile(assignments).applyInArrow(filter_tile, schema), "hopeful"
    )


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def _verify(
    tiles: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def verify_tile(tile: pa.Table) -> pa.Table:
        links = _link_tile(tile, similarity)
        if tile.nbytes > _PORTION_BYTES:
            release_memory()
        return links

    return _group_by_tile(tiles.join(candidates, "node")).applyInArrow(
        verify_tile, LINK_SCHEMA
    )


def _group_by_tile(assignments: DataFrame) -> GroupedData:
    """Group by tile across all tasks. By default, Spark sizes tasks by bytes, not compute cost."""
    n_partitions = int(
        assignments.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return assignments.repartition(n_partitions, "pivot", "tile").groupBy(
        "pivot", "tile"
    )


def _compute_signatures(batches: Batches, similarity: SimilarityConfig) -> Batches:
    band_size = rows_per_band(similarity.threshold)
    for batch in split_batches(batches, _PORTION_BYTES):
        sets = ShingleSets(batch["text"], similarity.width)
        buckets = band_buckets(signatures(sets.hashes(), sets.sizes), band_size)
        offsets = np.arange(len(batch) + 1) * buckets.shape[1]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "digest": batch["digest"],
                "n_shingles": sets.sizes,
                "buckets": pa.ListArray.from_arrays(offsets, buckets.ravel()),
            }
        )


def _has_candidate_link(tile: pa.Table, similarity: SimilarityConfig) -> np.ndarray:
    """Return a mask of the nodes with a candidate link that this tile is responsible for."""
    buckets = _bucket_matrix(tile)
    has_candidate = np.zeros(len(tile), bool)
    for probe, matches in _find_sketch_candidates(tile, similarity):
        same_bucket = buckets[matches] == buckets[probe]
        is_assigned = same_bucket.any(axis=1) & np.isin(
            same_bucket.argmax(axis=1), tile["bands"][probe].as_py()
        )
        has_candidate[matches[is_assigned]] = True
        has_candidate[probe] |= is_assigned.any()
    return has_candidate


def _find_sketch_candidates(
    tile: pa.Table, similarity: SimilarityConfig
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each node outside the main component with its sketch matches in other components."""
    parts, sizes, roots = (tile[name].to_numpy() for name in ("part", "size", "root"))
    sketches, (low, high) = (
        fold_to_common_width(tile["sketch"]),
        tile["tile"][0].as_py(),
    )
    # A non-main part is compared with itself in the tile that pairs it with the first main part.
    probes = np.flatnonzero(parts == high)
    others = np.flatnonzero((parts == low) | (low == -1))
    for start in range(0, len(probes), _SKETCHES_AT_ONCE):
        batch = probes[start : start + _SKETCHES_AT_ONCE]
        min_difference = symmetric_difference_lower_bounds(
            sketches[batch], sketches[others]
        )
        total_size = sizes[batch, None] + sizes[others]
        is_candidate = similarity.holds(
            total_size - min_difference, total_size + min_difference
        )
        is_candidate &= roots[batch, None] != roots[others]
        for row in np.flatnonzero(is_candidate.any(axis=1)):
            yield batch[row], others[is_candidate[row]]


def _bucket_matrix(tile: pa.Table) -> np.ndarray:
    return tile["buckets"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)


def _link_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return links that merge the components of all similar texts in a tile that share a bucket."""
    sets = ShingleSets(tile["text"].combine_chunks(), similarity.width)
    buckets = _bucket_matrix(tile)
    initial_roots = tile["root"].to_numpy()
    roots = initial_roots.copy()

    doc_freq = np.bincount(sets.members)
    n_shared = np.add.reduceat(
        doc_freq[sets.members] > 1, sets.offsets[:-1], dtype=np.int64
    )
    # Start with the text whose shingles are most common, as it tends to link the rest in one pass.
    mean_doc_freq = (
        np.add.reduceat(doc_freq[sets.members], sets.offsets[:-1]) / sets.sizes
    )
    queue = np.argsort(-mean_doc_freq)
    queue = queue[similarity.holds(n_shared, sets.sizes)[queue]]
    last_seen_in = np.full(len(doc_freq), -1)

    for next_index, probe in enumerate(queue[:-1], 1):
        others = queue[next_index:][roots[queue[next_index:]] != roots[probe]]
        max_overlap = np.minimum(n_shared[probe], n_shared[others])
        others = others[
            similarity.holds(
                max_overlap, sets.sizes[probe] + sets.sizes[others] - max_overlap
            )
        ]
        others = others[(buckets[others] == buckets[probe]).any(axis=1)]
        if len(others):
            sizes = sets.sizes[others]
            last_seen_in[
                sets.members[sets.offsets[probe] : sets.offsets[probe + 1]]
            ] = probe
            in_probe = (
                last_seen_in[sets.members[concat_ranges(sets.offsets[others], sizes)]]
                == probe
            )
            overlap = np.add.reduceat(
                in_probe, counts_to_offsets(sizes)[:-1], dtype=np.int64
            )
            linked = others[
                similarity.holds(overlap, sets.sizes[probe] + sizes - overlap)
            ]
            roots_to_merge = roots[np.append(linked, probe)]
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    root_changed = roots != initial_roots
    return pa.table({"node": initial_roots[root_changed], "root": roots[root_changed]})

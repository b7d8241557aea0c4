"""Assign node IDs in a distributed trie.

In sorted order, each key shares a path prefix with the previous key and adds new nodes for the
rest. Keys are therefore range-partitioned into sorted slices, and each slice assigns IDs in one
scan. Any node shared by two slices lies on the path of a slice's first key, so those few paths get
their IDs up front. The work is proportional to the total key length, and no prefix is a hot key.
"""

from collections.abc import Iterator
from itertools import count, islice
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from catalogsift.llm.arrays import Batches
from catalogsift.operators.skew import with_range_slice

# Slice s allocates node IDs starting at (s + 1) << _SLICE_BITS. The root is 0.
_SLICE_BITS = 38


def with_trie_paths(df: DataFrame, key: Column, output_col: str) -> DataFrame:
    """Add the array ``output_col``, whose i-th node ID represents ``key``'s first i code points.

    Two IDs are equal if and only if their prefixes are. ``df`` is read twice and must not contain
    null keys or a ``trie_key`` column. The result is sorted by key.
    """
    sliced = with_range_slice(df.withColumn("trie_key", key), [], ["trie_key"])
    boundary_walker = _TrieWalker(count(1))
    first_keys = sorted(sliced.groupBy("slice").agg(F.min("trie_key")).collect())
    boundary_paths = [(first, boundary_walker.to(first)) for _, first in first_keys] + [
        ("", [0])
    ]
    bounds = {
        index: boundary_paths[i : i + 2] for i, (index, _) in enumerate(first_keys)
    }

    def assign_node_ids(batches: Batches) -> Batches:
        walkers = {}
        for batch in batches:
            paths = []
            for index, word in zip(
                batch["slice"].to_pylist(), batch["trie_key"].to_pylist()
            ):
                if index not in walkers:
                    walkers[index] = _TrieWalker(
                        count(index + 1 << _SLICE_BITS), *bounds[index]
                    )
                paths.append(walkers[index].to(word))
            yield batch.append_column(output_col, pa.array(paths, pa.list_(pa.int64())))

    schema = StructType(
        [*sliced.schema, StructField(output_col, ArrayType(LongType()))]
    )
    sorted_df = sliced.sortWithinPartitions("trie_key")
    return sorted_df.mapInArrow(assign_node_ids, schema).drop("trie_key", "slice")


class _TrieWalker:
    """Visits keys in ascending order between ``first`` and ``last``, whose paths are known."""

    def __init__(
        self,
        id_generator: Iterator[int],
        first: tuple[str, list[int]] = ("", [0]),
        last: tuple[str, list[int]] = ("", [0]),
    ) -> None:
        self._fresh = id_generator
        self._previous = first
        self._last = last

    def to(self, key: str) -> list[int]:
        """Advance to ``key`` and return the node IDs on its path from the root."""
        bounds = (self._previous, self._last)
        shared_paths = (
            nodes[: len(commonprefix([key, other])) + 1] for other, nodes in bounds
        )
        path = max(shared_paths, key=len)
        path += islice(self._fresh, len(key) + 1 - len(path))
        self._previous = key, path
        return path

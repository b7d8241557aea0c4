"""Prefilter rows at scan time using a bounded-size summary of the target keys.

These filters have no false negatives, but the false positive rate grows with the number of keys, so
they must be followed by an exact match.
"""

from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogsift.functions.prefixes import (
    END_BITS,
    find_candidate_substrings,
    build_prefix_bitmap,
)
from catalogsift.functions.ranges import build_range_filter
from catalogsift.sources.workspace import stash

# Maximum number of values that each kind of prefilter broadcasts.
HASH_CELLS = 1 << 22
MAX_CELLS = 1 << 19
MAX_RANGES = 256
MAX_BITMAP_CELLS = 1 << 22

_COARSENING_BITS = 4
# Setting this many bits per 64-bit cell gives a bitmap fill ratio of about 25%.
_MARKS_PER_CELL = 20


def split_by_hash(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``keys`` on its columns and rows that cannot."""
    bucket = F.pmod(F.xxhash64(*keys.columns), F.lit(HASH_CELLS))
    key_buckets = F.broadcast(keys.select(bucket.alias("cell")).distinct())
    return tuple(
        df.join(key_buckets, bucket == F.col("cell"), how)
        for how in ("left_semi", "left_anti")
    )


def candidate_substrings(df: DataFrame, literals: DataFrame) -> DataFrame:
    """Explode each row into the distinct substrings of its value that may be in ``literals``.

    The single column of ``literals`` names the value column, which the substring replaces. ``df``
    is scanned once per bitmap; a full bitmap holds about three million 20-character literals.
    """
    (column,) = literals.columns
    literals, length = literals.filter(F.isnotnull(column)), F.length(column)
    num_bits, min_length = literals.agg(
        F.zeroifnull(F.sum(length + END_BITS)), F.min(length)
    ).first()
    num_cells = min(num_bits + 1, MAX_BITMAP_CELLS)
    num_bitmaps = num_bits // (num_cells * _MARKS_PER_CELL) + 1
    bitmap_id = F.pmod(F.xxhash64(column), F.lit(num_bitmaps))

    def probe_bitmap(index: int) -> DataFrame:
        candidates = find_candidate_substrings(
            column, build_prefix_bitmap(literals.filter(bitmap_id == index), num_cells)
        )
        all_candidates = (
            F.array_append(candidates, "") if min_length == 0 else candidates
        )
        return df.withColumn(column, F.explode(all_candidates)).filter(
            bitmap_id == index
        )

    return reduce(DataFrame.union, map(probe_bitmap, range(num_bitmaps)))


class RangeFilter:
    """Prefilter that covers integer keys with equal-width buckets, as narrow as `MAX_CELLS` allows.

    Unlike hashing, range buckets preserve order, which enables data skipping on sorted tables.
    """

    def __init__(self, keys: DataFrame) -> None:
        """Build buckets that cover the values of a single-column DataFrame."""
        buckets = keys.toDF("cell").distinct()
        self._bits = 0
        while len(collected := buckets.limit(MAX_CELLS + 1).toArrow()) > MAX_CELLS:
            coarser = buckets.select(
                F.shiftright("cell", _COARSENING_BITS).alias("cell")
            )
            buckets = stash(coarser.distinct(), "cells")
            self._bits = self._bits + _COARSENING_BITS
        self._cells: pa.Table = collected

    def restrict(self, df: DataFrame, column: str) -> DataFrame:
        """Filter to rows whose ``column`` falls in a bucket, skipping the data pages in between."""
        bucket_ids = self._cells["cell"].to_numpy()
        in_ranges = build_range_filter(
            column, bucket_ids, MAX_RANGES, width=1 << self._bits
        )
        buckets = F.broadcast(df.sparkSession.createDataFrame(self._cells))
        in_bucket = F.shiftright(column, self._bits) == F.col("cell")
        return df.filter(in_ranges).join(buckets, in_bucket, "left_semi")

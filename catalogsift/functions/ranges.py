"""Range filters for Parquet predicate pushdown on a sorted column."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def build_range_filter(
    column: str, values: Sequence[int] | np.ndarray, max_ranges: int, width: int = 1
) -> Column:
    """Build the tightest filter of at most ``max_ranges`` ranges that covers all ``values``.

    Each value represents ``width`` consecutive integers, starting at ``value * width``.
    Parquet can skip row groups and pages using ranges, but not using a long ``IN`` list. The ranges
    are nested as a binary search tree, so each row needs only a few comparisons. Beyond a few dozen
    ranges, the JVM no longer JIT-compiles the scan loop, which costs about a microsecond per row.
    """
    keys = np.unique(np.asarray(values, np.int64))
    if not len(keys):
        return F.lit(False)
    gaps = np.diff(keys)
    starts = keys * width
    ends = keys * width + (width - 1)
    widest_gap_indices = np.argsort(-gaps, kind="stable")[: max_ranges - 1]

    def exclude_gaps(splits: np.ndarray) -> str:
        if not len(splits):
            return "true"
        mid = len(splits) // 2
        left = f"{column} <= {ends[splits[mid]]} AND {exclude_gaps(splits[:mid])}"
        right = f"{column} >= {starts[splits[mid] + 1]} AND {exclude_gaps(splits[mid + 1 :])}"
        return f"({left} OR {right})"

    gap_predicate = exclude_gaps(
        np.sort(widest_gap_indices[gaps[widest_gap_indices] > 1])
    )
    return F.expr(
        f"{column} >= {starts[0]} AND {column} <= {ends[-1]} AND {gap_predicate}"
    )

"""Detect definitions that write to the same two tables in opposite orders, and so may deadlock.

The result consists of table pairs, but most pairs can be pruned before they are generated. A table
written by only one definition cannot be in a conflict. In each database, the definition that writes
the most tables, such as a full reload script, is only checked against pairs from other definitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogsift.operators.skew import join_salted
from catalogsift.sources.workspace import stash

_TEXT_KEY = ["db", "from_id"]
_PAIR_KEY = ["db", "first_id", "second_id"]
_REVERSED_PAIR_KEY = ["db", "second_id", "first_id"]


def find_write_order_conflicts(writes: DataFrame) -> DataFrame:
    """Return each definition's (``first_id``, ``second_id``) pairs that others write in reverse.

    ``writes`` gives the position (``place``) at which each definition ``from_id`` first writes each
    ``table_id``. Tables at the same position are unordered. ``opposed`` counts the conflicting
    definitions, and ``opposed_id`` is their minimum ID.
    """
    writes = stash(writes, "writes")
    shared_tables = (
        writes.groupBy("db", "table_id")
        .count()
        .filter(F.col("count") > 1)
        .drop("count")
    )
    shared_writes = join_salted(
        writes, shared_tables, ["db", "table_id"], spread_by=["from_id"]
    )
    counts = shared_writes.groupBy(*_TEXT_KEY).count()
    top_writers = counts.groupBy("db").agg(
        F.max(F.struct("count", "from_id"))["from_id"].alias("widest")
    )
    annotated = join_salted(
        shared_writes, top_writers, ["db"], ["from_id", "table_id"], among=writes
    )
    annotated = stash(annotated, "contested-writes")

    is_top_writer = F.col("from_id") == F.col("widest")
    other_pairs = stash(
        _all_write_pairs(annotated.filter(~is_top_writer)), "write-orders"
    )
    candidates = other_pairs.select(*_REVERSED_PAIR_KEY).toDF(*_PAIR_KEY).distinct()
    pairs = other_pairs.union(
        stash(
            _candidate_write_pairs(candidates, annotated.filter(is_top_writer)),
            "write-orders",
        )
    )
    reverse_stats = pairs.groupBy(*_REVERSED_PAIR_KEY).agg(
        F.count("*"), F.min("from_id")
    )
    reverse_stats = reverse_stats.toDF(*_PAIR_KEY, "opposed", "opposed_id")
    conflicts = join_salted(pairs, reverse_stats, _PAIR_KEY, spread_by=["from_id"])
    return conflicts.select(
        *_TEXT_KEY, "first_id", "second_id", "opposed", "opposed_id"
    )


def _all_write_pairs(writes: DataFrame) -> DataFrame:
    pairs = join_salted(
        _alias_writes(writes, "first"),
        _alias_writes(writes, "second"),
        _TEXT_KEY,
        spread_by=["first_id"],
    )
    return _filter_ordered_pairs(pairs)


def _candidate_write_pairs(pairs: DataFrame, writes: DataFrame) -> DataFrame:
    with_first = join_salted(
        pairs,
        _alias_writes(writes, "first"),
        ["db", "first_id"],
        spread_by=["second_id"],
    )
    with_both = join_salted(
        with_first,
        _alias_writes(writes, "second"),
        [*_TEXT_KEY, "second_id"],
        spread_by=["first_id"],
    )
    return _filter_ordered_pairs(with_both)


def _alias_writes(writes: DataFrame, prefix: str) -> DataFrame:
    return writes.select(*_TEXT_KEY, "table_id", "place").toDF(
        *_TEXT_KEY, f"{prefix}_id", f"{prefix}_place"
    )


def _filter_ordered_pairs(pairs: DataFrame) -> DataFrame:
    is_earlier = F.col("first_place") < F.col("second_place")
    return pairs.filter(is_earlier).select(*_TEXT_KEY, "first_id", "second_id")

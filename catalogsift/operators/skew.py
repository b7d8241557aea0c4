"""Window functions and lookup joins that stay parallel under data skew.

A standard window sends each group to a single task. Here, rows are first range-partitioned into
evenly sized slices. Windows then run within each slice and get the state of preceding slices from a
summary with one row per group and slice.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalogsift.sources.workspace import checkpoint, stash

MIN_SALTS = 256

Order = Sequence[Column | str]


def with_range_slice(
    df: DataFrame, group_cols: Sequence[str], sort_keys: Order
) -> DataFrame:
    """Add ``slice``, the range partition ID.

    Within a group, it is non-decreasing in ``sort_keys`` order and equal for ties. Range bounds are
    sampled, so the result is checkpointed: every consumer and task retry must see the same slices.
    """
    partitioned = df.repartitionByRange(*group_cols, *sort_keys)
    return checkpoint(partitioned.withColumn("slice", F.spark_partition_id()))


def with_rank(
    sliced: DataFrame, group_cols: Sequence[str], sort_keys: Order, name: str
) -> DataFrame:
    """Add each sliced row's 1-based rank within its group; ties share a rank and leave gaps."""
    slice_key = [*group_cols, "slice"]
    running_total = F.sum("count").over(
        Window.partitionBy(*group_cols).orderBy("slice")
    )
    offsets = (
        sliced.groupBy(*slice_key)
        .count()
        .select(*slice_key, (running_total - F.col("count")).alias(name))
    )
    slice_window = Window.partitionBy(*slice_key).orderBy(*sort_keys)
    ranked = sliced.withColumn("local_rank", F.rank().over(slice_window))
    group_rank = F.col(name) + F.col("local_rank")
    return (
        ranked.join(offsets, slice_key).withColumn(name, group_rank).drop("local_rank")
    )


def rank_rows(
    df: DataFrame, group_cols: Sequence[str], sort_keys: Order, name: str
) -> DataFrame:
    """Like `with_rank`, but for unsliced rows, which are shuffled only once.

    Rows are numbered within their range partitions. Ties are colocated, so the window that assigns
    them the same number needs no shuffle. Sort expressions are materialized as columns after
    repartitioning, so they are neither shuffled nor re-evaluated for every comparison.
    """
    keys_by_alias = {
        key if isinstance(key, str) else f"sort_key_{i}": key
        for i, key in enumerate(sort_keys)
    }
    computed_cols = {
        alias: key for alias, key in keys_by_alias.items() if isinstance(key, Column)
    }
    sort_cols = [*group_cols, *keys_by_alias]
    slice_key = [*group_cols, "slice"]
    id_cols = {"slice": F.spark_partition_id(), name: F.monotonically_increasing_id()}
    partitioned = df.repartitionByRange(*group_cols, *sort_keys).withColumns(
        computed_cols
    )
    numbered = partitioned.sortWithinPartitions(*sort_cols).withColumns(id_cols)
    with_ties = numbered.withColumn(
        name, F.min(name).over(Window.partitionBy(*sort_cols))
    )
    checkpointed = checkpoint(with_ties.drop(*computed_cols))
    slice_stats = checkpointed.groupBy(*slice_key).agg(
        F.count("*").alias("count"), F.min(name).alias("first")
    )
    rows_before = F.sum("count").over(
        Window.partitionBy(*group_cols).orderBy("slice")
    ) - F.col("count")
    # Materialize the offsets so Spark knows their size; otherwise the join shuffles all rows.
    offsets = stash(
        slice_stats.select(
            *slice_key, (rows_before + 1 - F.col("first")).alias("shift")
        ),
        "shifts",
    )
    ranked = checkpointed.join(offsets, slice_key).withColumn(
        name, F.col(name) + F.col("shift")
    )
    return ranked.drop("slice", "shift")


def with_previous(
    sliced: DataFrame,
    group_cols: Sequence[str],
    sort_keys: Sequence[str],
    column: str,
    name: str,
) -> DataFrame:
    """Add the previous row's value of a non-null ``column``; null for a group's first row."""
    slice_key = [*group_cols, "slice"]
    last_values = sliced.groupBy(*slice_key).agg(
        F.max_by(column, F.struct(*sort_keys)).alias(column)
    )
    cross_slice_lag = F.lag(column).over(
        Window.partitionBy(*group_cols).orderBy("slice")
    )
    local_lag = F.lag(column).over(Window.partitionBy(*slice_key).orderBy(*sort_keys))
    return (
        sliced.withColumn(name, local_lag)
        .join(
            last_values.select(*slice_key, cross_slice_lag.alias("carried")), slice_key
        )
        .withColumn(name, F.coalesce(name, "carried"))
        .drop("carried")
    )


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    among: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join to a lookup table with few rows per key, salting the key to avoid skew.

    Lookup rows are replicated only for the salts that occur with their key, so rare keys add no
    overhead. Finding those salts takes a second scan of ``df``, unless ``among`` provides a
    superset of its rows that is cheaper to read.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt = (
        F.pmod(F.xxhash64(*spread_by), F.lit(max(num_partitions, MIN_SALTS)))
        .cast("int")
        .alias("salt")
    )
    salted_keys = (df if among is None else among).select(*key, salt)
    salted_lookup = salted_keys.distinct().join(lookup, list(key))
    return df.select("*", salt).join(salted_lookup, [*key, "salt"], how).drop("salt")

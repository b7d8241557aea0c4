"""Convert long-format hits into a ranked report with one flag column per keyword.

Within the plan, ``flags`` is a bitmap and ``score`` is its number of set bits. Flags are expanded
to columns only in the final projection, so keywords are never parsed as column names and only one
long per 63 keywords is aggregated, shuffled and sorted.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, ShortType, StructField, StructType

from catalogsift.functions.names import flag_names, type_priority
from catalogsift.operators.skew import join_salted, rank_rows
from catalogsift.sources.workspace import checkpoint

MATCH_RULES = ("all", "any")

# Object types that sort first in a report, in this order; the rest follow alphabetically.
FLAT_LEADING_TYPES = ("P", "V", "IF", "FN")
DETAILED_LEADING_TYPES = ("P", "V", "IF", "FN", "U")

# The first keyword uses the highest non-sign bit, so bitmaps sort in the same order as their flags.
_WORD_BITS = 63


def keyword_matrix(
    hits: DataFrame, entity_cols: Sequence[str], keywords: Sequence[str]
) -> DataFrame:
    """Return one row per matched entity with its ``flags`` and ``score``, in one aggregation."""
    return _with_score(
        _with_bits(hits, keywords).groupBy(*entity_cols).agg(_bitmap(keywords))
    )


def pooled_matrix(
    hits: DataFrame,
    entity_cols: Sequence[str],
    keywords: Sequence[str],
    pool_cols: Sequence[Column | str],
    weight: Column,
) -> DataFrame:
    """Like `keyword_matrix`, but entities with equal ``pool_cols`` share their distinct hits.

    ``multiplicity`` is the number of rows an entity would get from self-joining the hits on the
    pool key once per keyword, or null on overflow. Each hit counts ``weight`` times. The count is
    computed without materializing those rows.
    """
    hits = checkpoint(
        hits.distinct().withColumns({"pool": F.struct(*pool_cols), "weight": weight})
    )
    counts = hits.groupBy("pool", "keyword").agg(F.sum("weight").alias("count"))
    pools = (
        _with_bits(counts, keywords)
        .groupBy("pool")
        .agg(_bitmap(keywords), multiplicity(F.collect_list("count")))
    )
    entities = hits.select(*entity_cols, "pool").distinct()
    return join_salted(
        entities, _with_score(pools), ["pool"], spread_by=entity_cols
    ).drop("pool")


def multiplicity(counts: Column) -> Column:
    """Return the product of the non-null counts, or null on overflow."""
    initial = F.lit(1).cast("bigint")
    return F.aggregate(F.array_compact(counts), initial, F.try_multiply).alias(
        "multiplicity"
    )


def apply_match_rule(
    matrix: DataFrame, keywords: Sequence[str], match: str
) -> DataFrame:
    """Filter to entities that match ``all`` or ``any`` of the keywords."""
    return matrix.filter(F.col("score") == len(keywords)) if match == "all" else matrix


def order_flat(matrix: DataFrame, report: Sequence[str] = ()) -> DataFrame:
    """Rank each ``report`` by type, matched keywords and name, then sort by ``sort_rank``."""
    sort_keys = [
        type_priority(F.col("type"), FLAT_LEADING_TYPES),
        "type",
        *_keyword_order(),
        F.lower("object_name"),
    ]
    with_constant_key = matrix.withColumn("ranking", F.lit(0))
    ranked = _with_sort_rank(with_constant_key, [*report, "ranking"], sort_keys).drop(
        "ranking"
    )
    return ranked.orderBy(*report, "sort_rank")


def order_detailed(matrix: DataFrame, report: Sequence[str] = ()) -> DataFrame:
    """Rank and sort each ``report`` per database, ordering children by parent type and name."""
    sort_type = F.coalesce("parent_type", "type")
    sort_keys = [
        type_priority(sort_type, DETAILED_LEADING_TYPES),
        sort_type,
        *_keyword_order(),
        F.lower(F.coalesce("parent_object_name", "object_name")),
        F.lower("object_name"),
    ]
    return _with_sort_rank(matrix, [*report, "db"], sort_keys).orderBy(
        *report, F.lower("db"), "sort_rank"
    )


def select_keyword_flags(
    matrix: DataFrame,
    keywords: Sequence[str],
    before: Sequence[str],
    after: Sequence[str] = (),
) -> DataFrame:
    """Select the ``before`` columns, a flag named for each keyword, and the ``after`` columns."""
    positions = (divmod(index, _WORD_BITS) for index in range(len(keywords)))
    bit_exprs = (
        f"getbit(flags[{word}], {_WORD_BITS - 1 - offset})"
        for word, offset in positions
    )
    flag_exprs = (f"if({bit} = 1Y, 1S, NULL) AS flag" for bit in bit_exprs)
    wide = matrix.selectExpr(*before, *flag_exprs, *after)
    return wide.toDF(*before, *flag_names(keywords, [*before, *after]), *after)


def expand_keyword_flags(
    df: DataFrame,
    keywords: Sequence[str],
    before: Sequence[str],
    after: Sequence[str] = (),
) -> DataFrame:
    """Like `select_keyword_flags`, but read the ``held`` array; scales to any number of keywords.

    Each row is expanded by parsing its matched keywords as a JSON object. Unlike a pivot, this
    needs no shuffle and no per-keyword expression for Spark to plan.
    """
    schema = StructType([StructField(keyword, ShortType()) for keyword in keywords])
    flags_json = F.to_json(
        F.map_from_arrays("held", F.array_repeat(F.lit(1), F.size("held")))
    )
    wide = df.select(
        *before, F.inline(F.from_json(flags_json, ArrayType(schema))), *after
    )
    return wide.toDF(*before, *flag_names(keywords, [*before, *after]), *after)


def _with_bits(hits: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Add the bitmap ``word`` index and ``bit`` mask for each row's keyword."""
    if len(keywords) <= _WORD_BITS:
        keyword_index = F.array_position(F.lit(list(keywords)), F.col("keyword")) - 1
        indexed = hits.withColumn("number", keyword_index)
    else:
        lookup = pa.table({"keyword": list(keywords), "number": range(len(keywords))})
        indexed = hits.join(
            F.broadcast(hits.sparkSession.createDataFrame(lookup)), "keyword"
        )
    bit_mask = f"shiftleft(1L, int({_WORD_BITS - 1} - number % {_WORD_BITS}))"
    return indexed.selectExpr(
        "*", f"number div {_WORD_BITS} AS word", f"{bit_mask} AS bit"
    )


def _bitmap(keywords: Sequence[str]) -> Column:
    word_indices = range(-(-len(keywords) // _WORD_BITS))
    word_exprs = ", ".join(
        f"bit_or(if(word = {index}, bit, 0L))" for index in word_indices
    )
    return F.expr(f"array({word_exprs})").alias("flags")


def _with_score(matrix: DataFrame) -> DataFrame:
    """Add ``score``, the number of distinct keywords (not occurrences) that each row matches."""
    score = F.aggregate("flags", F.lit(0), lambda acc, word: acc + F.bit_count(word))
    return matrix.withColumn("score", score)


def _keyword_order() -> list[Column | str]:
    """Return sort keys: score descending, then each flag in order with unset flags first."""
    return [-F.col("score"), "flags"]


def _with_sort_rank(
    df: DataFrame, group_cols: Sequence[str], sort_keys: Sequence[Column | str]
) -> DataFrame:
    """Add ``sort_rank``, each row's rank within its group."""
    return rank_rows(df, group_cols, sort_keys, "sort_rank")

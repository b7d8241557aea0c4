"""Find which definitions read from or write to each table or view."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalogsift.functions.text import DOTTED_NAME_CHARS, prevent_inlining, extract_runs
from catalogsift.operators.databases import exclude_system_databases
from catalogsift.operators.entities import named_objects
from catalogsift.operators.mentions import filter_schema_qualified
from catalogsift.operators.regions import self_contained_passages, split_regions
from catalogsift.operators.skew import join_salted
from catalogsift.operators.texts import PASSAGE_KEY, Passages
from catalogsift.sources.schemas import OBJECT_KEY
from catalogsift.sources.snapshot import Catalog
from catalogsift.sources.workspace import stash

# Maps each access kind to the SQL keywords that precede the table name.
STATEMENT_PREFIXES = {
    "inserts": ("insert", "insert into"),
    "updates": ("update",),
    "deletes": ("delete", "delete from", "truncate table"),
    "merges": ("merge", "merge into"),
    "reads": ("from", "join", "using"),
}
ACCESS_KINDS = [*STATEMENT_PREFIXES, "others"]
WRITE_KINDS = ["inserts", "updates", "deletes", "merges"]


def count_table_accesses(catalog: Catalog) -> DataFrame:
    """Count each of the `ACCESS_KINDS` per definition ``from_id`` and table or view ``table_id``.

    An access is an occurrence of the table's ``schema.name`` in executable code. Aliases and
    unqualified names are not resolved.
    """
    counts = (F.count_if(F.col("kind") == kind).alias(kind) for kind in ACCESS_KINDS)
    return _aggregate_by_table(_dotted_tokens(catalog), catalog, *counts)


def first_writes(catalog: Catalog) -> DataFrame:
    """Return the position (``place``) of the first write per ``from_id`` and ``table_id``.

    Positions increase in text order. Accesses are defined as in `count_table_accesses`.
    """
    writes = _dotted_tokens(catalog).filter(F.col("kind").isin(WRITE_KINDS))
    return _aggregate_by_table(
        writes, catalog, F.min(F.struct("passage", "at")).alias("place")
    )


def _dotted_tokens(catalog: Catalog) -> DataFrame:
    """Return each dotted ``token`` in executable code with its access ``kind`` and index ``at``."""
    tokens = F.col("tokens")

    def classify_token(token: Column, index: Column) -> Column:
        kind = _access_kind(F.get(tokens, index - 2), F.get(tokens, index - 1)).alias(
            "kind"
        )
        access = F.struct(token.alias("token"), kind, index.alias("at"))
        return F.when((index >= 2) & token.contains("."), access)

    passages = _tokens_in_context(exclude_system_databases(catalog.definitions))
    return passages.select(
        *PASSAGE_KEY, F.inline(F.array_compact(F.transform(tokens, classify_token)))
    )


def _aggregate_by_table(
    accesses: DataFrame, catalog: Catalog, *agg_exprs: Column
) -> DataFrame:
    """Aggregate by definition and token, then resolve tokens to tables, without self-references."""
    aggregated = (
        filter_schema_qualified(accesses, catalog)
        .groupBy(*OBJECT_KEY, "token")
        .agg(*agg_exprs)
    )
    tables = (
        named_objects(catalog, "type")
        .filter(F.col("type").isin("U", "V"))
        .select(
            "db",
            F.lower("object_name").alias("token"),
            F.col("object_id").alias("table_id"),
        )
    )
    return (
        join_salted(
            stash(aggregated, "uses"), tables, ["db", "token"], spread_by=["object_id"]
        )
        .filter(F.col("object_id") != F.col("table_id"))
        .select(
            "db",
            F.col("object_id").alias("from_id"),
            "table_id",
            *aggregated.columns[3:]
        )
    )


def _access_kind(second_last: Column, last: Column) -> Column:
    bigram = F.concat_ws(" ", second_last, last)
    kinds = (
        F.when(last.isin(*prefixes) | bigram.isin(*prefixes), kind)
        for kind, prefixes in STATEMENT_PREFIXES.items()
    )
    return F.coalesce(*kinds, F.lit("others"))


def _code_tokens(definitions: DataFrame) -> DataFrame:
    code = F.regexp_replace(F.lower("code"), r"[\[\]]", "")
    passages = split_regions(self_contained_passages(definitions), " ")
    return passages.select(
        *PASSAGE_KEY,
        prevent_inlining(extract_runs(code, DOTTED_NAME_CHARS)).alias("own")
    )


def _tokens_in_context(definitions: DataFrame) -> DataFrame:
    """Return each passage's ``tokens``, prefixed with the two preceding tokens (null if absent)."""
    passages = _code_tokens(definitions)
    texts = Passages(definitions)
    context = F.array_repeat(F.lit(None).cast("string"), 2)
    if texts.divided:
        object_window = Window.partitionBy(*OBJECT_KEY).orderBy("passage")
        preceding_window = object_window.rowsBetween(Window.unboundedPreceding, -1)
        local_second_last, local_last = (
            F.try_element_at("own", F.lit(i)) for i in (-2, -1)
        )
        second_last = F.when(
            local_last.isNotNull(), F.coalesce(local_second_last, "last")
        )
        contexts = (
            _code_tokens(definitions.join(texts.long_objects, OBJECT_KEY, "left_semi"))
            .withColumn("own", F.array(local_second_last, local_last))
            .withColumn(
                "last", F.last(local_last, ignorenulls=True).over(preceding_window)
            )
            .withColumn(
                "second_last",
                F.last(second_last, ignorenulls=True).over(preceding_window),
            )
        )
        passages = passages.join(contexts.drop("own"), PASSAGE_KEY, "left")
        context = F.array("second_last", "last")
    return passages.withColumn("tokens", prevent_inlining(F.concat(context, "own")))

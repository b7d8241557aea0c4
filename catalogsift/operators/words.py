"""Word-level operations on source text: inverted index, BM25 scoring and identifier renaming."""

import re
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogsift.functions.patterns import validate_keywords
from catalogsift.functions.text import (
    IDENTIFIER_CHARS,
    LETTERS,
    case_insensitive_regex,
    prevent_inlining,
    fragment_interior,
    fragment_edges,
    with_word_boundaries,
)
from catalogsift.functions.tokenizer import Tokenizer
from catalogsift.operators.texts import Passages, concat_text
from catalogsift.sources.schemas import FRAGMENT_KEY, OBJECT_KEY
from catalogsift.sources.tables import Table
from catalogsift.sources.workspace import checkpoint, stash

BM25_SATURATION = 1.2
BM25_LENGTH_WEIGHT = 0.75

# Bytes of source text per sort task. The index entries take about six times as much memory.
INDEX_SHARD_BYTES = 16 << 20


class WordIndex:
    """A persisted inverted index from lowercase words to the objects that contain them.

    The index is sharded by object, so words are never shuffled and even the most frequent word is
    distributed as evenly as the definitions. Each file is sorted by word hash, so a lookup reads
    only the pages with that hash. More text increases the number of shards, not their size.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        """Open the index at ``path``, which need not exist yet."""
        schema = "word string, db string, object_id bigint, occurrences bigint, word_hash int"
        self._table = Table(spark, path, schema)

    def build(self, definitions: DataFrame) -> None:
        """Index every run of letters, digits and underscores, overwriting any existing index."""
        (num_bytes,) = definitions.agg(
            F.zeroifnull(F.sum(F.octet_length("text")))
        ).first()
        cores = definitions.sparkSession.sparkContext.defaultParallelism
        self._table.replace(
            Passages(definitions)
            .words(
                Tokenizer(IDENTIFIER_CHARS),
                max(cores, num_bytes // INDEX_SHARD_BYTES + 1),
            )
            .withColumnRenamed("uses", "occurrences")
            .withColumn("word_hash", F.hash("word"))
            .sortWithinPartitions("word_hash")
        )

    def entries(self) -> DataFrame:
        """Return one row per ``word`` and object, with the number of ``occurrences``."""
        return self._table.read().drop("word_hash")

    def lookup(self, words: Iterable[str]) -> DataFrame:
        """Return the entries for the given words, ignoring case, without reading source text."""
        terms = [F.lit(word.lower()) for word in validate_keywords(words)]
        is_match = F.col("word_hash").isin(*map(F.hash, terms)) & F.col("word").isin(
            *terms
        )
        return self._table.read().filter(is_match).drop("word_hash")

    def vocabulary(self) -> DataFrame:
        """Return the database, object and occurrence counts for each word."""
        return (
            self.entries()
            .groupBy("word")
            .agg(
                F.count_distinct("db").alias("db_count"),
                F.count("*").alias("objects"),
                F.sum("occurrences").alias("occurrences"),
            )
        )


def bm25_scores(definitions: DataFrame, terms: Iterable[str]) -> DataFrame:
    """Compute the BM25 ``score`` of each object that contains a term as a word (run of letters)."""
    query_terms = [term.lower() for term in validate_keywords(terms)]
    tf_cols = [f"uses_{i}" for i in range(len(query_terms))]
    counts = _count_terms(definitions, query_terms).toDF(*OBJECT_KEY, "words", *tf_cols)
    counts = checkpoint(counts.filter(F.col("words") > 0))
    num_docs, mean_length, *doc_freqs = counts.agg(
        F.count("*"), F.avg("words"), *(F.count_if(F.col(name) > 0) for name in tf_cols)
    ).first()

    relative_length = F.col("words") / F.lit(mean_length).cast("double")
    length_norm = BM25_SATURATION * (
        1 - BM25_LENGTH_WEIGHT + BM25_LENGTH_WEIGHT * relative_length
    )
    idfs = (F.log1p(F.lit((num_docs - n + 0.5) / (n + 0.5))) for n in doc_freqs)
    scores = (
        idf * (BM25_SATURATION + 1) * F.col(name) / (F.col(name) + length_norm)
        for idf, name in zip(idfs, tf_cols)
    )
    num_matched_terms = reduce(add, ((F.col(name) > 0).cast("int") for name in tf_cols))
    return counts.filter(num_matched_terms > 0).select(
        *OBJECT_KEY,
        num_matched_terms.alias("terms"),
        "words",
        reduce(add, scores).alias("score"),
    )


def rename_identifier(definitions: DataFrame, old: str, new: str) -> DataFrame:
    """Replace the identifier ``old``, ignoring case, and return each changed object's full ``text``.

    ``replacements`` counts the substitutions. Occurrences in comments and strings are replaced too.
    """
    if not re.fullmatch(r"\w+", old):
        raise ValueError(
            f"an identifier is made of letters, digits and underscores: {old!r}"
        )
    pattern = F.lit(with_word_boundaries(case_insensitive_regex(old), IDENTIFIER_CHARS))
    replacement = F.lit(re.sub(r"[\\$]", r"\\\g<0>", new))
    passages = Passages(definitions)
    num_matches = F.when(
        F.lower("text").contains(old.lower()), F.regexp_count("text", pattern)
    )
    is_changed = F.col("replacements") > 0
    replaced = F.regexp_replace("text", pattern, replacement)
    counted = passages.rows.withColumn(
        "replacements", prevent_inlining(num_matches.cast("bigint"))
    )
    renamed = counted.withColumn(
        "text", F.when(is_changed, replaced).otherwise(F.col("text"))
    )
    if passages.divided:
        long_objects = passages.long_objects.withColumn("is_long", F.lit(True))
        renamed = (
            renamed.join(long_objects, OBJECT_KEY, "left")
            .filter(is_changed | F.col("is_long"))
            .groupBy(*OBJECT_KEY)
            .agg(
                F.sum("replacements").alias("replacements"),
                concat_text("passage").alias("text"),
            )
        )
    return renamed.filter(is_changed).select(*OBJECT_KEY, "replacements", "text")


def _count_terms(definitions: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Return each object's word count, followed by the frequency of each term.

    Fragment interiors are counted map-side. Only those partial counts and the text at each
    fragment's edges are shuffled. Edges are counted after being concatenated with those of the
    adjacent fragments.
    """

    def sum_counts(words: Column) -> Column:
        def add_entry(acc: Column, entry: Column) -> Column:
            freqs = (
                F.when(entry["word"] == term, entry["uses"]).otherwise(0)
                for term in terms
            )
            return F.array(
                *(acc[i] + count for i, count in enumerate([entry["uses"], *freqs]))
            )

        return F.aggregate(
            words, F.array_repeat(F.lit(0).cast("bigint"), len(terms) + 1), add_entry
        )

    text = F.col("text")
    tokenizer = Tokenizer(LETTERS)
    interior_counts = sum_counts(tokenizer.counts(fragment_interior(text, " "))).alias(
        "totals"
    )
    edge_text = fragment_edges(text, " ").alias("text")
    fragments = stash(
        definitions.filter(text.isNotNull()).select(
            *FRAGMENT_KEY, interior_counts, edge_text
        ),
        "ends",
    )
    edge_counts = Passages(fragments).rows.select(
        *OBJECT_KEY, sum_counts(tokenizer.counts(text)).alias("totals")
    )
    partial_counts = (
        fragments.drop("text").distinct().drop("seq").unionByName(edge_counts)
    )
    sums = (F.sum(F.col("totals")[i]) for i in range(len(terms) + 1))
    return partial_counts.groupBy(*OBJECT_KEY).agg(*sums)

"""Where-used analysis: find the definitions that contain each object and column name on the server.

Both the number of names and the amount of text grow with the catalog, so matching every name
against every definition would take quadratic time. However, a name made of letters, digits and
underscores can only occur within a single word. These names are joined by prefix to the *distinct*
words, which are then joined back to the definitions. The few remaining names go into a bitmap
filter of bounded size, and are joined to the substrings that pass it. Neither path collects names
to the driver.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogsift.functions.collation import IGNORE_ACCENTS, IGNORE_CASE
from catalogsift.functions.text import IDENTIFIER_CHARS, extract_runs
from catalogsift.operators.databases import DatabaseScope
from catalogsift.operators.entities import distinct_objects
from catalogsift.operators.matching import fold_values
from catalogsift.operators.screens import candidate_substrings, split_by_hash
from catalogsift.operators.skew import join_salted
from catalogsift.sources.schemas import OBJECT_KEY
from catalogsift.sources.snapshot import Catalog
from catalogsift.sources.workspace import stash

# Number of most frequent words to broadcast with their matched names. The rest use a regular join.
MAX_COMMON_WORDS = 30_000
_MAX_COMMON_LENGTH = 64

_WORD = ["rule", "word"]


def catalog_names(catalog: Catalog, databases: DatabaseScope) -> DataFrame:
    """Return the distinct, non-empty, unqualified object and column names in scope, lowercased."""
    all_names = catalog.objects.select("db", "name").union(
        catalog.columns.select("db", "name")
    )
    names = databases.restrict(all_names).select(F.lower("name").alias("name"))
    return stash(names.filter(F.col("name") != "").distinct(), "names")


def name_uses(
    definitions: DataFrame, databases: DatabaseScope, names: DataFrame
) -> DataFrame:
    """Return one row per lowercase ``name`` and object with a fragment that contains it.

    Names are matched literally under the database's collation, including inside longer names,
    comments and strings.
    """
    # Both sides are lowercased, so an exact comparison is equivalent to a case-insensitive one.
    rule = F.greatest("rule", F.lit(IGNORE_CASE))
    fragments = databases.with_rule(definitions).withColumn("rule", rule)
    texts = fold_values(fragments, "text", lowered=True)
    is_one_word = F.col("name").rlike(rf"\A[{IDENTIFIER_CHARS}]++\z")
    word_matches = _uses_within_words(texts, names.filter(is_one_word))
    return word_matches.union(
        _uses_across_words(texts, names.filter(~is_one_word))
    ).distinct()


def usage_counts(uses: DataFrame, names: DataFrame, catalog: Catalog) -> DataFrame:
    """Count the ``objects`` and databases (``db_count``) whose definitions contain each name.

    ``other_objects`` excludes objects that have that name themselves.
    """
    own_names = distinct_objects(catalog, "name").withColumn("name", F.lower("name"))
    flagged = uses.join(
        own_names.withColumn("is_own", F.lit(True)), [*OBJECT_KEY, "name"], "left"
    )
    return (
        flagged.unionByName(names, allowMissingColumns=True)
        .groupBy("name")
        .agg(
            F.count("object_id").alias("objects"),
            F.count_distinct("db").alias("db_count"),
            (F.count("object_id") - F.count("is_own")).alias("other_objects"),
        )
    )


def _uses_within_words(texts: DataFrame, names: DataFrame) -> DataFrame:
    distinct_words = F.array_distinct(extract_runs(F.col("folded"), IDENTIFIER_CHARS))
    fragments = stash(
        texts.select(*OBJECT_KEY, "rule", distinct_words.alias("word")), "words"
    )
    words = fragments.withColumn("word", F.explode("word"))
    vocab = stash(words.groupBy(*_WORD).count(), "vocabulary")
    matches = stash(
        _match_names_in_words(vocab.select(*_WORD), _fold_names(names)), "held-names"
    )

    short_words = vocab.filter(F.length("word") <= _MAX_COMMON_LENGTH)
    top_words = (
        short_words.orderBy(F.desc("count")).limit(MAX_COMMON_WORDS).select(*_WORD)
    )
    hot_keys = F.broadcast(stash(top_words, "common-words"))
    hot_key_uses = words.join(
        F.broadcast(matches.join(hot_keys, _WORD, "left_semi")), _WORD
    )
    uses = hot_key_uses.unionByName(
        words.join(hot_keys, _WORD, "left_anti").join(matches, _WORD)
    )
    return uses.select(F.explode("names").alias("name"), *OBJECT_KEY)


def _match_names_in_words(vocab: DataFrame, folded_names: DataFrame) -> DataFrame:
    """Return the ``names`` found in each ``word`` under its ``rule``, omitting unmatched words."""
    candidates = _candidates(vocab, folded_names.select("folded"))
    # Force a sort-merge join: names compress so well that Spark would broadcast millions of them.
    matches = candidates.join(folded_names.hint("merge"), ["folded", "rule"])
    return matches.groupBy("word", "rule").agg(F.collect_set("name").alias("names"))


def _candidates(vocab: DataFrame, literals: DataFrame) -> DataFrame:
    """Return the substrings of each ``word`` that match a ``folded`` literal's prefix and length.

    The join key, ``opening``, is a literal's longest prefix whose width is a power of two. Each
    position in a word therefore yields one substring per prefix width, rather than every possible
    substring. Each width has its own hash filter, so that the many long literals do not saturate
    the filter for the short ones.
    """
    size = F.length("folded")
    prefix = F.left("folded", F.expr("shiftleft(1, length(bin(length(folded))) - 1)"))
    by_prefix = literals.filter(size > 0).groupBy(prefix.alias("opening"))
    prefixes = stash(by_prefix.agg(F.collect_set(size).alias("sizes")), "openings")
    (widths,) = prefixes.agg(F.collect_set(F.length("opening"))).first()

    def find_candidate_starts(width: int) -> DataFrame:
        starts = (
            vocab.filter(F.length("word") >= width)
            .withColumn("start", _explode_range(F.length("word") - width + 1))
            .withColumn("opening", F.substring("word", F.col("start"), width))
        )
        prefixes_for_width = prefixes.filter(F.length("opening") == width)
        return split_by_hash(starts, prefixes_for_width.select("opening"))[0]

    return (
        reduce(DataFrame.union, map(find_candidate_starts, widths or [1]))
        .join(prefixes.hint("merge"), "opening")
        .withColumn("size", F.explode("sizes"))
        .withColumn("folded", F.substring("word", F.col("start"), F.col("size")))
        .filter(size == F.col("size"))
        .select(*vocab.columns, "folded")
    )


def _uses_across_words(texts: DataFrame, names: DataFrame) -> DataFrame:
    literals = _fold_names(names)
    values = texts.select(*OBJECT_KEY, "rule", "folded")
    candidates = stash(
        candidate_substrings(values, literals.select("folded").distinct()), "substrings"
    )
    uses = join_salted(candidates, literals, ["rule", "folded"], spread_by=OBJECT_KEY)
    return uses.select("name", *OBJECT_KEY)


def _fold_names(names: DataFrame) -> DataFrame:
    """Return the ``folded`` form of each ``name`` under each case-insensitive ``rule``."""
    rule = F.explode(F.lit([IGNORE_CASE, IGNORE_ACCENTS])).alias("rule")
    return fold_values(
        names.select("name", rule, F.col("name").alias("form")), "form", True
    )


def _explode_range(stop: Column) -> Column:
    return F.explode(F.sequence(F.lit(1), stop))

"""Group spelling variants using an index of trie node pairs.

Each prefix of a word is a node in a forward trie, and each suffix is a node in a trie of the
reversed words. A word emits an edit key (prefix node, suffix node) for each position that can be
skipped and for each insertion point. Words that share a key have an edit distance of exactly one:

* if both skip a position, they differ by a substitution;
* if only one does, it equals the other with one code point inserted.

Candidates therefore need no verification. Each key has at most one row per letter of the alphabet
plus one, which rules out hot keys, and its rows are aggregated without a self-join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalogsift.llm.columns import ascii_lower, text_or_empty
from catalogsift.llm.tries import with_trie_paths
from catalogsift.operators.skew import join_salted
from catalogsift.sources.workspace import stash

# Regex character class body: the ASCII letters and the last four rows of Latin-1.
LETTERS = r"A-Za-zÀ-ÿ"
MIN_LENGTH = 6
MIN_FREQUENCY = 5
MIN_FREQUENCY_RATIO = 5


def extract_words(
    documents: DataFrame, min_length: int = 1, letters: str = LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of letters, lowercasing ASCII only.

    Null and empty texts produce no rows. Input is not deduplicated, and other columns are ignored.
    """
    runs = F.regexp_extract_all(
        text_or_empty(), F.lit(f"[{letters}]{{{max(min_length, 1)},}}+"), 0
    )
    exploded = documents.select("doc_id", F.explode(runs).alias("word"))
    return exploded.withColumn("word", ascii_lower(F.col("word")))


def count_words(
    words: DataFrame, min_length: int = MIN_LENGTH, min_uses: int = MIN_FREQUENCY
) -> DataFrame:
    """Return the row count ``n`` of each ``word`` that meets the minimum length and frequency."""
    counts = words.groupBy("word").agg(F.count("*").alias("n"))
    return counts.filter((F.length("word") >= min_length) & (F.col("n") >= min_uses))


def group_spellings(
    vocabulary: DataFrame, dominance: float = MIN_FREQUENCY_RATIO
) -> DataFrame:
    """Map each ``word``, with frequency ``n``, to its canonical spelling.

    ``n_near`` counts a word's neighbours: words that differ by one inserted, deleted or substituted
    code point. ``form`` is the most frequent neighbour, with ties broken by code-point order, if
    its frequency ``form_n`` is at least ``dominance`` times ``n``; otherwise both are null.
    ``root`` is the end of the chain of forms, or the word itself if it has no form.

    Counts of duplicate words are summed. Null words and words without a positive count are dropped.
    Words may be empty or of any length. Other columns are ignored, and empty input returns no rows.
    """
    if dominance <= 1:
        raise ValueError("a form has to be more common than its variants")
    by_word = vocabulary.filter(F.isnotnull("word")).groupBy(
        text_or_empty("word").alias("word")
    )
    words = stash(
        by_word.agg(F.sum("n").cast("long").alias("n")).filter(F.col("n") > 0), "words"
    )
    forward = with_trie_paths(words, F.col("word"), "prefixes")
    # Use IDs that increase in code-point order as surrogate keys for arbitrarily long words.
    indexed = stash(
        forward.withColumn("id", F.monotonically_increasing_id()), "forward-trie"
    )
    edit_keys = _build_edit_keys(
        with_trie_paths(indexed, F.reverse("word"), "suffixes")
    )

    is_dominant = -F.col("best.fewer") >= F.col("n") * dominance
    neighbours = _aggregate_neighbours(edit_keys).select(
        "id",
        "n_near",
        F.when(is_dominant, F.col("best.id")).alias("form_id"),
        F.when(is_dominant, -F.col("best.fewer")).alias("form_n"),
    )
    neighbours = stash(neighbours, "neighbourhoods")
    variants = _with_roots(
        neighbours.filter(F.isnotnull("form_id")).select("id", "form_id")
    )
    resolved = variants
    for name in ("form", "root"):
        lookup = indexed.select("id", "word").toDF(f"{name}_id", name)
        resolved = join_salted(resolved, lookup, [f"{name}_id"], ["id"], among=variants)
    return (
        indexed.join(neighbours, "id", "left")
        .join(resolved.select("id", "form", "root"), "id", "left")
        .select(
            "word",
            "form",
            F.coalesce("root", "word").alias("root"),
            "n",
            F.zeroifnull("n_near").alias("n_near"),
            "form_n",
        )
    )


def _build_edit_keys(words: DataFrame) -> DataFrame:
    """Build each word's (``prefix``, ``suffix``) keys; ``skips`` flags a letter between the two.

    Deleting any letter in a run of equal letters yields the same word, so ``shortens`` is set only
    for the first.
    """
    pos, length = F.col("at"), F.size("prefixes") - 1

    def build_entry(skips: bool, shortens: Column) -> Column:
        suffix = F.get("suffixes", length - pos - int(skips)).alias("suffix")
        return F.struct(suffix, F.lit(skips).alias("skips"), shortens.alias("shortens"))

    is_run_start = ~F.get("letters", pos).eqNullSafe(F.get("letters", pos - 1))
    entries = F.array(build_entry(True, is_run_start), build_entry(False, F.lit(False)))
    letters = F.explode(F.array(F.regexp_extract_all("word", F.lit("(?s)."), 0)))
    return (
        words.select("id", "n", "prefixes", "suffixes", letters.alias("letters"))
        .select("*", F.posexplode("prefixes").alias("at", "prefix"))
        .select("id", "n", "prefix", F.inline(entries))
        .filter(F.isnotnull("suffix"))
    )


def _aggregate_neighbours(edit_keys: DataFrame) -> DataFrame:
    """Return ``n_near`` and the most frequent candidate, ``best``, for each word with a neighbour.

    ``best`` may be the word itself. In that case no neighbour is frequent enough to be its form.
    """
    by_key = Window.partitionBy("prefix", "suffix")
    n_skipping, n_longer = (
        F.count_if(flag).over(by_key) for flag in ("skips", "shortens")
    )
    n_shorter = F.when(
        F.col("shortens"), F.count("*").over(by_key) - n_skipping
    ).otherwise(0)
    n_near = F.when(F.col("skips"), n_skipping - 1 + n_shorter).otherwise(n_longer)
    best = F.min(F.struct((-F.col("n")).alias("fewer"), "id")).over(by_key)
    return (
        edit_keys.select("id", "n", n_near.alias("n_near"), best.alias("best"))
        .filter(F.col("n_near") > 0)
        .groupBy("id", "n")
        .agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    )


def _with_roots(variants: DataFrame) -> DataFrame:
    """Add ``root_id`` by pointer jumping. Counts grow along a chain, so chains are short."""
    roots = variants.withColumn("root_id", F.col("form_id"))
    while True:
        parents = roots.select(
            F.col("id").alias("root_id"), F.col("root_id").alias("above")
        )
        joined = stash(
            join_salted(roots, parents, ["root_id"], ["id"], "left"), "roots"
        )
        roots = joined.select(
            "id", "form_id", F.coalesce("above", "root_id").alias("root_id")
        )
        if joined.filter(F.isnotnull("above")).isEmpty():
            return roots

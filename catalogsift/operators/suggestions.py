"""Suggest keywords by distributional similarity.

A word's context profile measures how much more often than chance each other word occurs directly
before or after it (positive pointwise mutual information). Words with similar profiles occur in the
same contexts, as ``nolock`` and ``readpast`` do. Spelling does not affect that ranking. Words that
are also spelled like the keyword, such as typos, are ranked separately so they displace no others.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalogsift.functions.patterns import keyword_regex_column
from catalogsift.functions.text import LETTERS, prevent_inlining, normalize_words
from catalogsift.functions.tokenizer import CAMEL_CASE_SPLIT, LINE_END, Tokenizer
from catalogsift.operators.skew import join_salted
from catalogsift.operators.texts import split_at_separators
from catalogsift.sources.workspace import stash

# A word or word pair seen this many times gets half weight. There is no hard frequency cutoff.
USES_SHRINKAGE = 3
PAIRS_SHRINKAGE = 1
# A similarity based on this many shared contexts gets half weight.
CONTEXTS_SHRINKAGE = 3
# A word is too broad if it is more frequent than the keyword and above this share of all uses.
COMMON_WORD_SHARE = 0.002
# Minimum Dice coefficient of character trigrams for two words to count as similarly spelled.
SPELLING_SIMILARITY_THRESHOLD = 0.4

RELATED, LOOK_ALIKE = "related", "look-alike"

_WORD_TOKENIZER = Tokenizer(LETTERS, rewrites=(CAMEL_CASE_SPLIT,))
_CONTEXT_KEY = ["side", "neighbour"]
_ENTRY_SCHEMA = "struct<word: string, uses: long, side: string, neighbour: string>"


def suggest_keywords(
    definitions: DataFrame, columns: DataFrame, watchlist: DataFrame, top_n: int = 10
) -> DataFrame:
    """For each keyword, return the words used in similar contexts with the highest ``score``.

    The score is the cosine ``similarity`` of the profiles, penalized if a word is about as similar
    to every word, has few ``uses`` or shared contexts, or is too common to search for. A multi-word
    keyword uses the sum of its words' profiles. The keyword's own words, words it already matches
    and words on the watchlist are excluded. Up to ``top_n`` words are returned for each ``kind``:
    `RELATED` words are ranked by score alone, and `LOOK_ALIKE` words by spelling similarity first.
    """
    texts = split_at_separators(definitions, LINE_END).union(
        columns.distinct().select("name")
    )
    profiles = _build_context_profiles(_WORD_TOKENIZER.neighbours(texts))
    word_stats = stash(_compute_word_stats(profiles), "words")
    (total_uses,) = word_stats.agg(F.zeroifnull(F.sum("uses"))).first()

    keyword_tokens = normalize_words(F.col("keyword"))
    terms = watchlist.select(
        "keyword", F.explode(F.array_distinct(keyword_tokens)).alias("word")
    )
    keyword_profiles = (
        terms.join(word_stats, "word")
        .join(profiles.drop("uses"), "word")
        .groupBy("keyword", *_CONTEXT_KEY)
        .agg(
            F.sum(F.col("weight") / F.col("length")).alias("wanted"),
            F.min("uses").alias("uses"),
        )
    )
    keyword_profiles = stash(keyword_profiles, "keyword-profiles")
    keyword_stats = keyword_profiles.groupBy("keyword").agg(
        _l2_norm("wanted").alias("keyword_length"), F.min("uses").alias("keyword_uses")
    )

    watchlist_words = watchlist.select(F.lower("keyword").alias("word"))
    already_matched = F.rlike("word", keyword_regex_column(F.lower("keyword")))
    is_known = already_matched | F.array_contains(keyword_tokens, F.col("word"))
    spelling_score = F.when(
        F.col("likeness") >= SPELLING_SIMILARITY_THRESHOLD, F.col("likeness")
    )
    window = Window.partitionBy("keyword", "kind").orderBy(
        -spelling_score, F.desc("score"), "word"
    )
    return (
        join_salted(
            profiles.drop("uses"),
            keyword_profiles.drop("uses"),
            _CONTEXT_KEY,
            spread_by=["word"],
        )
        .groupBy("keyword", "word")
        .agg(
            F.sum(F.col("wanted") * F.col("weight")).alias("product"),
            F.count("*").alias("slots"),
        )
        .join(word_stats, "word")
        .join(watchlist_words, "word", "left_anti")
        .join(keyword_stats, "keyword")
        .withColumn("known", prevent_inlining(is_known))
        .filter(~F.col("known"))
        .withColumn(
            "similarity", F.col("product") / F.col("length") / F.col("keyword_length")
        )
        .withColumn("score", F.round(_score(total_uses), 9))
        .withColumns(
            {"similarity": F.round("similarity", 6), "likeness": _trigram_similarity()}
        )
        .withColumn(
            "kind", F.when(spelling_score.isNull(), RELATED).otherwise(LOOK_ALIKE)
        )
        .withColumn("place", F.row_number().over(window))
        .filter(F.col("place") <= top_n)
        .withColumnRenamed("word", "suggestion")
        .select("keyword", "kind", "place", "suggestion", "score", "similarity", "uses")
    )


def _score(total_uses: int) -> Column:
    similarity = F.col("similarity")
    uses = F.col("uses")
    n_contexts = F.col("slots")
    distinctiveness = similarity / (similarity + F.col("usual_similarity"))
    shrinkage = (
        uses / (uses + USES_SHRINKAGE) * n_contexts / (n_contexts + CONTEXTS_SHRINKAGE)
    )
    specificity = F.least(
        F.greatest("keyword_uses", F.lit(COMMON_WORD_SHARE * total_uses)) / uses,
        F.lit(1.0),
    )
    return similarity * distinctiveness * shrinkage * specificity


def _trigram_similarity() -> Column:
    left = _trigrams(F.lower("keyword"))
    right = _trigrams(F.col("word"))
    return 2 * F.size(F.array_intersect(left, right)) / (F.size(left) + F.size(right))


def _trigrams(word: Column) -> Column:
    padded = F.concat(F.lit(" "), word, F.lit(" "))
    return F.array_distinct(F.regexp_extract_all(padded, F.lit("(?s)(?=(...))."), 1))


def _build_context_profiles(pairs: DataFrame) -> DataFrame:
    """Return profiles as ``word``, ``uses``, ``side``, ``neighbour`` and a positive ``weight``."""
    pairs = with_uses = stash(pairs, "word-pairs")
    word_counts = stash(
        pairs.groupBy("first").agg(F.sum("count").alias("uses")), "word-uses"
    )
    (total,) = word_counts.agg(F.sum("uses").cast("double")).first()
    entry_structs = []
    for word, side, neighbour in [
        ("first", "after", "second"),
        ("second", "before", "first"),
    ]:
        lookup = word_counts.toDF(word, f"{word}_uses")
        with_uses = join_salted(
            with_uses, lookup, [word], spread_by=[neighbour], among=pairs
        )
        entry_structs.append(
            F.struct(word, f"{word}_uses", F.lit(side), neighbour).cast(_ENTRY_SCHEMA)
        )
    count = F.col("count")
    pmi = F.log(count * (total or 0.0) / F.col("first_uses") / F.col("second_uses"))
    weight = pmi * count / (count + PAIRS_SHRINKAGE)
    profiles = with_uses.select(
        F.inline(F.array(*entry_structs)), weight.alias("weight")
    )
    return stash(
        profiles.filter((F.col("weight") > 0) & (F.col("word") != LINE_END)), "profiles"
    )


def _compute_word_stats(profiles: DataFrame) -> DataFrame:
    """Compute each word's ``uses``, profile L2 norm (``length``) and ``usual_similarity``.

    The mean similarity to all words equals the dot product with their mean normalized profile,
    which avoids a pairwise comparison.
    """
    norms = stash(
        profiles.groupBy("word").agg(_l2_norm("weight").alias("length")), "lengths"
    )
    normalized = profiles.join(norms, "word").withColumn(
        "weight", F.col("weight") / F.col("length")
    )
    centroid = normalized.groupBy(*_CONTEXT_KEY).agg(
        (F.sum("weight") / max(norms.count(), 1)).alias("mean")
    )
    return (
        join_salted(
            normalized, centroid, _CONTEXT_KEY, spread_by=["word"], among=profiles
        )
        .groupBy("word", "uses", "length")
        .agg(F.sum(F.col("weight") * F.col("mean")).alias("usual_similarity"))
    )


def _l2_norm(weight_col: str) -> Column:
    return F.sqrt(F.sum(F.col(weight_col) ** 2))

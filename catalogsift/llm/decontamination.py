"""Detect and remove training documents that contain benchmark passages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogsift.llm.bloom import bloom_join
from catalogsift.llm.columns import text_or_empty
from catalogsift.llm.phrase_index import PhraseIndex, document_key, extract_terms
from catalogsift.operators.skew import join_salted
from catalogsift.sources.workspace import materialize_with_cleanup, stash

WINDOW = 10
# Sorting the postings for a segment of this size takes about 100 MB of memory.
SEGMENT_BYTES = 6 << 20


def find_contamination(
    index: PhraseIndex, benchmark: DataFrame, window: int = WINDOW, slop: int = 2
) -> DataFrame:
    """Search the index for every ``window``-word n-gram of each benchmark ``text``.

    Returns each indexed row's ``key``, ``doc_id``, ``n_words``, ``n_hit`` (words covered by exact
    n-gram matches), ``contaminated`` and ``items`` (the sorted ``item_id`` values of those
    matches). ``near_items`` lists items with no exact match but with an n-gram whose words appear
    in order with at most ``slop`` other words between them.

    A benchmark text shorter than ``window`` forms a single n-gram, and null text in either input
    has no words. Rows are evaluated independently, regardless of ID. Items with a null ID count
    towards ``n_hit`` but are not listed, and listed IDs are deduplicated. Other columns are
    ignored, and either input may be empty.
    """
    if window < 1 or slop < 0:
        raise ValueError("a window needs a word, and the slop cannot be negative")
    last_start = F.greatest(F.size("words") - window + 1, F.lit(1))
    ngrams = (
        benchmark.select("item_id", extract_terms(text_or_empty()).alias("words"))
        .filter(F.size("words") > 0)
        .withColumn("start", F.explode(F.sequence(F.lit(1), last_start)))
        .select("item_id", F.slice("words", "start", window).alias("terms"))
    )
    distinct = stash(ngrams.select("terms").distinct(), "benchmark-runs")
    phrases = stash(
        distinct.withColumn("phrase", F.monotonically_increasing_id()), "phrases"
    )
    matches = stash(index.search(phrases, slop), "phrase-matches")

    positions = F.explode(F.sequence("start", F.col("start") + F.col("n_terms") - 1))
    hit_counts = (
        matches.filter("exact")
        .select("doc", positions)
        .distinct()
        .groupBy("doc")
        .count()
    )
    phrase_items = join_salted(ngrams, phrases, ["terms"], ["item_id"]).select(
        "phrase", "item_id"
    )
    doc_phrases = matches.select("doc", "phrase", "exact").distinct()
    doc_items = (
        join_salted(doc_phrases, phrase_items, ["phrase"], ["doc"])
        .groupBy("doc")
        .agg(
            F.collect_set(F.when(F.col("exact"), F.col("item_id"))).alias("exact"),
            F.collect_set("item_id").alias("any"),
        )
    )
    return (
        index.documents.join(hit_counts, "doc", "left")
        .join(doc_items, "doc", "left")
        .select(
            "key",
            "key.doc_id",
            "n_words",
            F.zeroifnull("count").alias("n_hit"),
            F.isnotnull("count").alias("contaminated"),
            F.sort_array(F.coalesce("exact", F.array())).alias("items"),
            F.sort_array(F.coalesce(F.array_except("any", "exact"), F.array())).alias(
                "near_items"
            ),
        )
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    segment_bytes: int | None = SEGMENT_BYTES,
) -> DataFrame:
    """Drop the documents flagged by `find_contamination`, using an index of small segments.

    Rows with null text are always kept. Each row is filtered on its own text, regardless of ID or
    duplicate rows. All columns are preserved, and either input may be empty.
    """

    def find_contaminated_keys() -> DataFrame:
        index = PhraseIndex.build(documents, segment_bytes=segment_bytes)
        report = find_contamination(index, benchmark, window, slop=0)
        return report.filter("contaminated").select("key", "contaminated").distinct()

    contaminated_keys = materialize_with_cleanup(find_contaminated_keys, "leaks")
    keyed = documents.select(
        "doc_id", document_key().alias("key"), F.struct("*").alias("row")
    )
    flagged = bloom_join(keyed, contaminated_keys, "key", "doc_id", "left")
    return flagged.filter(F.isnull("contaminated")).select("row.*")

"""A positional inverted index of a corpus, built and searched with DataFrame operations only."""

from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalogsift.functions.ranges import build_range_filter
from catalogsift.llm.bloom import BloomFilter
from catalogsift.llm.columns import ascii_lower, text_or_empty
from catalogsift.operators.skew import join_salted
from catalogsift.sources.snapshot import escape_glob_path
from catalogsift.sources.workspace import stash

TERM = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"

# Sorting the postings for this much text takes about 300 MB.
MAX_SEGMENT_BYTES = 16 << 20
# A shuffle reads, writes and rereads the text, so it only pays off above this many scans.
_MAX_READS = 3

# Number of leading hash bits used to bucket terms for storage and lookup.
_BUCKET_BITS = 12
# Enough range predicates for one phrase's terms, but few enough to keep a full postings scan fast.
_BUCKET_RANGES = 12
# Posting lists are intersected within position buckets of this size to avoid hot join keys.
_STRETCH = 64
_PLACE = ["doc", "stretch", "term"]


def extract_terms(text: Column) -> Column:
    """Tokenise text into runs of digits, letters and non-ASCII characters, lowercasing A to Z."""
    return F.regexp_extract_all(ascii_lower(text), F.lit(TERM), 0)


def document_key() -> Column:
    """Build a composite key whose text hash distinguishes documents sharing a ``doc_id``."""
    doc_id = F.col("doc_id").cast("long")
    return F.struct(
        doc_id.alias("doc_id"), F.xxhash64(text_or_empty()).alias("text_hash")
    )


class PhraseIndex:
    """Postings ``(term, doc, position)`` in Parquet, where ``doc`` is a generated row id.

    Each file is a segment holding the postings for a subset of documents, sorted by term
    ``bucket``. This avoids shuffling postings, spreads a frequent term's posting list across all
    files, and lets a search read only the pages containing its terms. The ``lexicon`` stores the
    ``count`` of postings per term.
    """

    def __init__(self, entries: DataFrame, lexicon: DataFrame) -> None:
        self.lexicon = lexicon
        self.postings = entries.filter(F.col("term") != "").drop("key")
        sentinels = entries.filter(
            (F.col("bucket") == _term_bucket(F.lit(""))) & (F.col("term") == "")
        )
        n_words = F.col("position").cast("long").alias("n_words")
        self.documents = sentinels.select("doc", "key", n_words)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Self:
        """Load an existing index from ``folder``."""
        folder = escape_glob_path(folder)
        return cls(
            *(
                spark.read.parquet(f"{folder}/{name}")
                for name in ("postings", "lexicon")
            )
        )

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        folder: str | None = None,
        segment_bytes: int | None = None,
    ) -> Self:
        """Index every word of every row, and write the index to a new ``folder`` if one is given.

        By default each partition becomes a segment. Partitions are split if any has more than
        `MAX_SEGMENT_BYTES` of text, so the input is scanned multiple times. With ``segment_bytes``,
        the text is always repartitioned to roughly that size, at the cost of a shuffle.

        Each row is a separate document, regardless of its id or any duplicates. A null text has no
        words, and long texts are never truncated. Other columns are ignored, and empty input
        produces an index that matches nothing.
        """

        def materialise(df: DataFrame, name: str) -> DataFrame:
            if folder is None:
                return stash(df, name)
            df.write.parquet(f"{folder}/{name}", compression="zstd")
            return df.sparkSession.read.parquet(f"{escape_glob_path(folder)}/{name}")

        if segment_bytes is None:
            documents = _split_large_partitions(documents.select("doc_id", "text"))
        else:
            (size,) = documents.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()
            documents = documents.select("doc_id", "text").repartition(
                size // segment_bytes + 1
            )
        with_ids = documents.select(
            F.monotonically_increasing_id().alias("doc"),
            document_key().alias("key"),
            "text",
        )
        # An empty sentinel term ends each document and records its length and key.
        words = F.regexp_extract_all(text_or_empty(), F.lit(rf"{TERM}|\z"), 0)
        key = F.when(F.col("word") == "", F.col("key")).alias("key")
        segments = (
            with_ids.select("doc", "key", F.posexplode(words).alias("position", "word"))
            .select(ascii_lower(F.col("word")).alias("term"), "doc", "position", key)
            .sortWithinPartitions(F.hash("term"))
            .withColumn("bucket", _term_bucket("term"))
        )
        entries = materialise(segments, "postings")
        counts = (
            entries.groupBy("term").count().withColumn("bucket", _term_bucket("term"))
        )
        return cls(
            entries, materialise(counts.sortWithinPartitions("bucket"), "lexicon")
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all matches of each phrase, given as a unique ``phrase`` id and a ``terms`` array.

        A phrase matches at the ``start`` of its first term if the others follow in order, with at
        most ``slop`` intervening words in total. The match is ``exact`` if there are none. Returns
        ``phrase``, ``n_terms``, ``doc``, ``start`` and ``exact``.

        The positions of a phrase's rarest term, minus that term's offset, give anchors: approximate
        start positions. These are intersected with the posting list of the second rarest term, and
        the few remaining candidates with the other lists. Term frequencies affect only
        performance, never the result.
        """
        exploded_terms = F.posexplode("terms").alias("offset", "term")
        terms = phrases.select(
            "phrase", F.size("terms").alias("n_terms"), exploded_terms
        )
        term_filter = _TermFilter(terms)
        counts = term_filter.select(self.lexicon).drop("bucket")
        with_counts = join_salted(terms, counts, ["term"], ["phrase"], "left")
        by_rarity = Window.partitionBy("phrase").orderBy(
            F.asc_nulls_first("count"), "offset"
        )
        ranked = stash(
            with_counts.withColumn("rarity", F.row_number().over(by_rarity)),
            "phrase-terms",
        )
        rarest = ranked.filter(F.col("rarity") == 1).select("phrase", "offset", "term")
        second_rarest = ranked.filter(F.col("rarity") == F.least("n_terms", F.lit(2)))
        rare_postings = (
            _TermFilter(ranked.filter("rarity <= 2"))
            .select(self.postings)
            .drop("bucket")
        )
        rare_postings = stash(rare_postings, "rare-postings")

        second_terms = second_rarest.select(
            "phrase", F.struct("offset", "term").alias("then")
        )
        anchor_postings = _build_bloom_filter(rarest).possible(rare_postings)
        hits = join_salted(
            anchor_postings, rarest.join(second_terms, "phrase"), ["term"], ["doc"]
        )
        anchor = (F.col("position") - F.col("offset")).alias("anchor")
        expected = hits.select("phrase", "doc", anchor, "then.*")
        paired = _join_postings(
            _explode_position_buckets(expected, slop), rare_postings, slop
        )
        candidates = stash(
            paired.select("phrase", "doc", "anchor").distinct(), "phrase-candidates"
        )

        expected = join_salted(
            candidates, ranked.drop("count", "rarity"), ["phrase"], ["doc"]
        )
        expected = stash(_explode_position_buckets(expected, slop), "expected-terms")
        bucketed = _with_position_bucket(self.postings.filter(term_filter.in_buckets))
        prefiltered = term_filter.screen.possible(
            BloomFilter(expected, *_PLACE).possible(bucketed)
        )
        return _match_phrases(_join_postings(expected, prefiltered, slop), slop)


class _TermFilter:
    """Scan-time filter for rows matching a set of terms. May return false positives."""

    def __init__(self, terms: DataFrame) -> None:
        buckets = terms.select(_term_bucket("term")).distinct().collect()
        self.in_buckets = build_range_filter(
            "bucket", [row[0] for row in buckets], _BUCKET_RANGES
        )
        self.screen = _build_bloom_filter(terms)

    def select(self, df: DataFrame) -> DataFrame:
        return self.screen.possible(df.filter(self.in_buckets))


def _split_large_partitions(documents: DataFrame) -> DataFrame:
    """Split partitions so that each holds at most about `MAX_SEGMENT_BYTES` of text.

    If only a few splits are needed, each is a task that rescans the partition and filters to its
    own rows, so no text is written to disk. Larger partitions are repartitioned with a shuffle.
    """
    size = F.sum(F.octet_length("text")).alias("size")
    sizes = documents.groupBy(F.spark_partition_id()).agg(size)
    total, largest = sizes.agg(
        F.zeroifnull(F.sum("size")), F.zeroifnull(F.max("size"))
    ).first()
    n_splits = largest // MAX_SEGMENT_BYTES + 1
    if n_splits == 1:
        return documents
    if n_splits > _MAX_READS:
        return documents.repartition(total // MAX_SEGMENT_BYTES + 1)
    split_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_splits))
    return reduce(
        DataFrame.union, (documents.filter(split_id == i) for i in range(n_splits))
    )


def _term_bucket(term: Column | str) -> Column:
    return F.shiftright(F.hash(term), 32 - _BUCKET_BITS)


def _build_bloom_filter(terms: DataFrame) -> BloomFilter:
    return BloomFilter(terms.select("term").distinct(), "term")


def _match_phrases(term_hits: DataFrame, slop: int) -> DataFrame:
    """From every start an anchor allows, greedily match each next term at its earliest position."""

    def advance(acc: Column, hit: Column) -> Column:
        is_next = (hit["offset"] == acc["offset"] + 1) & (hit.position > acc.position)
        return F.when(is_next, hit).otherwise(acc)

    def is_phrase_start(hit: Column) -> Column:
        return (hit["offset"] == 0) & (hit.position <= F.col("anchor"))

    start = F.col("first.position")
    total_gap = F.col("last.position") - start + 1 - F.col("n_terms")
    return (
        term_hits.groupBy("phrase", "n_terms", "doc", "anchor")
        .agg(F.sort_array(F.collect_list(F.struct("offset", "position"))).alias("seen"))
        .filter(F.size("seen") >= F.col("n_terms"))
        .withColumn("first", F.explode(F.filter("seen", is_phrase_start)))
        .withColumn("last", F.aggregate("seen", "first", advance))
        .filter((F.col("last.offset") == F.col("n_terms") - 1) & (total_gap <= slop))
        .select(
            "phrase",
            "n_terms",
            "doc",
            start.alias("start"),
            (total_gap == 0).alias("exact"),
        )
        .distinct()
    )


def _join_postings(expected: DataFrame, postings: DataFrame, slop: int) -> DataFrame:
    """Join each term to its postings within ``slop`` of the expected position."""
    joined = expected.join(_with_position_bucket(postings), _PLACE)
    return joined.filter(
        F.abs(F.col("anchor") + F.col("offset") - F.col("position")) <= slop
    )


def _explode_position_buckets(expected: DataFrame, slop: int) -> DataFrame:
    pos = F.col("anchor") + F.col("offset")
    buckets = F.sequence(
        F.floor((pos - slop) / _STRETCH), F.floor((pos + slop) / _STRETCH)
    )
    return expected.withColumn("stretch", F.explode(buckets))


def _with_position_bucket(postings: DataFrame) -> DataFrame:
    return postings.withColumn("stretch", F.floor(F.col("position") / _STRETCH))

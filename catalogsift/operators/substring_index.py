"""A persistent n-gram index that limits a keyword search to candidate fragments.

The inverted index maps every n-gram of up to three characters to the fragments that contain it. A
search extracts the n-grams from a keyword's literal parts, intersects the posting lists of the
rarest ones, then fetches and matches the remaining fragments as usual. The index therefore only
affects how much data is read, never the results.

N-grams are case- and accent-folded, and every comparison rule is at least that strict. One index
therefore serves all collations and stays valid when a database changes its collation.

A build has three tables:

* ``texts``: the fragments with their IDs, in small pages and partitioned by ``volume``;
* ``postings``: a posting list per n-gram and segment, sorted by n-gram, partitioned by ``shelf``;
* ``lexicon``: the number of fragments that contain each n-gram.

Incremental updates go to an overlay, a small build with the same layout that also lists the
``changed`` objects. Their fragments in the base build are ignored.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalogsift.functions.collation import IGNORE_ACCENTS
from catalogsift.functions.grams import pattern_grams, build_posting_lists
from catalogsift.operators.changes import is_drop, latest_changes
from catalogsift.operators.databases import DatabaseScope
from catalogsift.operators.matching import Keywords, fold_values, match_text
from catalogsift.operators.screens import RangeFilter, split_by_hash
from catalogsift.operators.skew import join_salted
from catalogsift.operators.texts import split_into_fragments
from catalogsift.sources.builds import Builds
from catalogsift.sources.schemas import FRAGMENT_KEY, OBJECT_KEY, SCHEMAS
from catalogsift.sources.snapshot import Catalog, escape_glob_path
from catalogsift.sources.workspace import scratch_scope, stash

# Additional posting lists rarely prune enough text to justify the cost of reading them.
POSTING_LISTS_PER_KEYWORD = 4
NUM_GRAM_PARTITIONS = 16

# Fragment IDs generated by one task share their upper bits, so each text partition is one file.
_TEXT_PARTITION_SHIFT = 33
_SCHEMAS = {
    "texts": f"{SCHEMAS['catalog_definitions']}, fragment bigint, volume bigint",
    "postings": "gram bigint, segment bigint, size bigint, slots array<smallint>, shelf bigint",
    "lexicon": "gram bigint, holders bigint",
    "changed": "db string, object_id bigint",
}
# A page is Parquet's smallest readable unit. The v2 writer delta-encodes the sorted integers.
_PAGE_ROWS = {"texts": 16, "postings": 64, "lexicon": 1024}
_ENCODING = {"parquet.writer.version": "v2", "parquet.enable.dictionary": False}


class SubstringIndex:
    """Source text with an n-gram index, built once and reusable for any keywords."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        """Open the index at ``path``, which need not be built yet."""
        self._spark = spark
        self.builds = Builds(spark, path)

    def build(self, definitions: DataFrame) -> None:
        """Index all non-null fragments, replacing any previous build. No text is shuffled."""
        with self.builds.new() as build_dir:
            self._index(definitions, build_dir)

    def follow(self, changes: DataFrame) -> None:
        """Update the index from the full change log since its snapshot.

        The cost scales with the size of the log. Its rows may be duplicated or out of order.
        """
        with scratch_scope(self._spark), self._overlays(
            self.builds.latest()
        ).new() as overlay_dir:
            latest = stash(latest_changes(changes), "latest-changes")
            latest.select(*OBJECT_KEY).write.parquet(f"{overlay_dir}/changed")
            self._index(split_into_fragments(latest.filter(~is_drop())), overlay_dir)

    def fragments(self, keywords: Keywords) -> DataFrame:
        """Return the current fragments that contain any keyword, plus a few false positives."""
        build_dir = self.builds.latest()
        candidates = self._candidates(build_dir, keywords)
        overlays = self._overlays(build_dir)
        if not overlays.exist():
            return candidates
        overlay_dir = overlays.latest()
        changed = self._read(overlay_dir, "changed")
        maybe_changed, unaffected = split_by_hash(candidates, changed)
        unchanged = unaffected.union(
            maybe_changed.join(changed, OBJECT_KEY, "left_anti")
        )
        return unchanged.union(self._candidates(overlay_dir, keywords))

    def narrow(self, catalog: Catalog, keywords: Keywords) -> Catalog:
        """Return a catalog whose definitions are the index's candidates for these keywords."""
        return catalog.replacing(catalog_definitions=self.fragments(keywords))

    def search(self, databases: DatabaseScope, keywords: Keywords) -> DataFrame:
        """Count matching ``fragments`` per object and ``keyword``, with their ``first_seq``."""
        matches = match_text(databases.with_rule(self.fragments(keywords)), keywords)
        return matches.groupBy(*OBJECT_KEY, "keyword").agg(
            F.count_distinct("seq").alias("fragments"), F.min("seq").alias("first_seq")
        )

    def _overlays(self, build_dir: str) -> Builds:
        return Builds(self._spark, f"{build_dir}/overlays")

    def _index(self, definitions: DataFrame, build_dir: str) -> None:
        with_ids = (
            definitions.filter(F.isnotnull("text"))
            .select(
                *FRAGMENT_KEY, "text", F.monotonically_increasing_id().alias("fragment")
            )
            .withColumn("volume", _text_partition())
        )
        texts = self._write(with_ids, build_dir, "texts", "volume", "fragment")
        posting_lists = build_posting_lists(
            _fold_case_and_accents(texts, "text")
        ).withColumn("shelf", _gram_partition())
        rebalanced = posting_lists.hint("rebalance", "shelf")
        postings = self._write(rebalanced, build_dir, "postings", "shelf", "gram")
        gram_counts = postings.groupBy("gram").agg(F.sum("size").alias("holders"))
        self._write(gram_counts, build_dir, "lexicon", "gram")

    def _candidates(self, build_dir: str, keywords: Keywords) -> DataFrame:
        with scratch_scope(self._spark):
            query_grams = stash(
                self._rarest_grams(build_dir, keywords), "keyword-grams"
            )
            postings = _prune_by_sort_key(
                self._read(build_dir, "postings"),
                query_grams.select("gram"),
                _gram_partition(),
            )
            intersections = stash(
                _intersect_postings(postings, query_grams), "candidates"
            )
            fragment_ids = F.explode(
                F.transform("slots", lambda offset: F.col("segment") + offset)
            )
            candidates = intersections.select(fragment_ids.alias("fragment"))
            texts = _prune_by_sort_key(
                self._read(build_dir, "texts"), candidates, _text_partition()
            )
        return texts.select(*FRAGMENT_KEY, "text")

    def _rarest_grams(self, build_dir: str, keywords: Keywords) -> DataFrame:
        """Return each ``gram`` to look up per ``keyword``, with their count as ``lists``."""
        patterns = keywords.table(self._spark).withColumn("pattern", F.col("keyword"))
        gram_col = F.explode(pattern_grams("folded")).alias("gram")
        grams = stash(
            _fold_case_and_accents(patterns, "pattern").select("keyword", gram_col),
            "grams",
        )
        lexicon = RangeFilter(grams.select("gram")).restrict(
            self._read(build_dir, "lexicon"), "gram"
        )
        keyword_window = Window.partitionBy("keyword")
        rank = F.row_number().over(
            keyword_window.orderBy(F.asc_nulls_first("holders"), "gram")
        )
        return (
            join_salted(grams, lexicon, ["gram"], spread_by=["keyword"], how="left")
            .withColumn("rarity", rank)
            .filter(F.col("rarity") <= POSTING_LISTS_PER_KEYWORD)
            .select("keyword", "gram", F.count("*").over(keyword_window).alias("lists"))
        )

    def _write(
        self, df: DataFrame, build_dir: str, table: str, *sort_cols: str
    ) -> DataFrame:
        """Write a table sorted by ``sort_cols``, partitioned by all but the last; read it back."""
        writer = df.sortWithinPartitions(*sort_cols).write.partitionBy(*sort_cols[:-1])
        paged_writer = writer.option("parquet.page.row.count.limit", _PAGE_ROWS[table])
        paged_writer.options(**_ENCODING).parquet(
            f"{build_dir}/{table}", compression="zstd"
        )
        return self._read(build_dir, table)

    def _read(self, build_dir: str, table: str) -> DataFrame:
        return self._spark.read.schema(_SCHEMAS[table]).parquet(
            f"{escape_glob_path(build_dir)}/{table}"
        )


def _intersect_postings(postings: DataFrame, query_grams: DataFrame) -> DataFrame:
    """Return the ``slots`` common to all of a keyword's posting lists, per ``segment``."""
    intersection = F.aggregate("found", F.col("found")[0], F.array_intersect)
    return (
        join_salted(postings, query_grams, ["gram"], spread_by=["segment"])
        .groupBy("keyword", "lists", "segment")
        .agg(F.collect_list("slots").alias("found"))
        .filter(F.size("found") == F.col("lists"))
        .select("segment", intersection.alias("slots"))
    )


def _prune_by_sort_key(
    table: DataFrame, lookup_keys: DataFrame, partition: Column
) -> DataFrame:
    """Prune a table to the partitions and sort key ranges that cover ``lookup_keys``."""
    partitions = lookup_keys.select(partition).distinct().toArrow()
    (partition_col,), (sort_key,) = partitions.column_names, lookup_keys.columns
    in_list = ", ".join(map(str, partitions[partition_col].to_pylist())) or "NULL"
    return RangeFilter(lookup_keys).restrict(
        table.filter(f"{partition_col} IN ({in_list})"), sort_key
    )


def _fold_case_and_accents(df: DataFrame, column: str) -> DataFrame:
    return fold_values(
        df.withColumn("rule", F.lit(IGNORE_ACCENTS)), column, lowered=True
    )


def _text_partition() -> Column:
    return F.shiftright("fragment", _TEXT_PARTITION_SHIFT).alias("volume")


def _gram_partition() -> Column:
    return F.pmod(F.xxhash64("gram"), F.lit(NUM_GRAM_PARTITIONS)).alias("shelf")

"""Reassemble fragments without collecting a very long text in a single task.

An object's text is its non-null fragments, deduplicated and ordered by ``seq``. Most analyses work
on *passages*: a text of up to `BLOCK_FRAGMENTS` fragments is one passage, and a longer one is split
at roughly that interval, but only after a break character such as a line feed. This keeps words and
lines intact while the passages of one object are processed in parallel.
"""

import re
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalogsift.functions.text import fragment_interior, fragment_edges
from catalogsift.functions.tokenizer import Tokenizer
from catalogsift.operators.screens import split_by_hash
from catalogsift.sources.schemas import FRAGMENT_KEY, OBJECT_KEY
from catalogsift.sources.workspace import stash

BLOCK_FRAGMENTS = 256
FRAGMENT_CHARS = 4_000
WHITE_SPACE = "\n \t"

PASSAGE_KEY = [*OBJECT_KEY, "passage"]


def concat_text(order_col: str = "seq") -> Column:
    """Return an aggregate that deduplicates and concatenates a group's ``text`` pieces in order."""
    return F.concat_ws(
        "", F.sort_array(F.collect_set(F.struct(order_col, "text")))["text"]
    )


def block_number() -> Column:
    """Return the zero-based index of the block of `BLOCK_FRAGMENTS` fragments for a ``seq``."""
    return F.greatest(
        F.floor((F.col("seq").cast("bigint") - 1) / BLOCK_FRAGMENTS), F.lit(0)
    )


def has_long_texts(definitions: DataFrame) -> bool:
    """Check whether any text exceeds one block; Parquet statistics usually answer this."""
    return not definitions.filter(F.col("seq") > BLOCK_FRAGMENTS).isEmpty()


def distinct_fragments(definitions: DataFrame) -> DataFrame:
    """Deduplicate fragments. Duplicates are detected by key, so little other text is shuffled."""
    keyed = definitions.withColumn("fragment", F.xxhash64(*FRAGMENT_KEY))
    duplicate_keys = keyed.groupBy("fragment").count().filter(F.col("count") > 1)
    maybe_duplicates, unique = split_by_hash(
        keyed, stash(duplicate_keys.drop("count"), "repeats")
    )
    return unique.unionByName(maybe_duplicates.distinct()).drop("fragment")


def split_at_separators(definitions: DataFrame, separator: str) -> DataFrame:
    """Split the deduplicated source ``text`` into pieces ending at a separator or end of text.

    Only the fragment edges are shuffled, to be concatenated with those of adjacent fragments.
    """
    text = F.col("text")
    interiors = distinct_fragments(definitions).select(
        fragment_interior(text, separator).alias("text")
    )
    edges = Passages(definitions, separator, thinned=fragment_edges(text, separator))
    return interiors.union(edges.rows.select("text"))


def whole_texts(definitions: DataFrame) -> DataFrame:
    """Return one row per object with its ``text``, ``fragments`` count and ``complete`` flag.

    Use this only for results that are themselves full texts, and so are subject to the 2 GB limit
    on a single value. Everything else should use `Passages`.
    """
    pieces = F.col("pieces")
    count = F.size(pieces)
    non_null_count = F.size(F.array_compact(pieces["text"]))
    is_contiguous = (pieces[0]["seq"] == 1) & (F.element_at(pieces, -1)["seq"] == count)
    return (
        definitions.groupBy(*OBJECT_KEY)
        .agg(F.sort_array(F.collect_set(F.struct("seq", "text"))).alias("pieces"))
        .select(
            *OBJECT_KEY,
            count.cast("bigint").alias("fragments"),
            (is_contiguous & (non_null_count == count)).alias("complete"),
            F.when(non_null_count > 0, F.concat_ws("", pieces["text"])).alias("text"),
        )
    )


def split_into_fragments(texts: DataFrame) -> DataFrame:
    """Split each ``text`` into fragments numbered by ``seq``; null or empty text yields one."""
    pieces = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{FRAGMENT_CHARS}}}+"), 0)
    fragments = F.when(F.length("text") > FRAGMENT_CHARS, pieces).otherwise(
        F.array("text")
    )
    numbered = texts.select("*", F.posexplode(fragments).alias("seq", "fragment")).drop(
        "text"
    )
    return numbered.withColumn("seq", F.col("seq") + 1).withColumnRenamed(
        "fragment", "text"
    )


def safe_break_chars(keywords: Sequence[str], candidates: str = WHITE_SPACE) -> str:
    """Return the break characters that occur in no keyword and so cannot split one."""
    return "".join(
        char for char in candidates if not any(char in word for word in keywords)
    )


def unused_filler_char(keywords: Sequence[str]) -> str:
    """Return a private-use character (never a letter, digit or space) that is in no keyword."""
    used = set("".join(keywords))
    return next(char for char in map(chr, range(0xE000, 0xF900)) if char not in used)


class Passages:
    """The passages of all objects that have text.

    Building them shuffles the text once. The extra work of relating an object's passages to each
    other is done only for long texts.

    Attributes:
        rows: ``db``, ``object_id``, ``passage`` (increasing in text order) and ``text``.
        divided: Whether any object may have more than one passage.
    """

    def __init__(
        self,
        definitions: DataFrame,
        breaks: str = WHITE_SPACE,
        thinned: Column | None = None,
    ) -> None:
        """Concatenate the fragments, splitting long texts only after a character in ``breaks``.

        ``thinned`` replaces each fragment's ``text`` before the shuffle, if only part is needed.
        """
        self._fragments = definitions.select(*FRAGMENT_KEY, "text")
        self._breaks, self._thinned = breaks, thinned
        self.divided = bool(breaks) and has_long_texts(self._fragments)
        self.rows = self._passages_of(self._fragments, self.divided)

    def words(
        self, tokenizer: Tokenizer, num_partitions: int | None = None
    ) -> DataFrame:
        """Count ``uses`` per object and ``word``; only long texts need summing across passages.

        Short texts are repartitioned into ``num_partitions`` if given; otherwise Spark decides.
        """
        counts = F.inline(tokenizer.counts("text"))
        if not self.divided:
            return self._passages_of(self._fragments, False, num_partitions).select(
                *OBJECT_KEY, counts
            )
        first_blocks = self._fragments.filter(F.col("seq") <= BLOCK_FRAGMENTS)
        short_texts = first_blocks.join(self.long_objects, OBJECT_KEY, "left_anti")
        passage_counts = self.of_long_texts().select(*OBJECT_KEY, counts)
        long_totals = passage_counts.groupBy(*OBJECT_KEY, "word").agg(
            F.sum("uses").alias("uses")
        )
        return (
            self._passages_of(short_texts, False, num_partitions)
            .select(*OBJECT_KEY, counts)
            .union(long_totals)
        )

    @cached_property
    def long_objects(self) -> DataFrame:
        """The keys of the objects whose text exceeds one block."""
        later_fragments = self._fragments.filter(F.col("seq") > BLOCK_FRAGMENTS)
        return stash(later_fragments.select(*OBJECT_KEY).distinct(), "long-objects")

    def of_long_texts(self) -> DataFrame:
        """Return the passages of `long_objects`."""
        long_texts = self._fragments.join(self.long_objects, OBJECT_KEY, "left_semi")
        return self._passages_of(long_texts, divided=True)

    def with_offset(self, size: Callable[[Column], Column]) -> DataFrame:
        """Return the rows with ``offset``, the total ``size`` of the object's preceding passages.

        ``is_whole`` is true unless the passage belongs to a long text.
        """
        if not self.divided:
            return self.rows.withColumns({"offset": F.lit(0), "is_whole": F.lit(True)})
        sizes = self.of_long_texts().select(
            *PASSAGE_KEY, size(F.col("text")).alias("size")
        )
        running_total = F.sum("size").over(
            Window.partitionBy(*OBJECT_KEY).orderBy("passage")
        )
        offsets = sizes.select(
            *PASSAGE_KEY, (running_total - F.col("size")).alias("offset")
        )
        joined = self.rows.join(offsets, PASSAGE_KEY, "left")
        return joined.withColumn("is_whole", F.isnull("offset")).fillna(0, "offset")

    def digests(self, **metrics: Column) -> DataFrame:
        """Return a content ``digest`` per object that is independent of how its text was split.

        Each of ``metrics`` is computed per passage and reported as the object's maximum.
        """
        if not self.divided:
            return self.rows.withColumns(
                {"digest": F.sha2("text", 256), **metrics}
            ).select(*OBJECT_KEY, "digest", *metrics)
        # Passage boundaries depend on fragment boundaries, so re-chunk the text at fixed offsets.
        chunk_size = BLOCK_FRAGMENTS * FRAGMENT_CHARS
        first = F.col("offset")
        last = F.col("offset") + F.greatest(F.length("text") - 1, F.lit(0))
        start = F.greatest(F.col("chunk") * chunk_size - first, F.lit(0))
        end = (F.col("chunk") + 1) * chunk_size - first
        chunks = F.sequence(F.floor(first / chunk_size), F.floor(last / chunk_size))
        piece = F.substring("text", (start + 1).cast("int"), (end - start).cast("int"))
        max_metrics = [F.max(name).alias(name) for name in metrics]

        def hash_if(text: Column, condition: Column) -> Column:
            return F.when(condition, F.sha2(text, 256)).otherwise(text).alias("text")

        return (
            self.with_offset(F.length)
            .filter((F.col("text") != "") | (first == 0))
            .withColumns(metrics)
            .withColumn("chunk", F.explode(chunks))
            .withColumn("text", hash_if(piece, condition=F.col("is_whole")))
            .groupBy(*OBJECT_KEY, "is_whole", "chunk")
            .agg(
                hash_if(concat_text("passage"), condition=~F.col("is_whole")),
                *max_metrics,
            )
            .groupBy(*OBJECT_KEY)
            .agg(F.sha2(concat_text("chunk"), 256).alias("digest"), *max_metrics)
        )

    def _passages_of(
        self, fragments: DataFrame, divided: bool, num_partitions: int | None = None
    ) -> DataFrame:
        non_null = fragments.filter(F.isnotnull("text"))
        if self._thinned is not None:
            non_null = non_null.withColumn("text", self._thinned)
        if divided:
            pieces = _pieces_by_passage(non_null, self._breaks)
            return pieces.groupBy(*PASSAGE_KEY).agg(concat_text().alias("text"))
        if num_partitions:
            non_null = non_null.repartition(num_partitions, *OBJECT_KEY)
        texts = non_null.groupBy(*OBJECT_KEY).agg(concat_text().alias("text"))
        return texts.withColumn("passage", F.lit(0).cast("bigint"))


def _pieces_by_passage(fragments: DataFrame, breaks: str) -> DataFrame:
    """Assign pieces of text to passages.

    The first block goes to passage 0 unchanged. Each later block starts a new passage after its
    first break character, and the text up to that point is appended to the previous passage.
    """
    is_later_block = F.col("seq") > BLOCK_FRAGMENTS
    chars = re.escape(breaks)
    blocks = (
        fragments.filter(is_later_block)
        .groupBy(*OBJECT_KEY, block_number().alias("block"))
        .agg(F.min("seq").alias("seq"), concat_text().alias("text"))
        .withColumn("head", F.regexp_extract("text", f"\\A[^{chars}]*+[{chars}]?", 0))
        .withColumn("opens", F.col("head").rlike(f"[{chars}]"))
    )
    window = Window.partitionBy(*OBJECT_KEY).orderBy("block")
    window = window.rowsBetween(Window.unboundedPreceding, -1)
    prev_passage = F.coalesce(
        F.max(F.when(F.col("opens"), F.col("block"))).over(window), F.lit(0)
    )
    prev_passages = blocks.select(*FRAGMENT_KEY, prev_passage.alias("was_open"))

    tail_text = F.substr("text", F.length("head") + 1)
    head = F.struct(F.col("was_open").alias("passage"), F.col("head").alias("piece"))
    tail = F.struct(F.col("block").alias("passage"), tail_text.alias("piece"))
    pieces = F.when(F.col("opens"), F.array(head, tail)).otherwise(F.array(head))
    return (
        blocks.join(prev_passages, FRAGMENT_KEY)
        .select(*FRAGMENT_KEY, F.inline(pieces).alias("passage", "text"))
        .unionByName(fragments.filter(~is_later_block).withColumn("passage", F.lit(0)))
    )

"""Ready-to-run corpus jobs: each takes a session and a folder of tables, and returns a report.

The folder contains ``<table>.parquet`` for ``documents`` (``doc_id``, ``text``, ``lang``,
``n_chars``), ``pages`` (``page_id``, ``url``, ``html``), ``benchmark`` (``item_id``, ``text``),
``labels`` (``doc_id``, ``quality``), ``embeddings`` (``vec_id``, ``embedding``) and ``block_list``
(``url``). Each job reads only the tables it needs. Reports contain digests instead of text and
token IDs; the underlying operators return the full content.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogsift.llm import spelling
from catalogsift.llm.decontamination import WINDOW, find_contamination
from catalogsift.llm.language_id import SWITCH_PENALTY, LanguageModel
from catalogsift.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from catalogsift.llm.packing import CONTEXT, END_ID, plan_sequences
from catalogsift.llm.personal_data import KINDS, find_personal_data
from catalogsift.llm.phrase_index import PhraseIndex
from catalogsift.llm.quality_model import QualityModel
from catalogsift.llm.quality_rules import BASE_RULES, evaluate_quality
from catalogsift.llm.repeated_spans import remove_repeated_spans
from catalogsift.llm.stored_models import load_model, save_model
from catalogsift.llm.tables import read_corpus_table
from catalogsift.llm.token_counts import context_limits, length_histogram
from catalogsift.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    compile_block_list,
    classify_urls,
)
from catalogsift.llm.warc import FILE_BYTES, SHARD_BYTES, read_archive, write_archive
from catalogsift.llm.whitening import (
    Whitening,
    is_valid_vector,
    scaled_squared_distance,
)
from catalogsift.sources.workspace import new_temp_path, stash

# Hostname keywords that indicate advertising, gambling, adult and spam sites.
UNWANTED_HOST_WORDS = ("ads", "adult", "bets", "casino", "pills", "spam")


def warc_round_trip(
    spark: SparkSession,
    folder: str,
    *,
    shard_bytes: int = SHARD_BYTES,
    file_bytes: int = FILE_BYTES,
    output: str | None = None,
) -> DataFrame:
    """Write all pages to WARC files, then read them back and list the records."""
    pages = read_corpus_table(spark, folder, "pages")
    archive_path = output or new_temp_path(spark, "archive")
    write_archive(pages, archive_path, shard_bytes=shard_bytes, file_bytes=file_bytes)
    return read_archive(spark, archive_path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Check each document against quality thresholds on length, symbols, stop words and lines."""
    base_rule_names = F.lit([rule.name for rule in BASE_RULES])
    return evaluate_quality(read_corpus_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed_rules", base_rule_names).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Locate PII in each document: email addresses, IP addresses, card numbers and phone numbers.

    The counts and ``base_sha256`` exclude obfuscated matches; ``spans`` includes them.
    """
    plain_spans = F.filter("spans", lambda span: ~span["disguised"])

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(plain_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return find_personal_data(read_corpus_table(spark, folder, "documents")).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def packed_sequences(
    spark: SparkSession,
    folder: str,
    *,
    context: int = CONTEXT,
    end_id: int = END_ID,
    tokenizer: str | None = None,
) -> DataFrame:
    """Pack all document chunks into as few training sequences as possible."""
    return plan_sequences(
        read_corpus_table(spark, folder, "documents"), context, end_id, tokenizer
    )


def filtered_urls(
    spark: SparkSession,
    folder: str,
    *,
    allow: Sequence[str] = (),
    block: Sequence[str] = (),
) -> DataFrame:
    """Classify pages using URL rules such as ``example.org/news/`` and the ``block_list`` table."""
    pages, blocked = (
        read_corpus_table(spark, folder, name) for name in ("pages", "block_list")
    )
    return classify_urls(pages, _parse_url_rules(allow, block), blocked)


def url_verdicts(
    spark: SparkSession,
    folder: str,
    *,
    allow: Sequence[str] = ("org/", "com/fr/"),
    block: Sequence[str] = ("example.org/es/", "example.org/en/1", "com/de/"),
    host_words: Sequence[str] = UNWANTED_HOST_WORDS,
) -> DataFrame:
    """Classify pages using URL rules and a block list built from the crawl's unwanted hosts."""
    pages = read_corpus_table(spark, folder, "pages")
    return classify_urls(
        pages, _parse_url_rules(allow, block), compile_block_list(pages, host_words)
    )


def repeated_spans(spark: SparkSession, folder: str, *, length: int = 50) -> DataFrame:
    """Remove spans that occur in an earlier document and report per-document statistics."""
    return remove_repeated_spans(
        read_corpus_table(spark, folder, "documents"), length
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(
    spark: SparkSession, folder: str, *, cutoff: float = 0.3
) -> DataFrame:
    """Train a quality model, holding out a fifth of the labels, and score every document."""
    documents = read_corpus_table(spark, folder, "documents")
    labels = read_corpus_table(spark, folder, "labels").filter(~_is_held_out())
    model = QualityModel.fit(documents, labels, metadata=[F.floor(F.log2("n_chars"))])
    return model.score(documents).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= cutoff).cast("int").alias("predicted"),
    )


def near_duplicates(
    spark: SparkSession, folder: str, *, width: int = 3, threshold: float = 0.85
) -> DataFrame:
    """Group near-duplicate documents and flag one to keep per group."""
    documents = read_corpus_table(spark, folder, "documents")
    return group_near_duplicates(documents, SimilarityConfig(width, threshold))


def token_lengths(
    spark: SparkSession,
    folder: str,
    *,
    limits: Sequence[int] = (),
    shares: Sequence[float] = (),
    tokenizer: str | None = None,
) -> DataFrame:
    """Build a histogram of document token lengths, with the effect of each as a context limit.

    If ``limits`` or ``shares`` (fractions of documents to leave untruncated) are given, report
    only the corresponding limits.
    """
    histogram = length_histogram(
        read_corpus_table(spark, folder, "documents"), tokenizer
    )
    return context_limits(histogram, limits, shares) if limits or shares else histogram


def benchmark_overlap(
    spark: SparkSession, folder: str, *, window: int = WINDOW, output: str | None = None
) -> DataFrame:
    """Count the words in each document that overlap a benchmark passage.

    The phrase index is saved to ``output`` and can be reloaded with `PhraseIndex.open`.
    """
    index = PhraseIndex.build(read_corpus_table(spark, folder, "documents"), output)
    report = find_contamination(
        index, read_corpus_table(spark, folder, "benchmark"), window
    )
    item_ids = F.array_join(F.sort_array(F.col("items").cast("array<string>")), ",")
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def whitened_embeddings(
    spark: SparkSession, folder: str, *, components: int = 4, levels: int = 256
) -> DataFrame:
    """Whiten each valid embedding and return its projection onto each leading component.

    Vectors are first quantised by flooring to ``levels`` steps per unit. The model is fitted on
    the ``n`` distinct quantised vectors so that duplicates do not bias the components.
    ``deviation`` is an outlier score: n² times a vector's squared distance from the mean.
    """
    quantised = F.transform("embedding", lambda x: F.floor(x.cast("double") * levels))
    valid_df = read_corpus_table(spark, folder, "embeddings").filter(
        is_valid_vector("embedding")
    )
    vectors = stash(
        valid_df.select("vec_id", quantised.alias("embedding")), "grid-vectors"
    )
    distinct_vectors = stash(vectors.select("embedding").distinct(), "grid-points")
    whitening = Whitening.fit(distinct_vectors, components)
    explained = F.lit(whitening.explained.tolist()).cast("array<double>")
    # An inner explode would make Spark whiten each row a second time to check for an empty result.
    return (
        whitening.transform(vectors)
        .withColumn("deviation", scaled_squared_distance(distinct_vectors, "embedding"))
        .select(
            "vec_id",
            "deviation",
            F.posexplode_outer("whitened").alias("axis", "whitened"),
        )
        .filter(F.isnotnull("axis"))
        .select(
            "vec_id",
            (F.col("axis") + 1).alias("component"),
            F.lit(whitening.n_fitted).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(explained, "axis").alias("explained"),
            F.lit(whitening.identity_error(distinct_vectors)).alias("identity_error"),
        )
    )


def spelling_variants(
    spark: SparkSession,
    folder: str,
    *,
    min_length: int = spelling.MIN_LENGTH,
    min_uses: int = spelling.MIN_FREQUENCY,
    dominance: float = spelling.MIN_FREQUENCY_RATIO,
) -> DataFrame:
    """Map each corpus word to a much more frequent spelling at edit distance 1, if one exists."""
    words = spelling.extract_words(
        read_corpus_table(spark, folder, "documents"), min_length
    )
    return spelling.group_spellings(
        spelling.count_words(words, min_length, min_uses), dominance
    )


def languages(
    spark: SparkSession,
    folder: str,
    *,
    switch_penalty: float = SWITCH_PENALTY,
    reuse: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Identify each document's language, training on labelled documents with a fifth held out.

    ``spans`` lists each single-language span as ``lang:start:end``. The model is saved to
    ``output`` if given; set ``reuse`` to load it from there for an unlabelled corpus.
    """
    if reuse and not output:
        raise ValueError("reuse needs the output in which a model was kept")
    documents = read_corpus_table(spark, folder, "documents")
    if reuse:
        model = load_model(spark, LanguageModel, output)
    else:
        model = LanguageModel.fit(documents.filter(~_is_held_out()))
        if output:
            save_model(spark, model, output)
    formatted = F.transform(
        "spans", lambda s: F.concat_ws(":", s["lang"], s["start"], s["end"])
    )
    return model.identify(documents.select("doc_id", "text"), switch_penalty).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        F.array_join(formatted, ",").alias("spans"),
    )


def _parse_url_rules(allow: Sequence[str], block: Sequence[str]) -> list[UrlRule]:
    by_action = {ALLOW: allow, BLOCK: block}
    return [
        UrlRule.parse(action, rule)
        for action, rules in by_action.items()
        for rule in rules
    ]


def _is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set excluded from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)

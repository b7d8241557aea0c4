"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last preserve their input columns.
Filtering is based on text, so null or duplicate IDs never cause rows to be dropped. Empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogsift.llm.decontamination import drop_contaminated
from catalogsift.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from catalogsift.llm.packing import cut_pieces, pack_pieces
from catalogsift.llm.personal_data import redact_personal_data
from catalogsift.llm.quality_rules import drop_low_quality
from catalogsift.llm.tables import read_corpus_table
from catalogsift.sources.workspace import materialize_with_cleanup


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-ID row of each near-duplicate cluster, and all documents with no words."""
    return drop_near_duplicates(docs, SimilarityConfig(width=5, threshold=0.8))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and named secrets with placeholders. Null text stays null.

    Recompute the ``n_chars`` column if it is present.
    """
    length = F.length("text").cast("long")
    column_updates = {"n_chars": length} if "n_chars" in docs.columns else {}
    return redact_personal_data(docs).withColumns(column_updates)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Chunk each document's token IDs and pack them into sequences. Treat null text as empty."""
    return pack_pieces(cut_pieces(docs))


STAGES = [
    ("quality_rules", filter_by_rules),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is materialized as Parquet and deleted once the next stage has finished.
    """

    def run_stages(n_stages: int) -> DataFrame:
        if n_stages == 0:
            return read_corpus_table(spark, sf_dir, "documents")
        name, stage = STAGES[n_stages - 1]
        return materialize_with_cleanup(
            lambda: stage(spark, run_stages(n_stages - 1), sf_dir), name
        )

    return run_stages(len(STAGES))

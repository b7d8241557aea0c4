"""Read corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from catalogsift.sources.snapshot import escape_glob_path


def read_corpus_table(spark: SparkSession, corpus_dir: str, table: str) -> DataFrame:
    """Read the Parquet file or directory ``<table>.parquet`` without enforcing a schema."""
    return spark.read.parquet(f"{escape_glob_path(corpus_dir)}/{table}.parquet")

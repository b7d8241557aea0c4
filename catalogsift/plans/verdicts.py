"""Jobs that evaluate keyword precision from hit reviews."""

from pyspark.sql import DataFrame, SparkSession

from catalogsift.operators.verdicts import precision_by_keyword
from catalogsift.sources.snapshot import read_table


def keyword_precision(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute precision per keyword to identify those that mostly produce false positives."""
    return precision_by_keyword(read_table(spark, snapshot, "hit_reviews"))

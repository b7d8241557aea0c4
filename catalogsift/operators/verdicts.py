"""Estimate keyword precision from manual reviews of hits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogsift.sources.schemas import OBJECT_KEY

# The z-score for a two-sided 95% confidence interval.
_Z = 1.96


def precision_by_keyword(reviews: DataFrame) -> DataFrame:
    """For each reviewed keyword, compute the fraction of its ``judged_hits`` that are relevant.

    Hits are weighted equally regardless of review count; a ``disputed`` hit contributes its
    fraction of positive verdicts. ``at_least`` is the lower bound of the 95% Wilson score interval,
    so that a keyword with few reviews does not outrank one with strong evidence.
    """
    hits = (
        reviews.filter(F.isnotnull("relevant"))
        .groupBy(*OBJECT_KEY, "keyword")
        .agg(F.avg(F.col("relevant").cast("int")).alias("verdict"))
    )
    n, p = F.col("judged_hits"), F.col("precision")
    margin = _Z * F.sqrt(n * p * (1 - p) + _Z**2 / 4)
    return (
        hits.groupBy("keyword")
        .agg(
            F.count("*").alias("judged_hits"),
            F.count_if(~F.col("verdict").isin(0, 1)).alias("disputed"),
            F.avg("verdict").alias("precision"),
        )
        .withColumn(
            "at_least",
            F.greatest((n * p + _Z**2 / 2 - margin) / (n + _Z**2), F.lit(0.0)),
        )
    )

"""Train a classifier on review verdicts to predict which text hits are real uses of a keyword.

Features capture the region a keyword appears in (code, comment or string) and its match level
(whole word or identifier part, prefix of a longer word, or substring). IDs are never features.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogsift.functions.patterns import wildcards_to_regex
from catalogsift.functions.text import LETTERS, negative_lookbehind, split_camel_case
from catalogsift.operators.regions import (
    REGIONS,
    self_contained_passages,
    split_regions,
)
from catalogsift.sources.schemas import OBJECT_KEY
from catalogsift.sources.workspace import checkpoint

_HIT_KEY = [*OBJECT_KEY, "keyword"]

# A keyword's best match level in a region: none, substring, word prefix or whole word.
_ABSENT, _BURIED, _LEADING, _WHOLE = range(4)


def extract_hit_features(hits: DataFrame, definitions: DataFrame) -> DataFrame:
    """Add ``evidence``, an array of features of each hit's keyword in its object's text."""
    hit_keys = hits.select(*_HIT_KEY).distinct()
    passages = self_contained_passages(
        definitions.join(hit_keys, OBJECT_KEY, "left_semi")
    )
    normalized = passages.withColumn("text", F.lower(split_camel_case(F.col("text"))))
    pattern = wildcards_to_regex(
        F.lower(split_camel_case(F.col("keyword"))), any_run=".*?"
    )
    match_levels = (
        split_regions(normalized, "\n")
        .join(hit_keys.withColumn("pattern", pattern), OBJECT_KEY)
        .groupBy(*_HIT_KEY)
        .agg(*(F.max(_match_level(region)).alias(region) for region in REGIONS))
    )
    best_level = F.greatest(*REGIONS)
    features = [
        F.concat_ws(":", F.lit("best"), best_level),
        *(F.concat_ws(":", F.lit(region), region) for region in REGIONS),
        F.concat_ws(":", F.lit("outside comments"), F.greatest("code", "strings")),
        F.concat_ws(":", F.lit("keyword"), F.lower("keyword")),
    ]
    hits_with_levels = hits.join(match_levels, _HIT_KEY, "left").fillna(
        _ABSENT, list(REGIONS)
    )
    return hits_with_levels.withColumn("evidence", F.array(*features)).drop(*REGIONS)


class RelevanceModel:
    """Logistic regression predicting relevance from the ``evidence`` of `extract_hit_features`."""

    FEATURES = 1 << 12

    def __init__(self, pipeline: PipelineModel) -> None:
        """Wrap a fitted pipeline; use `train` or `load` to create an instance."""
        self._pipeline = pipeline

    @classmethod
    def train(cls, labeled_hits: DataFrame) -> RelevanceModel:
        """Fit the model on featurized hits labeled in ``relevant``, ignoring null labels.

        Hits with the same features and label are aggregated into one weighted example. One empty
        example per class keeps the model well-defined when there are few or no labels.
        """
        examples = (
            labeled_hits.filter(F.isnotnull("relevant"))
            .groupBy("evidence", F.col("relevant").cast("double").alias("label"))
            .agg(F.count("*").alias("weight"))
        )
        empty_examples = labeled_hits.sparkSession.range(0, 2, numPartitions=1).select(
            F.array().cast("array<string>").alias("evidence"),
            F.col("id").cast("double").alias("label"),
            F.lit(1).alias("weight"),
        )
        stages = [
            HashingTF(
                inputCol="evidence", outputCol="features", numFeatures=cls.FEATURES
            ),
            LogisticRegression(weightCol="weight", regParam=0.01, maxIter=50, tol=1e-5),
        ]
        return cls(
            Pipeline(stages=stages).fit(
                checkpoint(examples.unionByName(empty_examples))
            )
        )

    @classmethod
    def load(cls, path: str) -> RelevanceModel:
        """Load a saved model."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Write the model to a folder that does not exist yet."""
        self._pipeline.save(path)

    def score(self, hit_features: DataFrame) -> DataFrame:
        """Add the ``probability`` that each featurized hit is relevant."""
        probability = F.round(vector_to_array("probability")[1], 6).alias("probability")
        return self._pipeline.transform(hit_features).select(
            *hit_features.columns, probability
        )


def _match_level(region: str) -> Column:
    pattern = F.col("pattern")
    prefix = F.concat(
        F.lit("(?="), pattern, F.lit(")" + negative_lookbehind(LETTERS)), pattern
    )
    whole_word = F.concat(prefix, F.lit(f"(?![{LETTERS}])"))
    return (
        F.when(~F.rlike(region, pattern), _ABSENT)
        .when(F.rlike(region, whole_word), _WHOLE)
        .when(F.rlike(region, prefix), _LEADING)
        .otherwise(_BURIED)
    )

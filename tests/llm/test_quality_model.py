"""Tests for the factorisation machine against its definition and the classifier on unseen texts."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from catalogsift.llm.factorisation import Examples, FactorisationMachine
from catalogsift.llm.quality_model import QualityModel
from tests.llm.samples import (
    LONG_DOCUMENTS,
    EDGE_CASE_DOCUMENTS,
    bag,
    create_documents_df,
    generate_prose,
)

LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture
def machine_and_example():
    rng = np.random.default_rng(0)
    model = FactorisationMachine(rng.normal(0, 0.3, 9), rng.normal(0, 0.3, (3, 9)))
    return model, Examples(
        np.array([0, 5]), np.array([0, 2, 3, 7, 8]), rng.normal(size=5)
    )


def test_linear_time_score_matches_explicit_pairwise_sum(machine_and_example):
    model, example = machine_and_example
    entries = list(zip(example.features, example.values))
    factors = model.factors.T
    pairwise = sum(
        factors[i] @ factors[j] * x * y for (i, x), (j, y) in combinations(entries, 2)
    )
    linear = sum(model.weights[i] * x for i, x in entries)
    assert model.margins(example) == pytest.approx([linear + pairwise])


def test_gradient_matches_finite_differences(machine_and_example):
    model, example = machine_and_example
    features, gradient = model.gradient(example, np.ones(1))
    for derivatives, parameters in zip(gradient, [model.weights, *model.factors]):
        for derivative, feature in zip(derivatives, features):
            base_probability = model.probabilities(example)[0]
            parameters[feature] += 1e-6
            loss_delta = np.log(base_probability / model.probabilities(example)[0])
            assert loss_delta / 1e-6 == pytest.approx(derivative, abs=1e-4)


def test_learns_nonlinear_feature_interaction():
    examples = Examples(
        np.arange(0, 9, 2), np.array([0, 2, 0, 3, 1, 2, 1, 3]), np.ones(8)
    )
    model = FactorisationMachine.fit(
        examples, np.array([1, 0, 0, 1]), 4, rank=4, epochs=1
    )
    assert model.probabilities(examples) == pytest.approx([1, 0, 0, 1], abs=0.1)


def test_classifies_unseen_texts_and_scores_edge_cases(spark):
    def generate_low_quality_text(n):
        # Three kinds of synthetic noise: symbols, uppercase with punctuation, and repetition.
        text = generate_prose(n, 30 + n % 50)
        return [
            text.replace(" ", "### "),
            text.upper().replace(" ", "!! "),
            text[:9] * 40,
        ][n % 3]

    rows = [
        (n, generate_prose(n, 30 + n % 50) if n % 2 else generate_low_quality_text(n))
        for n in range(300)
    ]
    labels = [(n, n % 2) for n in range(200)] + [
        (1, 1),
        (3, None),
        (None, 1),
        (777, 0),
        (904, 1),
    ]
    documents_df = create_documents_df(
        spark, rows + EDGE_CASE_DOCUMENTS + LONG_DOCUMENTS, "label", "score"
    )
    labels = spark.createDataFrame(labels, LABELS_SCHEMA)
    metadata = [F.lit(None).cast("int"), F.zeroifnull(F.length("text")) > 400]
    scores_df = QualityModel.fit(
        documents_df, labels, metadata, max_examples=150
    ).score(documents_df)

    held_out_rows = scores_df.filter("doc_id BETWEEN 200 AND 299").collect()
    assert all((row.score > 0.5) == row.doc_id % 2 for row in held_out_rows)
    assert bag(scores_df.filter("score BETWEEN 0 AND 1"), "doc_id") == bag(
        documents_df, "doc_id"
    )
    assert len(bag(scores_df.filter("doc_id IN (900, 901)"), "score")) == 1
    refitted_model = QualityModel.fit(
        documents_df.repartition(4), labels, metadata, max_examples=150
    )
    assert bag(refitted_model.score(documents_df)) == bag(scores_df)


@pytest.mark.parametrize("rows", [[], [(1, "some text")]])
def test_empty_training_set_produces_neutral_scores(spark, rows):
    documents_df = create_documents_df(spark, rows)
    model = QualityModel.fit(documents_df, spark.createDataFrame([], LABELS_SCHEMA))
    assert [row.score for row in model.score(documents_df).collect()] == [0.5] * len(
        rows
    )

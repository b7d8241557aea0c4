"""Test Lanczos bidiagonalisation and whitening against dense linear algebra results."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from catalogsift.llm.lanczos import compute_truncated_svd
from catalogsift.llm.whitening import Whitening, scaled_squared_distance

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def make_matrix_with_singular_values(values, n_rows=200):
    rng = np.random.default_rng(len(values))
    shapes = (n_rows, len(values)), (len(values), len(values))
    left, right = (np.linalg.qr(rng.normal(size=shape))[0] for shape in shapes)
    return left * values @ right.T


def compute_spectrum(matrix, n_components, block_size):
    left_blocks = []

    def compute_products(block):
        left_blocks.append(left := matrix @ block)
        return left.T @ left, matrix.T @ left

    norm = np.linalg.norm(matrix)
    return compute_truncated_svd(
        compute_products, matrix.shape[1], norm, n_components, block_size
    ), len(left_blocks)


@pytest.mark.parametrize("block_size", [1, 3, 8])
@pytest.mark.parametrize(
    "values",
    [
        np.linspace(10, 9.9, 40),
        np.geomspace(1, 1e-9, 30),
        [1e4, 100, 1, 0.1, 0.01],
        [5, 5, 5, 5, 2, 2, *np.linspace(1, 0.1, 30)],
        [7] * 12,
        [3, 2, *[0] * 20],
    ],
    ids=["flat", "steep", "far apart", "repeated", "all equal", "low rank"],
)
def test_recovers_leading_singular_values_and_vectors(values, block_size):
    matrix = make_matrix_with_singular_values(values)
    (singular_values, vectors, _), _ = compute_spectrum(matrix, 4, block_size)
    assert singular_values == pytest.approx(
        [value for value in values[:4] if value], rel=1e-7
    )
    assert vectors.T @ vectors == pytest.approx(np.eye(len(singular_values)), abs=1e-12)
    assert (
        np.abs(matrix.T @ matrix @ vectors - vectors * singular_values**2).max()
        < 1e-11 * singular_values[0] ** 2
    )


def test_block_size_one_produces_bidiagonal_matrix():
    (_, _, bidiagonal), n_passes = compute_spectrum(
        make_matrix_with_singular_values(np.linspace(9, 1, 25)), 4, 1
    )
    assert n_passes == 25 and np.abs(np.diag(bidiagonal)).min() > 0.1
    assert bidiagonal == pytest.approx(np.triu(np.tril(bidiagonal, 1)), abs=1e-12)


def test_decaying_spectrum_converges_in_few_passes():
    values = 1 / np.arange(1, 769)
    (singular_values, _, _), n_passes = compute_spectrum(
        make_matrix_with_singular_values(values, 900), 4, 8
    )
    assert singular_values == pytest.approx(values[:4], rel=1e-12) and n_passes <= 12


def test_whitening_matches_dense_covariance_reference(spark):
    valid_vectors = 1e6 + make_matrix_with_singular_values(np.linspace(50, 1, 20), 120)
    valid_vectors = np.vstack([valid_vectors, valid_vectors[:5]])
    invalid_vectors = [
        None,
        [1.0, None],
        [float("nan")] * 20,
        [float("inf")] * 20,
        [-float("inf")],
    ]
    rows = [
        *enumerate(valid_vectors.tolist()),
        *((None, vector) for vector in invalid_vectors),
    ]
    conflicting_columns = dict.fromkeys(
        ["whitened", "vector", "packed", "width"], F.lit("clash")
    )
    vectors_df = spark.createDataFrame(rows, VECTORS_SCHEMA).withColumns(
        conflicting_columns
    )
    whitening = Whitening.fit(vectors_df, 3)

    variances, axes = np.linalg.eigh(np.cov(valid_vectors.T, bias=True))
    expected = (
        (valid_vectors - valid_vectors.mean(axis=0))
        @ axes[:, :-4:-1]
        / np.sqrt(variances[:-4:-1])
    )
    results = (
        whitening.transform(vectors_df).orderBy(F.asc_nulls_last("vec_id")).collect()
    )
    whitened = np.array([row.whitened for row in results[: len(valid_vectors)]])
    assert whitened == pytest.approx(
        expected * np.sign(expected[0] * whitened[0]), abs=1e-7
    )
    assert [row.whitened for row in results[len(valid_vectors) :]] == [None] * len(
        invalid_vectors
    )
    assert whitening.n_fitted == len(valid_vectors)
    assert whitening.explained == pytest.approx(variances[:-4:-1] / variances.sum())
    assert (
        whitening.identity_error(vectors_df)
        < 1e-10
        < whitening.identity_error(vectors_df.limit(30))
    )


def test_pads_short_vectors_and_drops_zero_variance_components(spark):
    vectors_df = spark.createDataFrame(
        [(1, []), (2, [2.0]), (3, [4.0, 0.0, 0.0])], VECTORS_SCHEMA
    )
    whitening = Whitening.fit(vectors_df, 3)
    extended_df = vectors_df.union(
        spark.createDataFrame([(4, [4.0, 0.0, 0.0, 9.0])], VECTORS_SCHEMA)
    )
    whitened = [
        row.whitened for row in sorted(whitening.transform(extended_df).collect())
    ]
    assert np.array(whitened) == pytest.approx(
        np.array([[-1], [0], [1], [1]]) * 1.5**0.5
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, [])], [(1, [0.1, 0.7])] * 3], ids=str
)
def test_zero_variance_input_has_no_components(spark, rows):
    vectors_df = spark.createDataFrame(rows, VECTORS_SCHEMA)
    whitening = Whitening.fit(vectors_df, 2)
    assert len(whitening.explained) == 0 and whitening.identity_error(vectors_df) == 0
    expected = [None if vector is None else [] for _, vector in rows]
    assert [
        row.whitened for row in whitening.transform(vectors_df).collect()
    ] == expected


def test_scaled_squared_distance_is_exact_or_null_on_overflow(spark):
    def compute_distances(*vectors):
        df = spark.createDataFrame(zip(vectors), "x array<long>")
        return [
            value for (value,) in df.select(scaled_squared_distance(df, "x")).collect()
        ]

    assert compute_distances([2**60, 0], [2**60 + 2**31 - 1]) == [(2**31 - 1) ** 2] * 2
    assert compute_distances([0], [2**32]) == [None, None]


@pytest.mark.parametrize(
    "vectors",
    [
        [[0], [3_037_000_499]],
        [[0], [3_037_000_500]],
        [[0], [2**32]],
        [[2**63 - 1, -(2**63)], [2**63 - 3, 4 - 2**63], [2**63 - 2, 1 - 2**63]],
        [[2**62, 1], [-(2**62)], [0, 2]],
    ],
    ids=[
        "largest",
        "just beyond",
        "wraps to zero",
        "far from the origin",
        "one in range",
    ],
)
def test_scaled_squared_distance_is_exact_up_to_max_long(spark, vectors):
    padded = np.array([(vector + [0])[:2] for vector in vectors], object)
    exact_distances = np.square(len(vectors) * padded - padded.sum(axis=0)).sum(axis=1)
    df = spark.createDataFrame(zip(vectors), "x array<long>").coalesce(2)
    results = df.select(scaled_squared_distance(df, "x")).collect()
    assert [value for (value,) in results] == [
        value if value < 2**63 else None for value in exact_distances
    ]


@pytest.mark.parametrize("kind", ["tinyint", "long", "float", "decimal(5, 1)"])
def test_accepts_any_numeric_element_type(spark, kind):
    vectors = [None, [1, 7], [None, 9], [5, 7], [2, None]]
    df = spark.createDataFrame(zip(vectors), "x array<int>").coalesce(1)
    df = df.select(F.col("x").cast(f"array<{kind}>").alias("embedding"))
    results = Whitening.fit(df, 2).transform(df).collect()
    below_mean = pytest.approx([-1])
    above_mean = pytest.approx([1])
    assert [row.whitened for row in results] == [
        None,
        below_mean,
        None,
        above_mean,
        None,
    ]

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from stayweave.llm import whitening
from stayweave.llm.bidiagonal import leading_singular_pairs
from stayweave.llm.queries import whitening_report
from stayweave.llm.vectors import quantize
from stayweave.llm.whitening import fit_whitening, read_whitening
from stayweave.sources.folders import list_names
from stayweave.workspace import get_run_folder
from tests.comparing import assert_rows_equal
from tests.llm.corpus import make_df

VECTOR_SCHEMA = "vec_id long, embedding array<double>"
INTEGER_VECTOR_SCHEMA = "vec_id long, embedding array<long>"


def make_matrix_with_singular_values(values, width):
    rng = np.random.default_rng(len(values))
    left, right = (
        np.linalg.qr(rng.normal(size=(n, len(values))))[0] for n in (500, width)
    )
    return left * values @ right.T


def decompose(matrix, n_components):
    projections = []

    def compute_products(coefficients):
        projections.append(matrix @ coefficients)
        return projections[-1] @ projections[-1], matrix.T @ projections[-1]

    singular_pairs = leading_singular_pairs(
        compute_products, matrix.shape[1], np.square(matrix).sum(), n_components
    )
    return *singular_pairs, len(projections)


def assert_report_matches_reference(report_df, rows):
    """Check the report against a covariance eigendecomposition. `rows` must be valid and sorted by ID."""
    unique_vectors = np.unique([vec for _, vec in rows], axis=0)
    all_vectors = np.array([vec for _, vec in rows])
    count = len(unique_vectors)
    sums = unique_vectors.sum(axis=0)
    covariance = np.cov((unique_vectors - unique_vectors[0]).T, bias=True)
    variances, axes = (
        array[..., ::-1][..., :16] for array in np.linalg.eigh(covariance)
    )
    expected = (count * all_vectors - sums) / count @ axes / np.sqrt(variances)

    actual_pdf = report_df.orderBy("component", "vec_id").toPandas()
    columns = {
        name: actual_pdf[name].to_numpy().reshape(-1, len(rows)).T
        for name in actual_pdf
    }
    signs = np.sign((columns["whitened"] * expected).sum(axis=0))
    assert abs(columns["whitened"] * signs - expected).max() < 1e-9
    assert (
        abs(columns["explained"] * np.trace(covariance) / variances - 1).max() < 1e-12
    )
    assert (
        columns["deviation"].T == np.square(count * all_vectors - sums).sum(axis=1)
    ).all()
    assert (columns["component"] == np.arange(len(variances)) + 1).all()
    assert set(actual_pdf.n) == {count} and actual_pdf.identity_error.max() < 1e-12


@pytest.mark.parametrize(
    ("values", "width"),
    [
        (np.linspace(100, 99, 64), 64),
        (0.5 ** np.arange(12), 40),
        (np.linspace(9, 8, 30), 200),
        (np.repeat([5.0, 3.0, 1.0], [4, 9, 60]), 100),
        (np.append([50.0] * 3, 20 * 0.7 ** np.arange(200)), 300),
        (np.array([2.0]), 1),
    ],
    ids=["flat", "steep", "low rank", "ties", "ties and a long tail", "one column"],
)
def test_bidiagonalisation_finds_leading_singular_pairs(values, width):
    matrix = make_matrix_with_singular_values(values, width)
    singular_values, vectors, _ = decompose(matrix, 16)
    assert singular_values == pytest.approx(values[:16], rel=1e-8)
    assert abs(vectors @ vectors.T - np.eye(len(singular_values))).max() < 1e-13
    residuals = vectors @ matrix.T @ matrix - singular_values[:, None] ** 2 * vectors
    assert abs(residuals).max() < 1e-12 * values[0] ** 2


def test_converges_in_far_fewer_passes_than_dimensions():
    assert (
        decompose(make_matrix_with_singular_values(1 / np.arange(1, 401), 400), 16)[2]
        < 100
    )


@pytest.mark.parametrize("repeated", [0, 7, 14, 15])
def test_finds_repeated_singular_value_at_any_position(repeated):
    values = np.arange(1, 301) ** -0.3
    values = np.insert(values, repeated, values[repeated])
    assert decompose(make_matrix_with_singular_values(values, 400), 16)[
        0
    ] == pytest.approx(values[:16])


@pytest.mark.parametrize("size", [1, 30])
def test_reloaded_model_whitens_new_vectors_identically(spark, tmp_path, size):
    embeddings = np.random.default_rng(1).normal(size=(size + 5, 3)).tolist()
    model = fit_whitening(
        make_df(spark, [*enumerate(embeddings[:size])], VECTOR_SCHEMA)
    )
    model.write(spark, str(tmp_path / "fit.json"))
    loaded_model = read_whitening(spark, str(tmp_path / "fit.json"))
    new_df = make_df(spark, [*enumerate([*embeddings[size:], None])], VECTOR_SCHEMA)
    whitened_pairs = new_df.select(
        model.whiten("embedding"), loaded_model.whiten("embedding")
    ).collect()
    assert all(expected == actual for expected, actual in whitened_pairs)
    assert (loaded_model.count, loaded_model.components.shape) == (
        size,
        model.components.shape,
    )


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0]), (2, [3.0, 5.0])]])
def test_fit_cleans_up_temporary_files(spark, rows):
    files_before = list_names(spark, get_run_folder(spark))
    fit_whitening(make_df(spark, rows, VECTOR_SCHEMA))
    assert list_names(spark, get_run_folder(spark)) == files_before


def test_report_matches_eigendecomposition_with_large_mean(spark):
    rng = np.random.default_rng(0)
    embeddings = (rng.normal(size=(200, 20)) @ rng.normal(size=(20, 20)) * 5).astype(
        int
    ) + 10**9
    rows = [*enumerate(embeddings.tolist() + [embeddings[0].tolist()] * 100)]
    rows.append(rows[-1])
    assert_report_matches_reference(
        whitening_report(make_df(spark, [*rows, (999, None)], INTEGER_VECTOR_SCHEMA)),
        rows,
    )


def test_ignores_invalid_vectors_and_zero_variance_directions(
    spark, settings, monkeypatch
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    monkeypatch.setattr(whitening, "_BLOCK_VALUES", 4)
    monkeypatch.setattr(whitening, "_MOST_PARTIAL_SUMS", 1)
    valid_rows = [(1, [4.0, 7.0, 0.0]), (2, [-4.0, 7.0, 0.0]), (None, [0.0, 7.0, 1.0])]
    valid_rows += [(3, [0.0, 7.0, -1.0]), (3, [-0.0, 7.0, -1.0])]
    invalid_vectors = [
        None,
        [],
        [1.0, None, 1.0],
        [math.nan] * 3,
        [1.0, 1.0, math.inf],
        [1.0],
        [1.0] * 9,
    ]
    vectors_df = make_df(
        spark, valid_rows + [(9, vec) for vec in invalid_vectors], VECTOR_SCHEMA
    )
    model = fit_whitening(vectors_df)
    assert model.count == 4 and model.explained == pytest.approx([16 / 17, 1 / 17])
    assert model.components == pytest.approx(
        np.array([[1, 0, 0], [0, 0, 1]]), abs=1e-12
    )
    whitened_df = vectors_df.select("vec_id", model.whiten("embedding").alias("w"))
    sqrt2 = math.sqrt(2)
    expected = [
        (1, sqrt2, 0.0),
        (2, -sqrt2, 0.0),
        (None, 0.0, sqrt2),
        *[(3, 0.0, -sqrt2)] * 2,
    ]
    assert_rows_equal(
        whitened_df.selectExpr("vec_id", "w[0]", "w[1]"),
        expected + [(9, None, None)] * 7,
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, [])], [(1, [5, 6]), (2, [5, 6])]])
def test_zero_variance_returns_no_components(spark, rows):
    assert_rows_equal(whitening_report(make_df(spark, rows, INTEGER_VECTOR_SCHEMA)), [])


def test_quantize_rounds_down_without_overflow(spark):
    vector_col = F.lit([-0.001, 0.5, math.nan, math.inf, None, 1e308]).cast(
        "array<double>"
    )
    quantized = spark.range(1).select(quantize(vector_col, 64, offset=10)).first()[0]
    assert quantized == [9, 42, None, None, None, 2**63 - 2**32 + 10]

"""Tests for whitening, validated against full-matrix LAPACK results and exact arithmetic."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from snaplens.llm import whitening
from snaplens.llm.bidiagonal import (
    bidiagonalise,
    right_singular_vectors,
    singular_values,
)
from snaplens.llm.queries import whitened_embeddings
from snaplens.llm.whitening import fit_whitening, identity_error, whiten
from tests.builders import read_table_rows
from tests.comparing import assert_rows
from tests.llm.corpus import INVALID_VECTORS, embeddings


def make_matrix_with_spectrum(spectrum, seed=0):
    left, right = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(2, len(spectrum), len(spectrum)))
    ).Q
    return left * spectrum @ right


def assert_valid_decomposition(matrix):
    diagonal, superdiagonal, basis = bidiagonalise(matrix)
    values = singular_values(diagonal, superdiagonal)
    expected = np.linalg.svd(matrix, compute_uv=False)
    np.testing.assert_allclose(values, expected, rtol=0, atol=1e-13 * expected[0])
    values = values[values > 1e-12 * values[0]]
    vectors = basis @ right_singular_vectors(diagonal, superdiagonal, values)
    np.testing.assert_allclose(
        vectors.T @ vectors, np.eye(len(values)), rtol=0, atol=1e-13
    )
    np.testing.assert_allclose(
        matrix.T @ matrix @ vectors,
        vectors * values**2,
        rtol=0,
        atol=1e-11 * expected[0] ** 2,
    )


@pytest.mark.parametrize(
    "square",
    [
        np.random.default_rng(1).normal(size=(90, 90)),
        make_matrix_with_spectrum(10.0 ** -np.arange(11)),
        make_matrix_with_spectrum([3] * 7 + [2] * 5 + [1] + [0] * 4),
        make_matrix_with_spectrum(1 + 1e-14 * np.arange(30)),
        make_matrix_with_spectrum(1 + 1e-11 * np.arange(30)),
        np.diag(np.abs(np.arange(-15.0, 16)) + 1) + np.eye(31, k=1),
        np.eye(6, k=1),
        np.zeros((3, 3)),
        np.array([[-2.0]]),
    ],
    ids=[
        "random",
        "graded",
        "ties",
        "almost ties",
        "close",
        "close pairs",
        "empty diagonal",
        "zero",
        "one entry",
    ],
)
def test_svd_matches_lapack(square):
    assert_valid_decomposition(square)


@given(st.lists(st.sampled_from([0, 0, 0, 1, 1, -1, 2, 1e-9]), min_size=1, max_size=49))
@settings(max_examples=400, deadline=None)
def test_svd_handles_exact_zeros_and_repeated_values(entries):
    size = math.isqrt(len(entries))
    assert_valid_decomposition(
        np.array(entries[: size * size], float).reshape(size, size)
    )


def test_tiny_singular_values_retain_relative_accuracy():
    diagonal = 10.0 ** np.array([-40, 0, -25, -3, -60, -11])
    values = singular_values(diagonal, 10.0 ** np.array([-5, -30, -2, -45, -12]))
    assert values[-1] < 1e-60
    assert values.prod() / diagonal.prod() == pytest.approx(1, abs=1e-13)


def test_tree_reduced_qr_whitens_ill_conditioned_data(spark, monkeypatch):
    monkeypatch.setattr(whitening, "FAN_IN", 2)
    matrix = 3 + np.random.default_rng(2).normal(
        size=(300, 4)
    ) @ make_matrix_with_spectrum([1, 1e-3, 1e-6, 1e-9])
    embeddings_df = embeddings(spark, matrix.tolist()).repartition(7)
    model = fit_whitening(embeddings_df)
    expected = np.linalg.svd(matrix - matrix.mean(axis=0), compute_uv=False) ** 2 / 300
    np.testing.assert_allclose(model.variances, expected, rtol=1e-5)
    assert identity_error(embeddings_df, model) < 1e-5
    assert identity_error(
        embeddings(spark, (2 * matrix).tolist()), model
    ) == pytest.approx(3, abs=1e-4)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    vectors = [[4, 0], [-4], [0, 1], [0, 1], [0, -2], [], *INVALID_VECTORS]
    embeddings_df = embeddings(spark, vectors).withColumns(
        {name: F.lit("mine") for name in ("whitened", "block", "pos")}
    )
    model = fit_whitening(embeddings_df)
    assert (model.count, model.variances.tolist()) == (6, pytest.approx([16 / 3, 1]))
    rows = sorted(
        whiten(embeddings_df, model).select("vec_id", "whitened", "block").collect()
    )
    expected = [[3**0.5, 0], [-(3**0.5), 0], [0, 1], [0, 1], [0, -2], [0, 0]]
    np.testing.assert_allclose([row.whitened for row in rows[:6]], expected, atol=1e-12)
    assert [row[1:] for row in rows[6:]] == [(None, "mine")] * len(INVALID_VECTORS)


@pytest.mark.parametrize(
    "vectors", [[], INVALID_VECTORS, [[]], [[0.1, 0.7]] * 7], ids=str
)
def test_zero_variance_input_yields_no_components(spark, tmp_path, vectors):
    embeddings_df = embeddings(spark, vectors)
    assert fit_whitening(embeddings_df).directions.size == 0
    embeddings_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert_rows(whitened_embeddings(spark, str(tmp_path)), [])


def test_query_fits_on_distinct_vectors_and_whitens_equal_variance_components(
    spark, tmp_path
):
    vectors = [[1, 0], [1.001, 0.001], [1, 0], [-1, 0], [0, 1], [0, -1], None]
    embeddings(spark, vectors, [0, 1, 0, 3, None, 5, 6]).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    result_df = whitened_embeddings(spark, str(tmp_path))
    expected = [
        (vec_id, component, 4, 1024**2, 0.5, 0.0)
        for vec_id in (0, 1, 0, 3, None, 5)
        for component in (1, 2)
    ]
    assert_rows(result_df.drop("whitened"), expected)
    assert sum(row.whitened**2 for row in result_df.collect()) == pytest.approx(12)


def test_deviation_is_null_on_bigint_overflow(spark, tmp_path):
    embeddings(spark, [[1e9], [-1e9]]).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert_rows(
        whitened_embeddings(spark, str(tmp_path)).select("deviation", "whitened"),
        [(None, 1.0), (None, -1.0)],
    )


def test_query_matches_covariance_eigendecomposition(spark, sample_dir):
    rows = sorted(
        read_table_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    quantised = np.floor(256 * np.array([row["embedding"] for row in rows])).astype(
        np.int64
    )
    distinct = np.unique(quantised, axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = (
        (quantised - distinct.mean(axis=0))
        @ eigenvectors[:, :-5:-1]
        / np.sqrt(eigenvalues[:-5:-1])
    )

    result = (
        whitened_embeddings(spark, sample_dir).orderBy("vec_id", "component").toArrow()
    )
    actual = {
        name: result[name].to_numpy().reshape(len(rows), 4)
        for name in result.column_names
    }
    np.testing.assert_allclose(
        actual["whitened"] * np.sign(actual["whitened"][0] * expected[0]),
        expected,
        atol=1e-10,
    )
    np.testing.assert_allclose(
        actual["explained"][0], eigenvalues[:-5:-1] / eigenvalues.sum(), rtol=1e-12
    )
    assert (
        actual["deviation"].T
        == ((len(distinct) * quantised - distinct.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert (actual["component"] == [1, 2, 3, 4]).all() and (
        actual["n"] == len(distinct)
    ).all()
    assert actual["identity_error"].max() < 1e-12

"""Test multiprobe LSH search against brute-force nearest neighbours."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from snaplens.llm import neighbours
from snaplens.llm.multiprobe import LshTables, perturbation_sets
from snaplens.llm.neighbours import SearchSettings, nearest_neighbours
from snaplens.llm.queries import embedding_neighbours
from snaplens.llm.tables import read_table
from tests.comparing import assert_rows

SCHEMA = "vec_id bigint, embedding array<float>"


def recall(result_df, vectors, k):
    """Return recall@k after asserting that each query has k correctly ranked rows with exact scores."""
    vectors = vectors.astype(np.float64)
    rows = sorted(result_df.collect())
    hits = []
    for query_id in range(0, len(vectors), 20):
        scores, query_rows = (vectors * vectors[query_id]).sum(axis=1), [
            row for row in rows if row.query_id == query_id
        ]
        assert [row.rank for row in query_rows] == list(range(1, k + 1))
        assert query_rows == sorted(
            query_rows, key=lambda row: (-row.score, row.vec_id)
        )
        assert [row.score for row in query_rows] == pytest.approx(
            [scores[row.vec_id] for row in query_rows], abs=1e-12
        )
        expected_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        hits += [row.vec_id in expected_ids for row in query_rows]
    return np.mean(hits)


def test_perturbations_start_with_the_nearest_boundaries():
    sets = [np.flatnonzero(row).tolist() for row in perturbation_sets(2, 100)]
    assert sets == [[], [0], [1], [0, 1], [2], [0, 2], [3], [1, 3], [2, 3]]


def test_earlier_probes_have_higher_hit_rates():
    rng = np.random.default_rng(0)
    queries = rng.normal(size=(300, 16))
    nearby_vectors = queries + 0.5 * rng.normal(size=queries.shape)
    tables = LshTables.draw(16, 1.0, tables=4, projections=10, seed=0)
    buckets = tables.buckets(
        nearby_vectors / np.linalg.norm(nearby_vectors, axis=1, keepdims=True)
    )
    hit_rates = (
        (tables.probes(queries)[:, :, None] == buckets[:, None])
        .any(axis=2)
        .mean(axis=0)
    )
    mean_rates = [part.mean() for part in np.split(hit_rates, [4, 16, 64, 256])]
    assert (
        mean_rates == sorted(mean_rates, reverse=True)
        and mean_rates[0] > 20 * mean_rates[-1]
    )


def test_recall_with_varying_norms_and_hot_bucket_split_across_tasks(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(3_000, 12)) * rng.uniform(0.3, 2, (3_000, 1))).astype(
        np.float32
    )
    vectors[::3] = vectors[0] + 0.01 * rng.normal(size=(1_000, 12))
    vectors[1::9] = vectors[1]
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    settings = SearchSettings(tables=4, tuning_queries=50, task_bytes=40_000)
    assert (
        recall(
            nearest_neighbours(df, df.where("vec_id % 20 = 0"), 10, settings),
            vectors,
            10,
        )
        >= 0.9
    )


def test_index_prunes_most_candidates_on_clustered_vectors(spark, monkeypatch, caplog):
    def spy_tune(index, queries):
        projections, num_probes = original_tune(index, queries)
        tables = index.tables(projections)
        buckets = tables.buckets(vectors)
        candidate_fractions.extend(
            np.isin(buckets, probes[:num_probes]).any(axis=1).mean()
            for probes in tables.probes(vectors[::20])
        )
        return projections, num_probes

    candidate_fractions = []
    original_tune = neighbours._LshIndex.tune
    rng = np.random.default_rng(2)
    monkeypatch.setattr(neighbours._LshIndex, "tune", spy_tune)
    vectors = rng.normal(np.repeat(rng.normal(size=(120, 24)), 25, axis=0), 0.1).astype(
        np.float32
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    assert (
        recall(nearest_neighbours(df, df.where("vec_id % 20 = 0"), 10), vectors, 10)
        >= 0.9
    )
    assert np.mean(candidate_fractions) < 0.2 and "No index" not in caplog.text


def test_query_recall_on_sample_data(spark, sample_dir):
    vectors = np.array(
        [
            row.embedding
            for row in sorted(read_table(spark, sample_dir, "embeddings").collect())
        ]
    )
    assert recall(embedding_neighbours(spark, sample_dir), vectors, 20) >= 0.9


def test_small_input_returns_all_neighbours_and_ignores_invalid_rows(spark, caplog):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    valid_rows = [
        (0, [1.0, 2.0]),
        (7, [3.0, 0.0]),
        (5, [1.0, 1.0]),
        (5, [1.0, 1.0]),
        (2, [-1.0, -2.0]),
        (3, [0.5]),
    ]
    df = spark.createDataFrame(
        [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, start=20)], SCHEMA
    )
    df = df.withColumns({"score": F.lit("x"), "cell": F.lit("y")})
    result_df = nearest_neighbours(df, df.where("vec_id = 0 OR vec_id >= 20"))
    assert_rows(
        result_df, [(0, 1, 5, 3.0), (0, 2, 7, 3.0), (0, 3, 3, 0.5), (0, 4, 2, -5.0)]
    )
    assert "No index serves 1 queries" in caplog.text


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    result_df = nearest_neighbours(df, df)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert result_df.isEmpty()

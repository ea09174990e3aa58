"""Tests for the grid order join, using brute-force pairwise cosine similarity as the reference."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from snaplens.llm import embedding_dedup, grid_order
from snaplens.llm.embedding_dedup import (
    JoinSettings,
    drop_similar_embeddings,
    cluster_embeddings,
)
from snaplens.llm.grid_order import BlockJoin, Grid, normalise_vectors
from snaplens.llm.queries import embedding_duplicates
from tests.builders import read_table_rows
from tests.comparing import assert_rows
from tests.llm.corpus import INVALID_VECTORS, embeddings


def brute_force_dedup(matrix, threshold=0.9):
    squared_norms = (matrix**2).sum(axis=1)
    adjacency = (
        matrix @ matrix.T / np.sqrt(np.outer(squared_norms, squared_norms)) >= threshold
    )
    labels, previous_labels = np.arange(len(matrix)), None
    while not np.array_equal(labels, previous_labels):
        labels, previous_labels = (
            np.where(adjacency, labels, len(matrix)).min(axis=1),
            labels,
        )
    return [
        (i, int(adjacency[i].sum()) - 1, int(labels[i]), bool(labels[i] == i))
        for i in range(len(matrix))
    ]


def generate_clusters(sizes_and_stddevs, dimensions=6):
    rng = np.random.default_rng(3)
    centres = normalise_vectors(rng.normal(size=(len(sizes_and_stddevs), dimensions)))
    sizes, stddevs = zip(*sizes_and_stddevs, strict=True)
    return rng.permutation(
        rng.normal(
            np.repeat(centres, sizes, axis=0), np.repeat(stddevs, sizes)[:, None]
        )
    )


@pytest.mark.parametrize("cosine", [0.9, 0.995])
def test_block_join_finds_all_matches_with_few_comparisons(monkeypatch, cosine):
    monkeypatch.setattr(grid_order, "LEAF_ROWS", 8)
    matrix = generate_clusters([(600, 0.003), *[(30, 0.06)] * 20])
    grid = Grid(cosine, np.zeros(6), np.eye(6)[:, :5])
    matrix = matrix[np.lexsort(grid.cells(normalise_vectors(matrix)).T[::-1])]
    block_join = BlockJoin(grid, matrix, np.ones(len(matrix), np.int64))
    indices = np.arange(len(matrix))
    block_join.join(full_interval := block_join.interval(indices), full_interval)
    assert list(zip(block_join.links, block_join.roots(indices), strict=True)) == [
        row[1:3] for row in brute_force_dedup(matrix, cosine)
    ]
    assert block_join.compared < 0.1 * len(matrix) ** 2 / 2


def test_prunes_distant_and_fully_connected_block_pairs(
    spark, monkeypatch, salted_joins
):
    def join_blocks_spy(sorted_df, pairs, grid):
        pair_counts.append(pairs.count())
        return join_blocks(sorted_df, pairs, grid)

    pair_counts = []
    join_blocks = embedding_dedup._join_blocks
    monkeypatch.setattr(embedding_dedup, "_join_blocks", join_blocks_spy)
    matrix = generate_clusters([(360, 0.003), (120, 0.003), *[(20, 0.15)] * 6])
    matrix = np.vstack([matrix, matrix[:50], np.repeat(matrix[:1], 100, axis=0)])
    thirty_blocks = JoinSettings(fan_out=4, block_bytes=20 * 6 * 8)
    assert_rows(
        cluster_embeddings(embeddings(spark, matrix.tolist()), settings=thirty_blocks),
        brute_force_dedup(matrix),
    )
    assert 0 < pair_counts[0] < 0.4 * 30 * 31 / 2


def test_handles_threshold_boundary_invalid_rows_and_column_collisions(spark):
    # The first two vectors have a cosine similarity of exactly 0.9; the third is just below that with both.
    vectors = {
        1: [3, 1],
        2: [3, 0, 1],
        3: [3, 0, 0, 1.000000001],
        4: [-1e-200, 0],
        5: [-1e200],
        6: [0, 0],
        7: [0, 0],
    }
    vectors |= dict(enumerate([[], *INVALID_VECTORS], start=8))
    df = embeddings(
        spark, [*vectors.values(), [3, 1], None, [3, 1]], [*vectors, 1, 2, None]
    )
    df = df.withColumns(
        {name: F.lit("mine") for name in ("name", "kept", "row", "node")}
    )
    matched = [(1, 1, 1, True), (2, 1, 1, False), (4, 1, 4, True), (5, 1, 4, False)]
    assert_rows(
        cluster_embeddings(df),
        matched + [(vec_id, 0, vec_id, True) for vec_id in (3, *range(6, 14))],
    )
    deduped = drop_similar_embeddings(df)
    assert deduped.columns == df.columns
    assert_rows(
        deduped.select("vec_id", "kept"),
        [(vec_id, "mine") for vec_id in (None, 1, 1, 3, 4, *range(6, 14))],
    )


@pytest.mark.parametrize(
    "vectors",
    [[], [[1, 2]] * 3, [[1, 2], [2, 4], [4, 8]]],
    ids=["empty", "copies", "multiples"],
)
def test_handles_input_without_principal_axis(spark, vectors):
    assert_rows(
        cluster_embeddings(embeddings(spark, vectors)),
        [(i, 2, 0, i == 0) for i in range(len(vectors))],
    )


def test_query_finds_transitive_duplicates_in_sample_vectors(
    spark, sample_dir, tmp_path
):
    rng = np.random.default_rng(4)
    layers = [
        np.array(
            [row["embedding"] for row in read_table_rows(sample_dir, "embeddings")]
        )
    ]
    for _ in range(4):
        layers.append(normalise_vectors(rng.normal(layers[-1][:100], 0.058)))
    matrix = np.vstack(layers)
    embeddings(spark, matrix.tolist()).write.parquet(f"{tmp_path}/embeddings.parquet")
    expected = brute_force_dedup(matrix)
    assert {row[1] for row in expected} >= {0, 1, 2}
    assert_rows(embedding_duplicates(spark, str(tmp_path)), expected)

"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
from fractions import Fraction
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from snaplens.llm import statements, tiled_join
from snaplens.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from snaplens.llm.partition_index import SizeBands, probed_postings
from snaplens.llm.queries import near_duplicate_groups
from snaplens.llm.shingles import JaccardThreshold, shingle_sets
from snaplens.llm.verification import find_verified_edges
from tests.comparing import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, plain_words, generate_prose
from tests.llm.statements import query_duckdb


def reference_shingle_sets(texts, width):
    return [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }
        for words in map(plain_words, texts)
    ]


def similar_pairs(sets, similarity):
    threshold = Fraction(str(similarity))
    pairs = itertools.combinations(enumerate(sets), 2)
    return [
        (a, b)
        for (a, left), (b, right) in pairs
        if left and len(left & right) >= threshold * len(left | right)
    ]


def reference_groups(texts, width, similarity):
    sets, group_ids = reference_shingle_sets(texts, width), list(range(len(texts)))
    for a, b in similar_pairs(sets, similarity):
        low, high = sorted((group_ids[a], group_ids[b]))
        group_ids = [low if group_id == high else group_id for group_id in group_ids]
    return [
        (n, len(sets[n]), group_ids[n], group_ids.count(group_ids[n]))
        for n in range(len(texts))
    ]


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        new_words = rng.choices(["the", "of", f"w{rng.random()}"], k=rng.randrange(3))
        words[position : position + rng.randrange(2)] = new_words
    return " ".join(words)


def generate_near_duplicates(seed):
    """Generate star and chain clusters of varied-length texts, template variants, and texts sharing only a passage."""
    rng = Random(seed)
    texts = [*EDGE_CASE_TEXTS, "X", ""]
    for num_words in (2, 5, 9, 12, 15, 21, 30, 43, 62, 95, 140, 400):
        texts.append(base := generate_prose(rng, num_words))
        texts += [
            apply_random_edits(rng, base, rng.randrange(2 + num_words // 25))
            for _ in range(6)
        ]
        for _ in range(6):
            texts.append(apply_random_edits(rng, texts[-1], 1 + num_words // 100))
    template = generate_prose(rng, 120)
    passage = generate_prose(rng, 70)
    texts += [
        apply_random_edits(rng, template, rng.randrange(1, 6)) for _ in range(120)
    ]
    texts += [
        f"{passage} {generate_prose(rng, rng.randrange(1, 40))}" for _ in range(50)
    ]
    texts += [generate_prose(rng, rng.randrange(1, 200)) for _ in range(40)]
    rng.shuffle(texts)
    return texts


def make_shingles_df(spark, texts, width):
    shingles, offsets = shingle_sets(pa.array([text or "" for text in texts]), width)
    rows = enumerate(
        part.tolist() for part in np.split(shingles.view(np.int64), offsets[1:-1])
    )
    return spark.createDataFrame(
        [row for row in rows if row[1]], "node bigint, shingles array<bigint>"
    )


@pytest.mark.parametrize(("width", "similarity"), [(4, 0.85), (2, 0.6)])
def test_groups_match_brute_force(spark, width, similarity):
    texts = generate_near_duplicates(width)
    assert_rows(
        cluster_near_duplicates(documents(spark, texts), width, similarity),
        reference_groups(texts, width, similarity),
    )


def test_tiled_join_distributes_skewed_key_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(tiled_join, "BAND_ROWS", 20)
    left = spark.range(600).selectExpr("if(id < 300, 0, id) AS key", "id AS one")
    right = spark.range(100, 500).selectExpr(
        "if(id < 300, 0, id) AS key", "id AS other"
    )
    pairs = (
        tiled_join.tiled_join(left, right, ["key"])
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    expected = [
        *itertools.product(range(300), range(100, 300)),
        *((n, n) for n in range(300, 500)),
    ]
    assert sorted(zip(pairs.one, pairs.other, strict=True)) == expected
    assert pairs.task.value_counts().max() < len(pairs) / 4


def test_clusters_very_long_near_duplicates(spark):
    rng = Random(9)
    texts = [
        base := generate_prose(rng, 40_000),
        apply_random_edits(rng, base, 200),
        apply_random_edits(rng, base, 4_000),
    ]
    assert [group_id for _, _, group_id, _ in reference_groups(texts, 5, 0.8)] == [
        0,
        0,
        2,
    ]
    assert_rows(
        cluster_near_duplicates(documents(spark, texts)),
        reference_groups(texts, 5, 0.8),
    )


def test_empty_input_returns_no_groups(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_groups_match_brute_force_without_broadcast_joins(
    spark, salted_joins, monkeypatch
):
    monkeypatch.setattr(tiled_join, "BAND_ROWS", 3)
    texts = generate_near_duplicates(5)
    assert_rows(
        cluster_near_duplicates(documents(spark, texts)),
        reference_groups(texts, 5, 0.8),
    )


def test_index_finds_all_similar_pairs_and_prunes_shared_passage_candidates(spark):
    rng = Random(7)
    passage = generate_prose(rng, 100)
    texts = [
        f"{passage} {generate_prose(rng, 45)}" for _ in range(60)
    ] + generate_near_duplicates(7)
    postings = probed_postings(
        make_shingles_df(spark, texts, 4), SizeBands.of(JaccardThreshold.of(0.85))
    ).cache()
    matches_df = postings.alias("probe").join(postings.alias("entry"), "signature")
    matches_df = matches_df.where(
        "if(entry.whole, probe.seeks_whole, probe.seeks_cut)"
    ).select("probe.node", "entry.node")
    candidates = {tuple(sorted(pair)) for pair in matches_df.distinct().collect()}
    assert candidates >= set(similar_pairs(reference_shingle_sets(texts, 4), 0.85))
    assert not postings.where("seeks_cut OR (seeks_whole AND NOT whole)").isEmpty()
    assert sum(a < b < 60 for a, b in candidates) < 60


def test_edge_count_is_linear_in_group_size(spark):
    rng = Random(8)
    base = generate_prose(rng, 200)
    shingles_df = make_shingles_df(
        spark,
        [base, *(f"{apply_random_edits(rng, base, n % 7)} end{n}" for n in range(600))],
        5,
    )
    threshold = JaccardThreshold.of(0.8)
    assert (
        400
        < find_verified_edges(
            shingles_df,
            probed_postings(shingles_df, SizeBands.of(threshold)),
            threshold,
        ).count()
        < 6_000
    )


def test_handles_pair_at_exact_threshold_and_edge_case_ids(spark):
    words = [f"w{n}" for n in range(23)]
    texts = [
        " ".join(words),
        " ".join(words[:20]),
        " ".join(words[4:]),
        "a b",
        "c d e f g",
        "A  B",
        "c d e f g",
        "a b",
    ]
    docs = documents(
        spark, [*texts, "lone", "lone"], [-5, 1, 2, 3, 3, 4, 2**62, None, 9, 9]
    )
    assert_rows(
        cluster_near_duplicates(
            docs.withColumns({"size": F.lit("x"), "component_id": F.lit("y")}), 4, 0.85
        ),
        [
            (-5, 20, -5, 2),
            (1, 17, -5, 2),
            (2, 16, 2, 1),
            (3, 2, 3, 3),
            (4, 1, 3, 3),
            (2**62, 2, 3, 3),
            (9, 1, 9, 1),
        ],
    )


def test_deduplication_keeps_one_row_per_group(spark):
    docs = documents(
        spark,
        ["a b", "A B", "z", "y", "y", None, None, "a b", "a b"],
        [4, 2, 5, 5, 5, 6, 7, None, 4],
    )
    deduplicated_df = drop_near_duplicates(
        docs.select(F.lit(1).alias("count"), "*", F.lit(2).alias("_salt"))
    )
    assert_rows(
        deduplicated_df,
        [
            (1, *row, 2)
            for row in [(2, "A B"), (5, "y"), (6, None), (7, None), (None, "a b")]
        ],
    )


def test_query_matches_duckdb_sql(spark, sample_dir):
    assert_rows(
        near_duplicate_groups(spark, sample_dir),
        query_duckdb(sample_dir, statements.NEAR_DUPLICATE_GROUPS),
    )

"""Test the additive model and the quality classifier built on it."""

import math
from bisect import bisect_left
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from snaplens.llm.additive_model import BoostingSettings, fit_additive_model
from snaplens.llm.quality import (
    FEATURES,
    fit_quality_model,
    drop_low_quality,
    score_quality,
    extract_text_features,
)
from snaplens.llm.queries import quality_scores
from snaplens.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_prose,
)


def make_junk_text(rng, text):
    """Return a synthetic low-quality variant of the text: pipe-separated, repeated words, all caps or symbol-heavy."""
    words = text.split()
    return rng.choice(
        [
            " | ".join(words),
            " ".join(word for word in words for _ in range(4)),
            text.upper(),
            "### ".join(words),
        ]
    )


def generate_mixed_texts(seed, count):
    rng = Random(seed)
    texts = [generate_prose(rng, rng.randrange(20, 300)) for _ in range(count)]
    return [
        text if n % 3 else make_junk_text(rng, text) for n, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, int(n % 3 > 0)) for n in range(400)] + [(1, 1), (2, None), (None, 0)]
    labels = spark.createDataFrame(labels, "doc_id bigint, quality int")
    return fit_quality_model(
        documents(spark, generate_mixed_texts(1, 400)), labels, max_rows=350
    )


def test_features_match_known_values():
    empty_row, row = extract_text_features(
        pa.array(["", "No no no ##\nNo no no ##\nGo 42 on."])
    )
    features = dict(zip(FEATURES, row, strict=True))
    assert not empty_row.any()
    assert features["symbol_share"] == pytest.approx(4 / 33)
    assert features["stutter_share"] == pytest.approx(4 / 11)
    assert features["distinct_word_share"] == pytest.approx(5 / 11)
    assert (
        features["repeated_line_share"]
        == features["sentence_line_share"]
        == pytest.approx(1 / 3)
    )


def test_learning_xor_requires_interaction_term():
    features = np.random.default_rng(0).normal(size=(4_000, 5))
    targets = (features[:, 1] > 0) ^ (features[:, 3] > 0.5)
    models = [
        fit_additive_model(
            features[:3_000], targets[:3_000] * 1.0, settings=BoostingSettings(pairs=n)
        )
        for n in (0, 1)
    ]
    baseline_accuracy, interaction_accuracy = (
        ((model.log_odds(features[3_000:]) > 0) == targets[3_000:]).mean()
        for model in models
    )
    assert baseline_accuracy < 0.75 and interaction_accuracy > 0.93
    assert models[1].terms[-1].features == (1, 3)


def test_drops_unseen_junk_and_keeps_unseen_prose(spark, model):
    texts = [*generate_mixed_texts(2, 151), generate_prose(Random(3), 50_000)]
    docs = documents(spark, texts)
    assert collect_by_doc_id(score_quality(docs, model), "predicted") == [
        int(n % 3 > 0) for n in range(len(texts))
    ]
    assert collect_by_doc_id(drop_low_quality(docs, model), "text") == [
        text for n, text in enumerate(texts) if n % 3
    ]
    assert ("stutter_share",) in model.tables()


def test_scores_match_row_by_row_table_lookups(spark, model):
    def reference_score(text):
        bins = list(
            map(
                bisect_left,
                model.additive.edges,
                extract_text_features(pa.array([text or ""]))[0],
            )
        )
        contributions = [
            term.table[tuple(bins[i] // term.step for i in term.features)]
            for term in model.additive.terms
        ]
        return 1 / (1 + math.exp(-model.additive.intercept - sum(contributions)))

    texts = [*generate_mixed_texts(4, 30), *EDGE_CASE_TEXTS]
    assert collect_by_doc_id(
        score_quality(documents(spark, texts), model), "score"
    ) == pytest.approx(list(map(reference_score, texts)))
    assert score_quality(documents(spark, []), model).isEmpty()


def test_handles_edge_cases_and_column_name_collisions(spark, model):
    docs = documents(
        spark, EDGE_CASE_TEXTS * 2, [None, 1] * len(EDGE_CASE_TEXTS)
    ).withColumn("predicted", F.lit("theirs"))
    rows = score_quality(docs, model).collect()
    scores = {row.text: row.score for row in rows}
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS) and scores[None] == scores[""]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )


def test_model_trained_without_labels_keeps_all_rows(spark):
    model = fit_quality_model(
        documents(spark, []), spark.createDataFrame([], "doc_id bigint, quality int")
    )
    assert drop_low_quality(documents(spark, EDGE_CASE_TEXTS), model).count() == len(
        EDGE_CASE_TEXTS
    )


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    labels = read_table(spark, sample_dir, "labels")
    scored_df = quality_scores(spark, sample_dir)
    held_out_df = scored_df.where("held_out").join(labels, "doc_id")
    assert held_out_df.selectExpr("avg(int(predicted = quality))").first()[0] >= 0.97

    flipped_label = F.expr("if(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality)")
    labels.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert collect_by_doc_id(
        quality_scores(spark, str(tmp_path)), "score"
    ) == collect_by_doc_id(scored_df, "score")

"""Tests for text deobfuscation and toxicity scoring. All insults and obfuscations are synthetic test data."""

import itertools
import math
import re
from collections import Counter
from dataclasses import replace
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from snaplens.llm import deobfuscation
from snaplens.llm.deobfuscation import viterbi_decode, deobfuscate_text
from snaplens.llm.queries import toxicity_scores
from snaplens.llm.tables import read_table
from snaplens.llm.toxicity import (
    drop_toxic,
    extract_cues,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.corpus import (
    INSULTS,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_prose,
    insert_words,
)

OBFUSCATIONS = {
    "1d10t": "idiot",
    "5tup!d": "stupid",
    "m o r o n": "moron",
    "l.o.s.e.r": "loser",
    "IDIOOOOT": "idiot",
    "w0rthle$$": "worthless",
    "s t u p 1 d,": "stupid,",
    "mo\N{ZERO WIDTH SPACE}ron": "moron",
    "l\N{CYRILLIC SMALL LETTER O}ser": "loser",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    texts = [
        insert_words(
            rng, generate_prose(rng, 80), rng.sample(INSULTS, 2 * (n % 6 == 0))
        )
        for n in range(600)
    ]
    labels = [(n, int(n % 6 == 0)) for n in range(600)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (9_999, 1),
    ]
    return fit_toxicity_model(
        documents(spark, texts),
        spark.createDataFrame(labels, "doc_id bigint, toxic int"),
    )


def test_viterbi_finds_minimum_cost_path():
    rng = np.random.default_rng(0)
    symbol_costs = rng.random(32**4) * 4
    offsets = np.array([0, 7, 8, 13, 20])
    symbols = rng.integers(-1, 4, (20, 3))
    costs = np.where(rng.random((20, 3)) < 0.2, np.inf, rng.random((20, 3)))
    costs[:, 0], symbols[offsets[1:] - 1], costs[offsets[1:] - 1, 1:] = 0.5, 0, np.inf

    def path_cost(start, path):
        cost = state = 0
        for position, candidate in enumerate(path, start):
            cost += costs[position, candidate]
            if (symbol := symbols[position, candidate]) >= 0:
                cost += symbol_costs[state * 32 + symbol]
                state = (state * 32 + symbol) % 32**3 if symbol else 0
        return cost

    best_path = viterbi_decode(symbols, costs, offsets, symbol_costs)
    for start, stop in itertools.pairwise(offsets):
        min_cost = min(
            path_cost(start, path)
            for path in itertools.product(range(3), repeat=stop - start)
        )
        assert path_cost(start, best_path[start:stop]) == pytest.approx(min_cost)


def test_restores_obfuscated_words_and_preserves_plain_text(spark, model):
    plain_texts = [
        "A good letter will come in 2024, at 3.5 or 10!",
        "  the\tend \n",
        "é" * 400,
    ]
    texts = [*(f"Such an {word} here" for word in OBFUSCATIONS), *plain_texts, None]
    expected = [
        *(f"such an {word} here" for word in OBFUSCATIONS.values()),
        *(text.lower() for text in plain_texts[:2]),
    ]
    restored = collect_by_doc_id(
        deobfuscate_text(documents(spark, texts), model.restorer), "restored"
    )
    assert restored[:-2] == expected
    assert set(restored[-2]) == {"é"} and restored[-1] == ""


def test_windowed_decoding_matches_full_sequence_decoding(model, monkeypatch):
    rng = Random(3)
    spaced = ["7 " * count + "s t u p i d" for count in range(118, 132)]
    unspaced = [
        insert_words(rng, generate_prose(rng, 300), list(OBFUSCATIONS) * 5).replace(
            " ", "_"
        )
        for _ in range(3)
    ]
    restored = model.restorer.restore(pa.array(spaced + unspaced))
    assert all(text.endswith("stupid") for text in restored.to_pylist()[: len(spaced)])
    monkeypatch.setattr(deobfuscation, "_CORE", 10**6)
    assert restored == model.restorer.restore(pa.array(spaced + unspaced))


def test_restores_fully_obfuscated_words_and_preserves_numbers(model):
    assert model.restorer.restore(pa.array(["@11 @5 $100 2024"])).to_pylist() == [
        "all as $100 2024"
    ]


def test_score_matches_weighted_sum_of_deobfuscated_cues(model):
    text = insert_words(
        Random(4), generate_prose(Random(5), 60), [*OBFUSCATIONS, "idiots"]
    )
    words = re.findall(r"[^\W_]+", model.restorer.restore(pa.array([text]))[0].as_py())
    counts = Counter(cue for word in words for cue in extract_cues(pa.array([word]))[1])
    log_odds = sum(
        weight * math.log2(1 + counts[cue])
        for cue, weight in zip(model.cues, model.weights, strict=True)
    )
    shifted_model = replace(model, intercept=1 - log_odds)
    assert log_odds > 5 and shifted_model.probabilities(pa.array([text]))[
        0
    ].as_py() == pytest.approx(1 / (1 + math.exp(-1)))


def test_detects_obfuscated_insults_even_at_end_of_long_text(spark, model):
    rng = Random(2)
    clean = [generate_prose(rng, word_count) for word_count in (1, 30, 300, 40_000)]
    toxic = [
        f"{generate_prose(rng, 50)} {word} and {word}" for word in OBFUSCATIONS
    ] + [f"{clean[-1]} You 1d10t, you m o r o n"]
    docs_df = documents(spark, clean + toxic)
    assert collect_by_doc_id(score_toxicity(docs_df, model), "predicted") == [0] * len(
        clean
    ) + [1] * len(toxic)
    assert collect_by_doc_id(drop_toxic(docs_df, model), "text") == clean


def test_handles_edge_case_rows_and_column_name_collisions(spark, model):
    docs_df = documents(
        spark, EDGE_CASE_TEXTS * 2, [None, 1] * len(EDGE_CASE_TEXTS)
    ).withColumn("score", F.lit("theirs"))
    rows = score_toxicity(docs_df.withColumn("restored", F.lit(7)), model).collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS)
    assert all(
        0 < row.score < 0.5 and (row.predicted, row.restored) == (0, 7) for row in rows
    )


def test_score_is_independent_of_adjacent_rows(model):
    texts = pa.array(["i d", "i o t", "idi", "ot", "", "you idiot"])
    assert model.probabilities(texts) == pa.concat_arrays(
        [model.probabilities(texts[n : n + 1]) for n in range(6)]
    )


def test_model_fitted_on_empty_input_predicts_non_toxic(spark):
    empty_df = documents(spark, [])
    model = fit_toxicity_model(
        empty_df, spark.createDataFrame([], "doc_id bigint, toxic int")
    )
    assert score_toxicity(empty_df, model).count() == 0
    assert collect_by_doc_id(
        score_toxicity(documents(spark, ["idiot"]), model), "predicted"
    ) == [0]


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    held_out_df = (
        toxicity_scores(spark, sample_dir)
        .where("held_out")
        .join(read_table(spark, sample_dir, "labels"), "doc_id")
    )
    accuracy, true_positives = held_out_df.selectExpr(
        "avg(int(predicted = toxic))", "sum(predicted * toxic)"
    ).first()
    assert accuracy >= 0.93 and true_positives > 0


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    flipped_label = F.expr("if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    read_table(spark, sample_dir, "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert collect_by_doc_id(
        toxicity_scores(spark, str(tmp_path)), "score"
    ) == collect_by_doc_id(toxicity_scores(spark, sample_dir), "score")

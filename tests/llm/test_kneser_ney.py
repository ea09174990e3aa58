"""Test the Kneser-Ney language model against a dictionary-based reference implementation."""

import math
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from snaplens.llm import kneser_ney, packed_counts, routed_lookup
from snaplens.llm.kneser_ney import (
    KneserNeyModel,
    estimate_discounts,
    fit_kneser_ney,
    score_perplexity,
)
from snaplens.llm.queries import language_model_scores
from snaplens.llm.tables import read_table
from snaplens.sources.file_system import FileSystem
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    plain_words,
    generate_prose,
)

START, END = " start", " end"


class ReferenceModel:
    def __init__(self, texts, order):
        self.order, self.levels = order, []
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.frequency = Counter(ngram[-1] for ngram in counts.elements())
        for _ in range(order):
            counts_by_context, counts_of_counts = defaultdict(dict), Counter(
                counts.values()
            )
            for ngram, count in counts.items():
                counts_by_context[ngram[:-1]][ngram[-1]] = count
            discounts = [
                0,
                *estimate_discounts(
                    counts_of_counts[1],
                    counts_of_counts[2],
                    counts_of_counts[3],
                    counts_of_counts[4],
                ),
            ]
            contexts = {
                context: (
                    word_counts,
                    sum(word_counts.values()),
                    sum(discounts[min(count, 3)] for count in word_counts.values()),
                )
                for context, word_counts in counts_by_context.items()
            }
            self.levels.insert(0, (contexts, discounts))
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text):
        tokens = [START] * (self.order - 1) + plain_words(text) + [END]
        return [
            tuple(tokens[start : start + self.order])
            for start in range(len(tokens) - self.order + 1)
        ]

    def probability(self, ngram):
        probability = 1 / (len(self.frequency) + 1)
        for length, (contexts, discounts) in enumerate(self.levels, start=1):
            if ngram[-length:-1] in contexts:
                word_counts, total, discount_mass = contexts[ngram[-length:-1]]
                count = word_counts.get(ngram[-1], 0)
                probability = (
                    count - discounts[min(count, 3)] + discount_mass * probability
                ) / total
        return probability

    def score(self, text):
        return sum(math.log10(self.probability(ngram)) for ngram in self.grams(text))


def generate_corpus(seed, count):
    rng = Random(seed)
    return (
        [generate_prose(rng, rng.randrange(40)) for _ in range(count)]
        + EDGE_CASE_TEXTS
        + ["the same again"] * 3
    )


def test_discounts_match_known_values():
    assert estimate_discounts(100, 50, 20, 10) == pytest.approx([0.5, 1.4, 2.0])
    assert (
        estimate_discounts(5, 0, 0, 0)
        == estimate_discounts(1, 1, 90, 1)
        == [0.5, 1.0, 1.5]
    )


def test_reference_model_probabilities_sum_to_one():
    reference = ReferenceModel(generate_corpus(1, 200), 3)
    for context in [(START, START), (START, "the"), ("of", "the"), ("never", "seen?")]:
        assert sum(
            reference.probability((*context, word))
            for word in [*reference.frequency, "unknown"]
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 4])
def test_scores_match_reference_model(spark, order):
    train_texts = generate_corpus(1, 200)
    texts = [
        *generate_corpus(2, 30),
        *train_texts[:10],
        "words never seen",
        generate_prose(Random(3), 30_000),
    ]
    docs = documents(spark, texts).withColumn("score", F.lit("theirs"))
    scored_df = score_perplexity(
        docs, fit_kneser_ney(documents(spark, train_texts), order)
    )
    assert collect_by_doc_id(scored_df, "score") == pytest.approx(
        list(map(ReferenceModel(train_texts, order).score, texts))
    )


def test_scores_with_multi_hop_sharding_and_remote_storage(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(packed_counts, "SHARD_RECORDS", 300)
    monkeypatch.setattr(packed_counts, "FAN_OUT_BITS", 2)
    monkeypatch.setattr(FileSystem, "mounted_path", lambda *_: None)
    train_texts = generate_corpus(4, 100)
    texts = generate_corpus(5, 30)
    model_dir = str(tmp_path / "model")
    assert (
        fit_kneser_ney(documents(spark, train_texts), 2, model_dir).orders[-1].bits == 3
    )
    scored_df = score_perplexity(
        documents(spark, texts), KneserNeyModel.load(spark, model_dir)
    )
    assert collect_by_doc_id(scored_df, "score") == pytest.approx(
        list(map(ReferenceModel(train_texts, 2).score, texts))
    )


@pytest.fixture
def routed(monkeypatch):
    """Force routed lookups by treating every table as too large for an executor, and fail on any full-table load."""
    monkeypatch.setattr(routed_lookup, "MAPPED_BYTES", -1)
    monkeypatch.setattr(kneser_ney, "open_hash_arrays", None)


@pytest.mark.parametrize("is_remote", [False, True])
def test_routed_lookup_scores_match_reference_model(
    spark, monkeypatch, routed, is_remote
):
    monkeypatch.setattr(packed_counts, "SHARD_RECORDS", 600)
    monkeypatch.setattr(kneser_ney, "_CHUNK_BYTES", 500)
    monkeypatch.setattr(routed_lookup, "CHUNKS_PER_OWNER", 4)
    if is_remote:
        monkeypatch.setattr(FileSystem, "mounted_path", lambda *_: None)
    train_texts = generate_corpus(4, 100)
    texts = [
        *generate_corpus(5, 60),
        *train_texts[:40],
        generate_prose(Random(3), 5_000),
    ]
    docs = documents(spark, texts).withColumns(
        {name: F.lit("theirs") for name in ("score", "row", "chunk", "serial")}
    )
    scored_df = score_perplexity(
        docs.union(docs), fit_kneser_ney(documents(spark, train_texts), 3)
    )
    assert scored_df.columns == [
        *docs.columns,
        "n_tokens",
        "n_known",
        "base_score",
        "perplexity",
    ]
    reference = ReferenceModel(train_texts, 3)
    rows = sorted(scored_df.collect(), key=lambda row: row.doc_id)
    assert [row.score for row in rows] == pytest.approx(
        [reference.score(text) for text in texts for _ in range(2)]
    )
    assert {(row.row, row.chunk, row.serial) for row in rows} == {("theirs",) * 3}


def test_routed_lookup_handles_empty_remote_model_and_empty_input(
    spark, monkeypatch, routed
):
    monkeypatch.setattr(FileSystem, "mounted_path", lambda *_: None)
    model = fit_kneser_ney(documents(spark, []), 1)
    assert collect_by_doc_id(
        score_perplexity(documents(spark, ["a b", None]), model), "score"
    ) == [0, 0]
    assert score_perplexity(documents(spark, []), model).collect() == []


def test_scoring_empty_input_returns_no_rows(spark):
    assert (
        score_perplexity(
            documents(spark, []), fit_kneser_ney(documents(spark, ["a b"]), 1)
        ).collect()
        == []
    )


@pytest.mark.parametrize("training", [[], [None]])
def test_handles_empty_or_null_training_data(spark, training):
    scored_df = score_perplexity(
        documents(spark, ["a b", None]), fit_kneser_ney(documents(spark, training), 2)
    )
    assert collect_by_doc_id(scored_df, "score") == pytest.approx(
        list(map(ReferenceModel(training, 2).score, ["a b", None]))
    )


def test_query_matches_reference_model_on_sample_data(spark, sample_dir):
    rows = (
        language_model_scores(spark, sample_dir)
        .join(read_table(spark, sample_dir, "documents"), "doc_id")
        .collect()
    )
    reference = ReferenceModel([row.text for row in rows if not row.held_out], 3)
    train_tokens = reference.frequency.total()
    assert 0 < sum(row.held_out for row in rows) < len(rows) / 5
    for row in rows:
        counts = [reference.frequency[ngram[-1]] for ngram in reference.grams(row.text)]
        base_score = sum(
            math.log10(
                (count + 0.1) / (train_tokens + 0.1 * (len(reference.frequency) + 1))
            )
            for count in counts
        )
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(counts),
            sum(map(bool, counts)),
            train_tokens,
        )
        assert (row.base_score, row.score) == pytest.approx(
            (base_score, reference.score(row.text))
        )

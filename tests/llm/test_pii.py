"""Test PII patterns, tagging and redaction. All addresses and numbers are synthetic."""

import hashlib
import itertools
import re
from dataclasses import astuple
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from snaplens.llm import tagger as tagging
from snaplens.llm.pii import find_pii, fit_pii_tagger, label_by_patterns, redact_pii
from snaplens.llm.pii_examples import (
    PII_TEMPLATES,
    NON_PII_TEMPLATES,
    LONG_NON_PII_TEMPLATES,
    sample_excerpts,
)
from snaplens.llm.pii_patterns import PII_KINDS, find_pattern_spans
from snaplens.llm.queries import personal_data_spans
from snaplens.llm.tables import read_table
from snaplens.llm.tagger import CORE, OPEN, Span, Tagger, viterbi
from snaplens.llm.tagger_training import (
    Example,
    TrainingSettings,
    encode_batch,
    initialise_tagger,
    loss_and_gradient,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_prose,
    insert_words,
)


def reference_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def passes_luhn(value):
        return (
            sum(
                (d, 2 * d - 9 * (d > 4))[i % 2]
                for i, d in enumerate(extract_digits(value)[::-1])
            )
            % 10
            == 0
        )

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
        ),
        (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    rng = Random(4)

    def generate_pii_value():
        a, b, c = (rng.randrange(100, 256) for _ in range(3))
        return rng.choice(
            [
                f"ann.{a}@example.com",
                f"10.{a}.{b}.{c}",
                f"4{a}{b}{c}{a}{c}",
                f"+1 ({a}) 555-0{b}",
            ]
        )

    texts = [
        insert_words(
            rng, generate_prose(rng, 60), [generate_pii_value() for _ in range(n % 3)]
        )
        for n in range(600)
    ]
    return fit_pii_tagger(
        label_by_patterns(documents(spark, [*texts, *EDGE_CASE_TEXTS]))
    )


@given(
    st.lists(
        st.sampled_from(
            [*"a_@.+- (1é", "a@b.c", "255", "256", "0007.", "1.2.3", "4111111111111111"]
        )
    )
)
@settings(max_examples=500, deadline=None)
def test_pattern_spans_match_reference_regexes(parts):
    assert find_pattern_spans("".join(parts)) == reference_spans("".join(parts))


def test_patterns_take_linear_time_on_long_runs():
    assert find_pattern_spans(
        "a" * 500_000 + " @ " + "7" * 500_000 + " " + "0" * 9_000 + ".1.1.1"
    ) == [(1, 1_000_004, 1_009_010)]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_parameters = astuple(
        initialise_tagger(2, TrainingSettings(embedding_size=3, hidden_size=4))
    )
    parameters = [
        values + rng.normal(0, 0.2, values.shape) for values in initial_parameters
    ]
    batch = encode_batch(
        [
            Example("ab 12 c", [Span(1, 3, 5)]),
            Example("1@b", [Span(0, 0, 3)]),
            Example("", []),
        ]
    )
    _, gradients = loss_and_gradient(Tagger(*parameters), *batch)
    for i, gradient in enumerate(astuple(gradients)):
        step = 1e-6 * rng.normal(size=gradient.shape)
        perturbed = [
            [*parameters[:i], parameters[i] + sign * step, *parameters[i + 1 :]]
            for sign in (1, -1)
        ]
        loss_plus, loss_minus = (
            loss_and_gradient(Tagger(*values), *batch)[0] for values in perturbed
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        )


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(1)
    emissions = rng.normal(size=(11, 3))
    transitions = rng.normal(size=(3, 3))
    offsets = np.array([0, 6, 7, 11])
    tags = viterbi(emissions, offsets, transitions)
    for start, stop in itertools.pairwise(offsets):
        paths = np.array(list(itertools.product(range(3), repeat=stop - start)))
        padded = np.pad(paths, ((0, 0), (1, 1)))
        scores = emissions[np.arange(start, stop), paths].sum(1) + transitions[
            padded[:, :-1], padded[:, 1:]
        ].sum(1)
        assert tags[start:stop].tolist() == paths[scores.argmax()].tolist()


def test_pruned_decoding_matches_full_decoding(tagger, monkeypatch):
    codes = np.array(Random(5).choices(b"0000000000000..--  +()@ab", k=3_000))
    offsets = np.array([0, 700, 700, 3_000])
    spans = list(tagger.find(codes, offsets))
    monkeypatch.setattr(tagging, "_in_gainful_stretch", np.ones_like)
    assert spans and spans == list(tagger.find(codes, offsets))


def test_tagger_detects_formats_missed_by_patterns(spark, tagger):
    cases = {
        "(415) 555-0134": "[PHONE]",
        "415-555-0134": "[PHONE]",
        "4111 1111 1111 1112": "[CARD]",
        "joan[at]example[dot]org": "[EMAIL]",
        "joan@example.org 192.0.2.1": "[EMAIL] [IP]",
        "2024-05-17": "2024-05-17",
        "version 3.11": "version 3.11",
    }
    long_numbers = (
        "ISBN 978-3-16-148410-0",
        "3.141592653589793",
        "2019 2020 2021 2022",
        "10.0.19041.1234",
    )
    cases |= {number: number for number in long_numbers}
    docs = documents(
        spark, [f"They came to {value} in the morning." for value in cases]
    )
    redacted = collect_by_doc_id(redact_pii(docs, tagger), "text")
    assert redacted == [
        f"They came to {expected} in the morning." for expected in cases.values()
    ]


def test_precision_and_recall_on_unseen_formats(spark, tagger):
    pii_formats = [
        "(###) ### ####",
        "(###)###-####",
        "#-###-###-####",
        "####-######-#####",
        "#### #### #### ###",
    ]
    pii_formats += ["ann.lee[at]mail#.org", "bo##(at)post(dot)net", "1#.#.1##[.]2#"]
    non_pii_formats = [
        "ISSN ####-###X",
        "#,###,###.##",
        "20##/##/## ##:##",
        "##:##:##.######",
        "v##.##.####-rc#",
    ]
    non_pii_formats += ["19##, 20##, 20##", "#####x#####", "#.######e+##"]
    assert set(pii_formats + non_pii_formats).isdisjoint(
        [
            *NON_PII_TEMPLATES,
            *LONG_NON_PII_TEMPLATES,
            *itertools.chain(*PII_TEMPLATES.values()),
        ]
    )
    rng = Random(8)

    def tag_synthetic_docs(formats):
        values = [
            re.sub("#", lambda _: str(rng.randrange(10)), template)
            for template in formats * 25
        ]
        return find_pii(
            documents(
                spark,
                [
                    insert_words(rng, generate_prose(rng, 30), [value])
                    for value in values
                ],
            ),
            tagger,
        )

    true_positives, false_positives = (
        tag_synthetic_docs(formats).where("size(spans) > 0").count()
        for formats in (pii_formats, non_pii_formats)
    )
    print(
        f"Flagged {true_positives} of 200 personal values and {false_positives} of 200 harmless ones"
    )
    assert (
        true_positives / 200 >= 0.7
        and true_positives / (true_positives + false_positives) >= 0.9
    )


def reference_emissions(tagger, codes):
    emissions = np.tile(tagger.output_bias.astype(float), (len(codes), 1))
    for direction, positions in enumerate(
        [range(len(codes)), reversed(range(len(codes)))]
    ):
        hidden = cell = np.zeros(tagger.output.shape[2])
        for position in positions:
            *gates, candidate = np.split(
                tagger.gates[direction]
                @ [*hidden, *tagger.embedding[codes[position]], 1],
                4,
            )
            input_gate, forget_gate, output_gate = np.clip(gates, 0, OPEN)
            cell = np.clip(
                forget_gate * cell + input_gate * np.clip(candidate, -1, 1), -1, 1
            )
            hidden = output_gate * cell
            emissions[position] += tagger.output[direction] @ hidden
    return emissions


def test_windowed_inference_matches_single_pass(tagger):
    rng = Random(9)
    values = [
        "(415) 555-0134",
        "joan@example.org",
        "4111 1111 1111 1112",
        "192.0.2.1",
        "3.25",
    ] * 8
    codes = np.array(list(insert_words(rng, generate_prose(rng, 900), values).encode()))
    offsets = np.array([0, len(codes)])
    tags = np.zeros(len(codes), int)
    for _, (kind, start, end) in tagger.find(codes, offsets):
        tags[start:end] = [2 * kind + 1] + [2 * kind + 2] * (end - start - 1)
    assert (
        tags.any()
        and tags.tolist()
        == viterbi(
            reference_emissions(tagger, codes), offsets, tagger.transitions
        ).tolist()
    )


def test_excerpt_sampling_covers_spans_of_any_position_or_length(spark):
    text = (
        " and ".join(f"n{number}@example.org" for number in range(40))
        + " "
        + "x" * 300
        + "@example.org"
    )
    span_excerpts, *_ = sample_excerpts(
        label_by_patterns(documents(spark, [text, text, None])), 300
    )
    values = {
        example.text[span.start : span.end]
        for example in span_excerpts
        for span in example.spans
    }
    assert (
        len(span_excerpts) == len(values) == 41 and "x" * 68 + "@example.org" in values
    )
    assert list(
        map(len, sample_excerpts(label_by_patterns(documents(spark, [text])), 30))
    ) == [10, 10, 1]


def test_handles_duplicate_rows_and_empty_input(spark, tagger):
    assert (
        collect_by_doc_id(
            redact_pii(documents(spark, ["to a@b.c"] * 2, [1, 1]), tagger), "text"
        )
        == ["to [EMAIL]"] * 2
    )
    empty_df = documents(spark, [])
    assert find_pii(
        empty_df,
        fit_pii_tagger(label_by_patterns(empty_df), settings=TrainingSettings(steps=2)),
    ).isEmpty()


def test_span_crossing_window_boundary_is_detected_once(spark, tagger):
    filler = generate_prose(Random(6), 30_000)
    starts = [*range(CORE - 16, CORE + 2), len(filler)]
    docs = documents(
        spark,
        [f"{filler[: start - 1]} (415) 555-0134 {filler[:600]}" for start in starts],
    )
    assert collect_by_doc_id(find_pii(docs, tagger), "spans") == [
        [("phone", start, start + 14, False)] for start in starts
    ]


def test_handles_edge_cases_overlapping_spans_and_column_name_collisions(spark, tagger):
    docs = documents(spark, [*EDGE_CASE_TEXTS, "😀 +192.168.100.200 x"]).withColumn(
        "spans", F.lit(1)
    )
    *edge_case_spans, overlapping_spans = collect_by_doc_id(
        find_pii(docs, tagger), "spans"
    )
    assert not any(edge_case_spans) and overlapping_spans == [
        ("ip", 3, 18, True),
        ("phone", 2, 18, True),
    ]
    assert collect_by_doc_id(redact_pii(docs, tagger), "text") == [
        *EDGE_CASE_TEXTS,
        "😀 [PHONE] x",
    ]


def test_query_keeps_all_base_spans_and_does_not_flag_prose(spark, sample_dir):
    rows = (
        personal_data_spans(spark, sample_dir)
        .join(read_table(spark, sample_dir, "documents"), "doc_id")
        .collect()
    )
    for row in rows:
        base_spans = reference_spans(row.text)
        formatted_spans = [
            f"{PII_KINDS[kind]}:{start}:{end}" for kind, start, end in base_spans
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in PII_KINDS] == [
            sum(span[0] == kind for span in base_spans) for kind in range(4)
        ]
        assert set(formatted_spans) <= set(row.spans.split(","))
        assert re.search("[0-9]{3}|@", row.text) or base_spans or not row.spans

"""Tests for the filter audit, using brute-force evaluation of every filter permutation as the reference."""

from itertools import permutations
from math import factorial
from random import Random

import pytest
from pyspark.sql import functions as F

from snaplens.llm.filter_audit import audit_filters, path_counts
from snaplens.llm.queries import AUDITED_FILTERS, filter_order_effects
from snaplens.llm.statements import FILTER_ORDER_EFFECTS
from snaplens.llm.text_filters import compute_quality_flags
from tests.comparing import assert_matches_sql, assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose


def words(num_distinct, num_words):
    return " ".join(f"w{i % num_distinct}" for i in range(num_words))


def test_path_counts_equal_permutations_of_applied_and_remaining_filters():
    forward, backward = path_counts(6)
    assert forward == [factorial(state.bit_count()) for state in range(64)]
    assert backward == [factorial(6 - state.bit_count()) for state in range(64)]


def test_steps_match_brute_force_over_all_filter_orders(spark):
    divisors = {"even": 2, "third": 3, "fourth": 4, "fifth": 5}
    expected = []
    for group, numbers in {True: range(40), False: range(40, 100)}.items():
        failures = {
            name: {n for n in numbers if n % divisor == 0}
            for name, divisor in divisors.items()
        }
        steps = []
        for order in permutations(divisors):
            remaining = set(numbers)
            for step, name in enumerate(order, start=1):
                removed, remaining = (
                    remaining & failures[name],
                    remaining - failures[name],
                )
                unique_failures = failures[name].difference(
                    *[failures[other] for other in order if other != name]
                )
                sets = (
                    remaining,
                    removed,
                    failures[name] - removed,
                    unique_failures,
                    {n for n in removed if n % 7 == 0},
                )
                steps.append((name, group, ",".join(order), step, *map(len, sets)))
        expected += [
            (*step[1:], sum(other[5] for other in steps if other[0] == step[0]))
            for step in steps
        ]

    filters = {name: F.col("id") % divisor == 0 for name, divisor in divisors.items()}
    audit = audit_filters(
        spark.range(100), filters, F.col("id") < 40, {"lucky": F.col("id") % 7 == 0}
    )
    assert_rows(audit.steps(), expected)


def test_identical_filters_get_equal_shapley_values_despite_column_collisions(spark):
    rows = [(None, True, True, None)] * 3 + [
        (None, None, False, True),
        ("x", False, False, False),
    ]
    df = spark.createDataFrame(
        rows, "state string, part boolean, fails boolean, rows boolean"
    )
    audit = audit_filters(
        df, {name: F.col(name) for name in df.columns[1:]}, F.col("state")
    )
    null_group_values = [(None, "part", 1.5), (None, "fails", 1.5), (None, "rows", 1.0)]
    assert_rows(
        audit.shapley_values(),
        null_group_values + [("x", name, 0.0) for name in df.columns[1:]],
    )
    assert_rows(audit_filters(df.limit(0), {"all": F.lit(True)}).steps(), [])
    with pytest.raises(ValueError, match="no filter"):
        audit_filters(df, {})


def test_text_filters_at_threshold_boundaries(spark, salted_joins):
    valid_text = words(50, 50)
    cases = [
        (1, words(49, 49), "A"),
        (2, valid_text, ""),
        (2, valid_text, ""),
        (None, valid_text, ""),
        (3, words(65, 100), ""),
        (4, words(64, 100), "B"),
        (5, words(64, 99) + "\vW1", ""),
        (6, (valid_text + "Z" * 15).ljust(300, "😀"), ""),
        (7, (valid_text + "Z" * 15).ljust(299, "😀"), "C"),
        (8, valid_text + "|", "D"),
        (9, None, "A"),
        (10, "", "AE"),
        (11, words(400_000, 400_000) + "#", "D"),
        *[(doc_id, valid_text, "E") for doc_id in range(12, 80)],
    ]
    ids, texts, _ = zip(*cases, strict=True)
    docs = documents(spark, texts, ids).withColumns(
        {name: F.lit("mine") for name in ("is_copy", "words", "row")}
    )
    failure_codes = F.concat_ws(
        "", *[F.when(F.col(flag), code) for code, flag in AUDITED_FILTERS.items()]
    )
    assert_rows(
        compute_quality_flags(docs).select("doc_id", "words", failure_codes),
        [(case[0], "mine", case[2]) for case in cases],
    )


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        filter_order_effects(spark, sample_dir), sample_dir, FILTER_ORDER_EFFECTS
    )


@pytest.mark.parametrize("size", [0, 90])
def test_query_matches_reference_sql_on_edge_cases(spark, tmp_path, size):
    rng = Random(7)
    texts = [
        *EDGE_CASE_TEXTS,
        "LOUD & CLEAR",
        words(60, 60),
        *[generate_prose(rng, 20 * count) for count in range(1, 9)],
    ]
    ids = [None, *range(60)]
    label_values = [None, 0, 1]
    rows = [
        tuple(map(rng.choice, (ids, texts, [None, "", "web"]))) for _ in range(size)
    ]
    labels = [
        tuple(map(rng.choice, (ids, label_values, label_values))) for _ in range(size)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert_matches_sql(
        filter_order_effects(spark, str(tmp_path)), str(tmp_path), FILTER_ORDER_EFFECTS
    )

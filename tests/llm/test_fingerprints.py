"""Test prefix hashes against direct string comparisons."""

import itertools
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from snaplens.llm.fingerprints import (
    BASES,
    PRIME,
    PowerTable,
    PrefixHashes,
    longest_common_extensions,
    fingerprint_texts,
    spans_equal,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, documents

TEXT = st.text("ab\x00😀", max_size=12)


def reference_similarity(left, right):
    """Return the fraction of the longer text covered by the common prefix and the non-overlapping common suffix."""
    prefix_len = len(commonprefix([left, right]))
    suffix_len = len(commonprefix([left[prefix_len:][::-1], right[prefix_len:][::-1]]))
    return (
        (prefix_len + suffix_len) / max(len(left), len(right)) if left or right else 1.0
    )


@given(st.lists(st.tuples(TEXT, TEXT, TEXT, TEXT), min_size=1, max_size=5))
@settings(deadline=None)
def test_common_prefix_and_suffix_match_reference(parts):
    pairs = [
        (prefix + left + suffix, prefix + right + suffix)
        for prefix, left, right, suffix in parts
    ]
    left_hashes, right_hashes = (
        PrefixHashes.of(pa.array(side), PowerTable())
        for side in zip(*pairs, strict=True)
    )
    for (left, right), result, digest in zip(
        pairs,
        left_hashes.compared_with(right_hashes).to_pylist(),
        left_hashes.digests(),
        strict=True,
    ):
        assert result["common_prefix"] == len(commonprefix([left, right]))
        assert result["common_suffix"] == len(commonprefix([left[::-1], right[::-1]]))
        assert result["likeness"] == reference_similarity(left, right)
        assert (
            (result["likeness"] == 1)
            == (result["fingerprint"] == digest.as_py())
            == (left == right)
        )


def test_hash_matches_polynomial_over_code_points():
    text = "\U0010ffff" * 3_000 + "end"
    high, low = (
        sum((ord(c) + 1) * pow(base, n, PRIME) for n, c in enumerate(text)) % PRIME
        for base in BASES
    )
    hashes = PrefixHashes.of(pa.array(["something else", text]), PowerTable())
    assert hashes.take(np.array([1])).span(0, np.array([len(text)])) == high << 32 | low


def test_span_equality_and_common_extensions_match_brute_force(spark):
    left, right = "abaab😀ab", "baab😀aba"
    spans = [*itertools.product(range(-1, 10), repeat=3), (None, 0, 1)]
    schema = "one string, two string, spans array<struct<a: int, b: int, n: int>>"
    df = spark.createDataFrame(
        [(left, right, spans), (None, right, None)], schema
    ).coalesce(1)
    positions = F.arrays_zip("spans.a", "spans.b")
    result_df = df.select(
        spans_equal("one", "two", F.col("spans")),
        longest_common_extensions("one", "two", positions),
    )
    (equal_flags, lengths), null_row = result_df.collect()
    assert null_row == ([], []) and (equal_flags[-1], lengths[-1]) == (False, 0)
    for (a, b, n), is_equal, length in zip(
        spans[:-1], equal_flags, lengths, strict=False
    ):
        assert is_equal == (
            min(a, b, n) >= 0
            and max(a, b) + n <= 8
            and left[a : a + n] == right[b : b + n]
        )
        assert length == (
            len(commonprefix([left[a:], right[b:]])) if min(a, b) >= 0 else 0
        )


def test_handles_edge_cases_long_texts_and_column_name_collisions(spark):
    docs = documents(spark, [*EDGE_CASE_TEXTS, "ab" * 1_000_000]).withColumn(
        "fingerprint", F.lit(0)
    )
    docs = docs.withColumn("changed", F.expr("overlay(text, '#', 1500001)"))
    result_df = fingerprint_texts(docs, changed="changed", same="text").cache()
    digests = collect_by_doc_id(result_df, "fingerprint")
    assert digests[0] == digests[1] and len(set(digests)) == len(digests) - 1
    assert set(collect_by_doc_id(result_df, "same.likeness")) == {1.0}
    assert collect_by_doc_id(result_df, "changed")[-1][1:] == (
        1_500_000,
        499_999,
        1 - 1 / 2_000_000,
    )
    assert fingerprint_texts(documents(spark, [])).isEmpty()


def test_duplicate_rows_are_preserved_with_equal_similarity(spark):
    pairs = [
        ("same start", "same stop"),
        ("same start", "same stop"),
        ("xmiddlex", "ymiddley"),
        (None, None),
    ]
    rows = fingerprint_texts(
        spark.createDataFrame(pairs, "text string, other string"), near="other"
    ).collect()
    assert [row.near.likeness for row in rows] == [0.7, 0.7, 0.0, 1.0]

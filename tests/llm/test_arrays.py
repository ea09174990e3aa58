"""Tests for hash sorting and aggregation, using NumPy and Counter as references."""

from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from snaplens.llm.arrays import distinct_hashes, sort_hashes
from snaplens.llm.packed_counts import CountAggregator, key_hashes


@given(
    st.lists(
        st.integers(0, 40)
        | st.integers(2**64 - 40, 2**64 - 1)
        | st.integers(0, 2**64 - 1)
    )
)
def test_sorts_hashes_that_differ_only_in_low_bits(values):
    hashes = np.array(values, np.uint64)
    sorted_hashes, indices = sort_hashes(hashes)
    assert (
        sorted_hashes.tolist() == sorted(values)
        and indices.tolist() == np.argsort(hashes, kind="stable").tolist()
    )
    assert all(
        map(
            np.array_equal,
            distinct_hashes(hashes),
            np.unique(hashes, return_inverse=True),
        )
    )


@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 3), st.integers(1, 255))))
def test_sums_counts_by_key_without_overflow(records):
    expected = Counter()
    for key_a, key_b, count in records:
        expected[key_a, key_b] += count
    hashes, totals = CountAggregator(2, 0).combine(
        [np.array(records, np.uint8).reshape(-1, 3).T]
    )
    assert sorted(totals.T.tolist()) == sorted(
        [*key, count] for key, count in expected.items()
    )
    assert hashes.tolist() == key_hashes(totals[:2]).tolist() == sorted(hashes.tolist())

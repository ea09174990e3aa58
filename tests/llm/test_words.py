"""Tests for the array helpers shared by all text operators."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from snaplens.llm.batches import iter_chunks
from snaplens.llm.shingles import shingle_sets
from snaplens.llm.words import WordSpans, to_code_points
from tests.llm.corpus import plain_words

TEXTS = st.lists(
    st.text("aAb é😀\n\x0b\x00\u00a0", max_size=40), min_size=1, max_size=6
)


def make_sliced_array(texts):
    """Return an Arrow array with a non-zero buffer offset, like a chunk sliced from a batch."""
    return pa.array(["before", *texts, "after"])[1:-1]


@given(TEXTS)
@settings(deadline=None)
def test_word_spans_and_hashes(texts):
    spans = WordSpans(make_sliced_array(texts))
    expected = [text.encode().split() for text in texts]
    words = [
        spans.data[start:end].tobytes()
        for start, end in zip(spans.starts, spans.ends, strict=True)
    ]
    assert [
        words[start:stop]
        for start, stop in zip(spans.offsets, spans.offsets[1:], strict=False)
    ] == expected
    hashes = spans.hashes().tolist()
    assert (
        len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes, strict=True)))
    )


@given(TEXTS)
@settings(deadline=None)
def test_shingle_counts_and_code_points(texts):
    _, offsets = shingle_sets(make_sliced_array(texts), 3)
    word_lists = map(plain_words, texts)
    expected_shingles = [
        {tuple(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))}
        for words in word_lists
    ]
    assert (offsets[1:] - offsets[:-1]).tolist() == list(map(len, expected_shingles))
    assert to_code_points(make_sliced_array(texts))[0].tolist() == list(
        map(ord, "".join(texts))
    )


def test_chunking_does_not_split_rows():
    batch = pa.record_batch({"text": ["x" * 50, "", None, "y" * 500, "z"]})
    assert [chunk.num_rows for chunk in iter_chunks([batch, batch[:0]], 100)] == [4, 1]

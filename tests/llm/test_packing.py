"""Test sequence packing: cut points against a quadratic-time search, and packed pieces against the tokenizer."""

import itertools
import zlib
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from snaplens.llm.packing import (
    PackingSettings,
    assemble_sequences,
    choose_cuts,
    pack_documents,
)
from snaplens.llm.queries import packed_pieces
from snaplens.llm.tables import read_table
from snaplens.llm.tokenizing import WordTokenizer
from snaplens.llm.word_cache import WordCache, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose


@pytest.fixture
def tokenizer(tokenizer_dir):
    return WordTokenizer.from_file(
        resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    )


@pytest.fixture
def plain_ids(tokenizer):
    reference_tokenizer = Tokenizer.from_str(tokenizer.definition)
    reference_tokenizer.encode_special_tokens = True
    return lambda text: [
        *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
        2,
    ]


def validate_and_order_pieces(pieces_df, capacity):
    """Return pieces sorted by sequence and offset, asserting that each sequence is contiguous and within capacity."""
    rows = sorted(pieces_df.collect(), key=lambda row: (row.sequence_id, row.offset))
    for _, sequence in itertools.groupby(rows, key=lambda row: row.sequence_id):
        sequence = list(sequence)
        *offsets, total = itertools.accumulate(
            (row.length for row in sequence), initial=0
        )
        assert [row.offset for row in sequence] == offsets
        assert {row.sequence_tokens for row in sequence} == {
            total
        } and total <= capacity
    return rows


@pytest.mark.parametrize("seed", range(20))
def test_choose_cuts_finds_minimum_cost(seed):
    rng = Random(seed)
    positions = list(
        itertools.accumulate((rng.randint(1, 20) for _ in range(80)), initial=0)
    )
    penalty = {position: rng.choice([0, 3, 40]) for position in positions}
    min_cost = {0: 0}
    for stop in positions[1:]:
        candidate_costs = [
            cost + 20 - (stop - start)
            for start, cost in min_cost.items()
            if stop - start <= 20
        ]
        min_cost[stop] = min(candidate_costs) + penalty[stop]
    windows = list(
        itertools.pairwise(choose_cuts(positions, list(penalty.values()), 20))
    )
    assert all(0 < stop - start <= 20 for start, stop in windows) and windows[0][0] == 0
    assert (
        sum(20 - (stop - start) + penalty[stop] for start, stop in windows)
        == min_cost[positions[-1]]
    )


@pytest.mark.parametrize("seed", range(20))
@pytest.mark.parametrize("short_penalty", [0, 3])
def test_power_of_two_windows_have_no_padding_cost(seed, short_penalty):
    rng = Random(seed)
    positions = list(
        itertools.accumulate((rng.randint(1, 20) for _ in range(80)), initial=0)
    )
    penalty = {position: rng.choice([0, 3, 40]) for position in positions}

    def compute_cost(start, stop):
        return penalty[stop] + (
            short_penalty if stop - start in (1, 2, 4, 8, 16) else 32 - (stop - start)
        )

    min_cost = {0: 0}
    for stop in positions[1:]:
        min_cost[stop] = min(
            cost + compute_cost(start, stop)
            for start, cost in min_cost.items()
            if stop - start <= 32
        )
    windows = list(
        itertools.pairwise(
            choose_cuts(positions, list(penalty.values()), 32, short_penalty)
        )
    )
    assert all(0 < stop - start <= 32 for start, stop in windows) and windows[0][0] == 0
    assert sum(itertools.starmap(compute_cost, windows)) == min_cost[positions[-1]]


def test_short_windows_require_significant_padding_savings():
    assert choose_cuts([0, 1024, 1536], [0, 0, 0], 4096) == [0, 1024, 1536]
    assert choose_cuts([0, 2048, 3072, 3584], [0, 0, 0, 0], 4096) == [0, 3584]


def test_cuts_prefer_document_then_sentence_boundaries(spark, tokenizer, plain_ids):
    texts = ["one two three.", "a b. c d e.", "a b c d e f. g h i j k l m"]
    pieces_df = pack_documents(
        documents(spark, texts),
        tokenizer,
        PackingSettings(capacity=10, sentence_penalty=2),
    )
    assert [
        (row.doc_id, row.length, row.offset)
        for row in validate_and_order_pieces(pieces_df, 10)
    ] == [
        (0, 5, 0),
        (1, 8, 0),
        (2, 7, 0),
        (2, 8, 0),
    ]
    sequences = sorted(assemble_sequences(pieces_df, 10).collect())
    first, second, *_ = (np.frombuffer(row.ids, "<u4").tolist() for row in sequences)
    assert first == plain_ids(texts[0]) + [0] * 5 and second == plain_ids(texts[1])


def test_token_order_is_preserved_regardless_of_partitioning(
    spark, tokenizer, plain_ids
):
    rng = Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(rng, rng.randrange(200)) for _ in range(300)),
        "word " * 20_000,
    ]
    docs = documents(
        spark, texts, [37 * n - 900 for n in range(len(texts))]
    ).withColumn("run", F.lit("theirs"))
    settings = PackingSettings(capacity=128, run_bytes=20_000)
    rows = validate_and_order_pieces(pack_documents(docs, tokenizer, settings), 128)
    assert np.frombuffer(b"".join(row.ids for row in rows), "<u4").tolist() == sum(
        map(plain_ids, texts), []
    )
    assert len({row.sequence_id >> 32 for row in rows}) > 5
    assert rows == validate_and_order_pieces(
        pack_documents(docs.repartition(7), tokenizer, settings), 128
    )


def test_handles_null_ids_duplicate_ids_and_empty_input(spark, tokenizer):
    docs = documents(
        spark, ["a b c"] * 300 + ["d", None, "e"], [5] * 300 + [None, None, 2**63 - 1]
    )
    rows = validate_and_order_pieces(
        pack_documents(docs, tokenizer, PackingSettings(capacity=8, run_bytes=100)), 8
    )
    lengths = Counter((row.doc_id, row.length) for row in rows)
    assert lengths == {(5, 4): 300, (None, 2): 1, (None, 1): 1, (2**63 - 1, 2): 1}
    assert pack_documents(documents(spark, []), tokenizer).isEmpty()


def test_full_cache_returns_correct_ids():
    cache = WordCache(capacity_bytes=60)
    for words in (
        ["a", "bb", "a"],
        ["ccc", "bb", "dddd"],
        ["eeeee", "a", "dddd", "eeeee"],
        [],
    ):
        ids = cache.ids(
            pa.array(words, pa.string()),
            lambda misses: pa.array([[len(word)] for word in misses.to_pylist()]),
        )
        assert ids.to_pylist() == [[len(word)] for word in words]


def test_rejects_tokenizer_that_encodes_whitespace(tokenizer_dir):
    with pytest.raises(ValueError, match="white space"):
        WordTokenizer.from_file(
            resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
        )


def test_query_packs_all_tokens_with_low_padding_overhead(spark, sample_dir, plain_ids):
    ids_by_doc = {
        row.doc_id: plain_ids(row.text)
        for row in read_table(spark, sample_dir, "documents").collect()
    }
    rows = validate_and_order_pieces(packed_pieces(spark, sample_dir), 4096)
    packed_tokens = Counter()
    for row in rows:
        assert (row.start, row.doc_tokens) == (
            packed_tokens[row.doc_id],
            len(ids_by_doc[row.doc_id]),
        )
        assert row.ids_crc32 == zlib.crc32(
            np.array(ids_by_doc[row.doc_id][row.start :][: row.length], "<u4")
        )
        packed_tokens[row.doc_id] += row.length
    assert packed_tokens == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert packed_tokens.total() > 0.985 * 4096 * len({row.sequence_id for row in rows})

"""Tests for BPE in DuckDB: parity with tiktoken and encode/decode round trips."""

import base64
import hashlib
from random import Random

import pytest
import tiktoken
from pyspark.sql import functions as F

from snaplens.llm.byte_bpe import MAX_SQL_WORD_LENGTH, PRETOKENIZER_PATTERN, ByteBpe
from snaplens.llm.queries import token_round_trips
from snaplens.llm.tables import read_table
from snaplens.llm.word_cache import resolve_tokenizer_path
from tests.comparing import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_prose,
)


def load_tiktoken_encoder(path):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    return tiktoken.Encoding(
        "test", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def make_small_tokenizer(*tokens):
    tokens = [*(bytes([byte]) for byte in range(256)), *tokens]
    return ByteBpe(
        b"\n".join(
            base64.b64encode(token) + b" %d" % rank for rank, token in enumerate(tokens)
        )
    )


def test_merges_leftmost_lowest_rank_pair_first(spark):
    tokenizer = make_small_tokenizer(b"bc", b"aa", b"ab", b"aabc", b"xyz")
    docs = documents(spark, ["abc", "aaa", "aabcab", "xyz", "xyzz"])
    expected = [[97, 256], [257, 97], [259, 258], [260], [120, 121, 122, 122]]
    assert (
        collect_by_doc_id(docs.withColumn("ids", tokenizer.encode("text")), "ids")
        == expected
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_and_round_trip(spark, tokenizer_dir, name):
    rng = Random(1)
    path = resolve_tokenizer_path(name, tokenizer_dir)
    fragments = [
        *"aeltZ09 .-'\n\r\t\x1c\x85\u00a0\u3000é文😀²\u0301",
        "'s",
        "'LL",
        "  ",
        "ing",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(rng, 50_000),
        *("".join(rng.choices(fragments, k=60)) for _ in range(300)),
    ]
    for length in (MAX_SQL_WORD_LENGTH, MAX_SQL_WORD_LENGTH + 1, 20_001):
        texts += [
            "".join(rng.choices("etaoinshr", k=length)),
            "-" * length,
            " " * length + "x",
        ]
    result = (
        ByteBpe.from_file(path)
        .round_trip(documents(spark, texts).withColumn("ids", F.lit("theirs")))
        .cache()
    )
    assert collect_by_doc_id(result, "ids") == list(
        map(load_tiktoken_encoder(path), [text or "" for text in texts])
    )
    assert collect_by_doc_id(result, "decoded") == [
        (text or "").encode() for text in texts
    ]


def test_decode_handles_invalid_ids_and_empty_input(spark):
    tokenizer = make_small_tokenizer(b"hi")
    df = spark.createDataFrame(
        enumerate([None, [], [256, 255], [999, None, 33]]),
        "doc_id bigint, ids array<int>",
    )
    decoded = collect_by_doc_id(
        df.withColumn("bytes", tokenizer.decode(F.col("ids"))), "bytes"
    )
    assert decoded == [b"", b"", b"hi\xff", "\ufffd\ufffd!".encode()]
    assert tokenizer.round_trip(documents(spark, [])).isEmpty()


def test_round_trip_query_returns_expected_digests(spark, sample_dir, tokenizer_dir):
    encode = load_tiktoken_encoder(
        resolve_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    expected = []
    for row in read_table(spark, sample_dir, "documents").collect():
        ids = encode(row.text)
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), row.text)
        ]
        expected.append((row.doc_id, len(ids), *digests))
    assert_rows(token_round_trips(spark, sample_dir), expected)

"""Byte-level BPE implemented in SQL and run by an in-process DuckDB in each task.

Text is pre-tokenised into words with a regex. Each uncached word is exploded to one row per byte, and a recursive query
merges its leftmost lowest-rank pair until no pair matches the merge table. Token IDs match tiktoken's for the same
ranks and pattern. Decoding joins IDs to the vocabulary and concatenates their bytes in order.
"""

import base64
import heapq
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from typing import Self

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame

from snaplens.llm.arrays import (
    unpack_byte_array,
    to_list_array,
    unpack_list_array,
    counts_to_offsets,
    offsets_to_group_ids,
    concat_ranges,
)
from snaplens.llm.batches import (
    iter_chunks,
    apply_chunked_udf,
    to_struct_array,
    whole_text,
    flatten_struct,
)
from snaplens.llm.word_cache import WordCache

# The pre-tokenisation regex used by the public 50k byte-level vocabularies.
PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The query runs one iteration per merge, so its cost is quadratic in word length. Words over this many bytes, such as
# a line of a thousand dashes, use an equivalent heap-based implementation.
MAX_SQL_WORD_LENGTH = 128

# Two tokens can merge if their concatenation is also a token. The merged token's ID is the rank of the merge.
MERGE_TABLE_SQL = """
CREATE TABLE merges AS
SELECT head.id AS token, tail.id AS following, whole.id AS merged
FROM (SELECT id, hex, unnest(range(2, length(hex), 2)) AS cut FROM vocabulary) AS whole
JOIN vocabulary AS head ON head.hex = whole.hex[:cut]
JOIN vocabulary AS tail ON tail.hex = whole.hex[cut + 1:]
"""

# Each row holds a token, its byte range [start, stop) within the word, and the next token. A merge drops the pair's
# left row, extends the right row to cover both ranges, and updates `following` on the preceding row.
BPE_MERGE_SQL = """
WITH RECURSIVE tokens(word, start, stop, token, following, is_final) AS (
    SELECT word, start, start + 1, token, following, false FROM word_bytes
    UNION ALL
    SELECT
        word,
        if(tokens.start = best.stop, best.start, tokens.start),
        tokens.stop,
        if(tokens.start = best.stop, best.merged, token),
        if(tokens.stop = best.start, best.merged, following),
        best.merged IS NULL
    FROM tokens
    LEFT JOIN (
        SELECT
            word,
            min((merged::BIGINT * 65536 + start) * 65536 + stop) AS pair,
            (pair >> 32)::INTEGER AS merged,
            (pair >> 16 & 65535)::INTEGER AS start,
            (pair & 65535)::INTEGER AS stop
        FROM tokens JOIN merges USING (token, following)
        WHERE NOT is_final
        GROUP BY word
    ) AS best USING (word)
    WHERE NOT is_final AND tokens.start IS DISTINCT FROM best.start
)
SELECT word, start, token FROM tokens WHERE is_final
"""

DECODING_SQL = """
SELECT text, unhex(string_agg(coalesce(hex, 'efbfbd'), '' ORDER BY place)) AS bytes
FROM token_rows LEFT JOIN vocabulary USING (id)
GROUP BY text
"""

_CHUNK_BYTES = 4 << 20


@dataclass(frozen=True)
class ByteBpe:
    """A BPE tokeniser defined by a tiktoken rank file (one base64 token and ID per line) and a pre-tokenisation regex."""

    rank_lines: bytes
    pattern: str = PRETOKENIZER_PATTERN

    @classmethod
    def from_file(cls, path: Path | str, pattern: str = PRETOKENIZER_PATTERN) -> Self:
        """Load a rank file on the driver. Its contents are shipped to the tasks."""
        return cls(Path(path).read_bytes(), pattern)

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token IDs, without special tokens. Null or empty text yields an empty array."""
        return apply_chunked_udf(
            _Codec(self).encode, "array<int>", whole_text(text), limit=_CHUNK_BYTES
        )

    def decode(self, ids: Column) -> Column:
        """Decode token IDs to bytes. A null array yields empty bytes, and a null or unknown ID yields U+FFFD."""
        return apply_chunked_udf(
            _Codec(self).decode, "binary", ids.cast("array<int>"), limit=_CHUNK_BYTES
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and decode `text` in one pass, adding or replacing the `ids` and `decoded` columns."""
        codec = _Codec(self)

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = codec.encode(texts)
            decoded_chunks = [
                codec.decode(chunk["ids"])
                for chunk in iter_chunks([pa.record_batch({"ids": ids})], _CHUNK_BYTES)
            ]
            return to_struct_array(ids=ids, decoded=pa.concat_arrays(decoded_chunks))

        result_struct = apply_chunked_udf(
            encode_and_decode,
            "ids array<int>, decoded binary",
            whole_text("text"),
            limit=_CHUNK_BYTES,
        )
        return flatten_struct(docs, result_struct)


@dataclass
class _Codec:
    """Per-task tokeniser state, initialised lazily on the executor."""

    source: ByteBpe

    @cached_property
    def ranks(self) -> dict[bytes, int]:
        lines = map(bytes.split, filter(None, self.source.rank_lines.splitlines()))
        return {base64.b64decode(token): int(rank) for token, rank in lines}

    @cached_property
    def database(self) -> duckdb.DuckDBPyConnection:
        database = duckdb.connect(config={"threads": "1", "temp_directory": ""})
        tokens = {
            "id": pa.array(self.ranks.values(), pa.int32()),
            "hex": [token.hex() for token in self.ranks],
        }
        database.register("ranks", pa.table(tokens))
        database.execute("CREATE TABLE vocabulary AS FROM ranks")
        database.execute(MERGE_TABLE_SQL)
        return database

    @cached_property
    def cache(self) -> WordCache:
        return WordCache()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        split_words = regex.compile(self.source.pattern).findall
        words_per_text = [
            pa.array(split_words(text), pa.string()) for text in texts.to_pylist()
        ]
        ids, offsets = unpack_list_array(
            self.cache.ids(pa.concat_arrays(words_per_text), self._encode_words)
        )
        return to_list_array(
            offsets[
                counts_to_offsets(np.array([len(words) for words in words_per_text]))
            ],
            ids,
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = unpack_byte_array(words)
        word_bytes = words.cast(pa.binary()).to_pylist()
        lengths = np.diff(offsets)
        # As in tiktoken, skip merging for words that are already in the vocabulary.
        vocab_ids = np.array(
            [self.ranks.get(word, -1) for word in word_bytes], np.int32
        )
        parts = [(np.flatnonzero(vocab_ids >= 0), 0, vocab_ids[vocab_ids >= 0])]
        for word_index in np.flatnonzero(
            (vocab_ids < 0) & (lengths > MAX_SQL_WORD_LENGTH)
        ):
            tokens = merge_with_heap(word_bytes[word_index], self.ranks)
            parts.append(
                (word_index, np.arange(len(tokens)), np.array(tokens, np.int32))
            )

        sql_indices = np.flatnonzero((vocab_ids < 0) & (lengths <= MAX_SQL_WORD_LENGTH))
        word_index, start = np.repeat(sql_indices, lengths[sql_indices]), concat_ranges(
            0, lengths[sql_indices]
        )
        token = np.array([self.ranks[bytes([byte])] for byte in range(256)])[
            data[offsets[word_index] + start]
        ]
        next_token = np.where(start + 1 < lengths[word_index], np.roll(token, -1), -1)
        columns = {
            "word": word_index,
            "start": start,
            "token": token,
            "following": next_token,
        }
        self.database.register(
            "word_bytes",
            pa.table(
                {name: values.astype(np.int32) for name, values in columns.items()}
            ),
        )
        parts.append(
            [
                column.to_numpy()
                for column in self.database.sql(BPE_MERGE_SQL).to_arrow_table().columns
            ]
        )

        positions = np.concatenate(
            [offsets[word_index] + start for word_index, start, _ in parts]
        )
        order = np.argsort(positions)
        return to_list_array(
            np.searchsorted(positions[order], offsets),
            np.concatenate([ids for *_, ids in parts])[order],
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        text_indices = offsets_to_group_ids(
            counts_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ).astype(np.int32)
        columns = {
            "text": text_indices,
            "place": np.arange(len(text_indices), dtype=np.int32),
            "id": ids.flatten(),
        }
        self.database.register("token_rows", pa.table(columns))
        decoded = self.database.sql(DECODING_SQL).to_arrow_table()
        row_indices = pc.index_in(
            np.arange(len(ids), dtype=np.int32),
            value_set=decoded["text"].combine_chunks(),
        )
        return (
            decoded["bytes"]
            .combine_chunks()
            .cast(pa.binary())
            .take(row_indices)
            .fill_null(b"")
        )


def merge_with_heap(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode one word in O(n log n), using a heap to merge the leftmost lowest-rank pair first, as the SQL does."""
    stop_by_start = {start: start + 1 for start in range(len(word))}
    start_by_stop = {stop: start for start, stop in stop_by_start.items()}
    heap: list[tuple[int, int, int, int]] = []

    def push_candidate(boundary: int) -> None:
        if boundary in start_by_stop and boundary in stop_by_start:
            start = start_by_stop[boundary]
            stop = stop_by_start[boundary]
            if (rank := ranks.get(word[start:stop])) is not None:
                heapq.heappush(heap, (rank, start, boundary, stop))

    for boundary in range(len(word)):
        push_candidate(boundary)
    while heap:
        _, start, boundary, stop = heapq.heappop(heap)
        if stop_by_start.get(start) == boundary and stop_by_start.get(boundary) == stop:
            del stop_by_start[boundary], start_by_stop[boundary]
            stop_by_start[start], start_by_stop[stop] = stop, start
            push_candidate(start)
            push_candidate(stop)
    return [ranks[word[start:stop]] for start, stop in stop_by_start.items()]

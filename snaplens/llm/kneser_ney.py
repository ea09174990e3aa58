"""Perplexity scoring with an interpolated modified Kneser-Ney model trained on the corpus (Chen and Goodman, 1998).

Each text is tokenized into ASCII-lowercased words followed by one EOS token; start tokens pad the context of the first
words. All n-grams are counted, with no pruning. A model is stored as a folder of `hash_arrays` tables:

- `words`: the count and id of each token. Frequent tokens get small ids, which compress well in shuffles.
- `grams-n`: raw n-gram counts for the highest order, and continuation counts (distinct preceding words) for the rest.
- `contexts-n`: the total of those counts per context, and how many of them are 1, 2, and 3+. Most contexts have a total
  of 1. These are omitted, because the next lower order's table already shows that they were seen.

Executors memory-map full tables only when their measured size is small. Otherwise `routed_lookup` routes each hash to
its shard, which gives the same results without any machine having to hold the whole model or vocabulary.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplens.llm.arrays import distinct_hashes, group_sums, mix64, concat_ranges
from snaplens.llm.batches import (
    iter_chunks,
    apply_chunked_udf,
    to_struct_array,
    whole_text,
    flatten_struct,
)
from snaplens.llm.hash_arrays import (
    HashTableMetadata,
    open_hash_arrays,
    write_hash_table,
)
from snaplens.llm.packed_counts import (
    BLOCK_SCHEMA,
    RecordSource,
    CountAggregator,
    compress_blocks,
    from_blocks,
    key_hashes,
    assign_shards,
)
from snaplens.llm.routed_lookup import (
    ChunkedTexts,
    LookupFunction,
    can_replicate_tables,
)
from snaplens.llm.words import WordSpans
from snaplens.sources.file_system import FileSystem
from snaplens.sources.scratch import (
    Scratch,
    as_table,
    freeing_shuffles,
    new_scratch_path,
)

_EOS_HASH = 0
_START_ID, _FIRST_WORD_ID = 1, 2
# Fallback discounts for counts 1, 2, and 3+, used when the corpus is too small to estimate them.
_DEFAULT_DISCOUNTS = [0.5, 1.0, 1.5]
# Additive smoothing constant for the unigram baseline.
_BASE_PRIOR = 0.1
# Vocabulary shards are sized for one new word per this many bytes of text, a generous bound for prose.
_BYTES_PER_NEW_WORD = 32
_CHUNK_BYTES = 4 << 20
_METADATA_FILE = "model.json"
_COUNT_OF_COUNTS_COLUMNS = ("once", "twice", "thrice", "four_times")
# Table ids: the vocabulary is 0, contexts-n is 2n - 1, and grams-n is 2n.
_VOCAB_TABLE_ID = 0
_SCORES_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double, perplexity double"


@dataclass(frozen=True)
class NgramOrder:
    """Discounts and shard bits (log2 of the shard count) for one n-gram order."""

    discounts: list[float]
    bits: int


@dataclass(frozen=True)
class KneserNeyModel:
    """Model metadata: storage folder, training token count, vocabulary size, and n-gram orders from unigrams up."""

    folder: str
    tokens: int
    vocabulary: int
    word_bits: int
    orders: list[NgramOrder]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the model that `fit_kneser_ney` wrote to `folder`."""
        metadata = json.loads(
            FileSystem(spark, folder).read_bytes(f"{folder}/{_METADATA_FILE}")
        )
        return cls(
            **{
                **metadata,
                "folder": folder,
                "orders": [NgramOrder(**order) for order in metadata["orders"]],
            }
        )

    @property
    def tables(self) -> list[HashTableMetadata]:
        """The vocabulary table, followed by the context and n-gram tables of each order."""
        return [HashTableMetadata(f"{self.folder}/words", self.word_bits, 2)] + [
            HashTableMetadata(f"{self.folder}/{name}-{length}", order.bits, num_fields)
            for length, order in enumerate(self.orders, start=1)
            for name, num_fields in (("contexts", 4), ("grams", 1))
        ]


def fit_kneser_ney(
    docs: DataFrame, order: int = 3, folder: str | None = None
) -> KneserNeyModel:
    """Count a model over all texts, into a new folder; by default one under spark.checkpoint.dir.

    Every row counts, repeated or not, and a null text is an empty one. Without rows, every token has probability 1.
    """
    spark = docs.sparkSession
    folder = folder or new_scratch_path(spark, "language-model")
    texts = docs.select(whole_text("text").alias("text"))
    with Scratch() as scratch, freeing_shuffles(spark):
        word_bits, num_tokens = _write_vocab_table(texts, f"{folder}/words")
        orders, num_ngrams = [], num_tokens
        aggregator = CountAggregator.sized(order, num_ngrams)
        ngrams = _count_highest_order_ngrams(
            texts, HashTableMetadata(f"{folder}/words", word_bits, 2), aggregator
        )
        for length in range(order, 0, -1):
            num_ngrams, *count_of_counts = (
                total or 0
                for total in ngrams.agg(
                    *map(F.sum, ["records", *_COUNT_OF_COUNTS_COLUMNS])
                ).first()
            )
            orders.insert(
                0, NgramOrder(estimate_discounts(*count_of_counts), aggregator.bits)
            )
            current_ngrams, shard_bits = ngrams, aggregator.bits
            # The hash tables are the largest files, so write them only after all shuffles for this order finish.
            if length > 1:
                aggregator = CountAggregator.sized(length - 1, num_ngrams)
                ngrams = as_table(
                    _aggregate_counts(current_ngrams, _continuation_counts, aggregator)
                )
            _write_ngram_table(current_ngrams, length, shard_bits, folder)
            scratch.drop(current_ngrams)

    model = KneserNeyModel(folder, num_tokens, num_ngrams, word_bits, orders)
    FileSystem(spark, folder).write_text(
        f"{folder}/{_METADATA_FILE}", json.dumps(asdict(model))
    )
    return model


def estimate_discounts(n1: int, n2: int, n3: int, n4: int) -> list[float]:
    """Estimate the discounts for counts 1, 2, and 3+ from the number of n-grams with each count from 1 to 4."""
    count_of_counts = [n1, n2, n3, n4]
    if not all(count_of_counts):
        return _DEFAULT_DISCOUNTS
    y = n1 / (n1 + 2 * n2)
    discounts = [
        count - (count + 1) * y * count_of_counts[count] / count_of_counts[count - 1]
        for count in (1, 2, 3)
    ]
    return discounts if min(discounts) > 0 else _DEFAULT_DISCOUNTS


def _token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = WordSpans(pc.ascii_lower(texts))
    return np.insert(
        words.hashes(), words.offsets[1:], _EOS_HASH
    ), words.offsets + np.arange(len(words.offsets))


def _make_local_lookup(
    spark: SparkSession, tables: list[HashTableMetadata]
) -> LookupFunction:
    readers = [open_hash_arrays(spark, table) for table in tables]
    return lambda table_id, hashes: readers[table_id].lookup(hashes)


def _vocab_lookup_keys(texts: pa.Array, _: LookupFunction) -> list[np.ndarray]:
    return [distinct_hashes(key_hashes(_token_hashes(texts)[0][None]))[0]]


def _lookup_tokens(
    texts: pa.Array, search: LookupFunction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's training count and id (both 0 if out of vocabulary), and the offsets of the texts."""
    hashes, offsets = _token_hashes(texts)
    unique_hashes, inverse = distinct_hashes(key_hashes(hashes[None]))
    frequency, ids = search(_VOCAB_TABLE_ID, unique_hashes).take(inverse, axis=1)
    return frequency, ids.view(np.uint64), offsets


def _count_highest_order_ngrams(
    texts: DataFrame, vocab_table: HashTableMetadata, aggregator: CountAggregator
) -> DataFrame:
    """Count the highest-order n-grams and materialize the result."""

    def extract_ngrams(chunk: pa.RecordBatch, search: LookupFunction) -> np.ndarray:
        _, ids, offsets = _lookup_tokens(chunk["text"], search)
        ids = ids.astype(np.min_scalar_type(ids.max()))
        return np.vstack(
            [_build_ngrams(ids, offsets, aggregator.keys), np.ones_like(ids)]
        )

    def build_block(chunk: pa.RecordBatch, search: LookupFunction) -> pa.Table:
        return pa.table(compress_blocks([(0, extract_ngrams(chunk, search))]))

    if can_replicate_tables(texts.sparkSession, [vocab_table]):
        extract_fn = partial(
            extract_ngrams, search=_make_local_lookup(texts.sparkSession, [vocab_table])
        )
        return as_table(
            _aggregate_counts(
                texts,
                lambda batches: map(extract_fn, iter_chunks(batches, _CHUNK_BYTES)),
                aggregator,
            )
        )
    with Scratch() as scratch:
        chunked = ChunkedTexts.of(texts, _CHUNK_BYTES).asked(
            {_VOCAB_TABLE_ID: vocab_table}, _vocab_lookup_keys
        )
        return scratch.keep(
            _aggregate_counts(
                chunked.apply(build_block, BLOCK_SCHEMA), from_blocks, aggregator
            )
        )


def _build_ngrams(ids: np.ndarray, offsets: np.ndarray, order: int) -> np.ndarray:
    """Build the n-gram ending at each token, with one row per n-gram position and the token itself in the last row."""
    positions = concat_ranges(0, np.diff(offsets))
    return np.array(
        [
            np.where(positions >= lag, np.roll(ids, lag), _START_ID)
            for lag in reversed(range(order))
        ]
    )


def _aggregate_counts(
    df: DataFrame, source: RecordSource, aggregator: CountAggregator
) -> DataFrame:
    """Sum counts by key into one block per shard, along with its `total` and count-of-counts for counts 1 to 4."""

    def finalize_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in aggregator.sums(batches):
            row = compress_blocks([(0, records)]).append_column(
                "total", [int(records[-1].sum(dtype=np.uint64))]
            )
            for count, name in enumerate(_COUNT_OF_COUNTS_COLUMNS, start=1):
                row = row.append_column(
                    name, [int(np.count_nonzero(records[-1] == count))]
                )
            yield row

    schema = ", ".join(
        [
            BLOCK_SCHEMA,
            *[f"{name} bigint" for name in ("total", *_COUNT_OF_COUNTS_COLUMNS)],
        ]
    )
    return aggregator.shuffle(df, source).mapInArrow(finalize_shard, schema)


def _write_vocab_table(texts: DataFrame, folder: str) -> tuple[int, int]:
    """Write the vocabulary table and return its shard bits and the total token count."""
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    aggregator = CountAggregator.sized(1, text_bytes // _BYTES_PER_NEW_WORD)

    def extract_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            hashes, _ = _token_hashes(chunk["text"])
            yield np.array([hashes, np.ones_like(hashes)])

    def assign_ids(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for records in from_blocks(batches):
            hashes = key_hashes(records[:1])
            counts = records[1].astype(np.uint64)
            ranks = np.argsort(np.argsort(~counts, kind="stable")).astype(np.uint64)
            ids = (
                _FIRST_WORD_ID
                + (ranks << aggregator.bits)
                + assign_shards(hashes, aggregator.bits)
            )
            yield hashes, np.array([counts, ids])

    token_counts = as_table(_aggregate_counts(texts, extract_tokens, aggregator))
    write_hash_table(token_counts, assign_ids, aggregator.bits, folder)
    return aggregator.bits, token_counts.agg(F.sum("total")).first()[0] or 0


def _continuation_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Emit a count of 1 for the suffix of each distinct n-gram, i.e. the n-gram without its first word."""
    for records in from_blocks(batches):
        yield np.vstack([records[1:-1], np.ones_like(records[-1])])


def _write_ngram_table(
    ngrams: DataFrame, length: int, shard_bits: int, folder: str
) -> None:
    aggregator = CountAggregator(length - 1, shard_bits)

    def key_by_context(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for records in from_blocks(batches):
            counts = records[-1]
            yield np.vstack(
                [records[:-2], counts, counts == 1, counts == 2, counts > 2]
            )

    def iter_context_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for records in aggregator.sums(batches):
            records = records[:, records[length - 1] > 1]
            yield key_hashes(records[: length - 1]), records[length - 1 :]

    def iter_ngram_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for records in from_blocks(batches):
            yield key_hashes(records[:-1]), records[-1:]

    write_hash_table(
        aggregator.shuffle(ngrams, key_by_context),
        iter_context_entries,
        shard_bits,
        f"{folder}/contexts-{length}",
    )
    write_hash_table(ngrams, iter_ngram_entries, shard_bits, f"{folder}/grams-{length}")


def score_perplexity(docs: DataFrame, model: KneserNeyModel) -> DataFrame:
    """Add `score` (the log10 probability of the full text) and per-token `perplexity` to each document.

    Also adds `n_tokens`, `n_known` (in-vocabulary tokens) and `base_score`, the log10 probability under a smoothed
    unigram baseline. Null text is treated as empty, so it has only the EOS token. Rows are scored independently without
    deduplication, and empty input gives empty output. Existing columns are preserved unless they share these names.

    No shuffle is needed if the model fits on every executor. Otherwise the documents and scores are materialized.
    """
    spark, tables = docs.sparkSession, model.tables
    if can_replicate_tables(spark, tables):
        score_fn = partial(
            _score_texts, model, search=_make_local_lookup(spark, tables)
        )
        return flatten_struct(
            docs,
            apply_chunked_udf(
                score_fn, _SCORES_SCHEMA, whole_text("text"), limit=_CHUNK_BYTES
            ),
        )

    def iter_ngram_keys(
        texts: pa.Array, search: LookupFunction
    ) -> Iterator[np.ndarray]:
        for level in _iter_ngram_levels(
            *_lookup_tokens(texts, search)[1:], len(model.orders)
        ):
            yield from (level.contexts, level.grams)

    def score_chunk(chunk: pa.RecordBatch, search: LookupFunction) -> pa.Table:
        return pa.table(
            {
                "serial": chunk["serial"],
                "scores": _score_texts(model, chunk["text"], search),
            }
        )

    chunked = ChunkedTexts.of(docs, _CHUNK_BYTES)
    with Scratch() as scratch, freeing_shuffles(spark):
        with_lookups = chunked.asked(
            {_VOCAB_TABLE_ID: tables[_VOCAB_TABLE_ID]}, _vocab_lookup_keys
        )
        with_lookups = with_lookups.asked(
            dict(enumerate(tables[1:], start=1)), iter_ngram_keys
        )
        scores = scratch.keep(
            with_lookups.apply(
                score_chunk, f"serial bigint, scores struct<{_SCORES_SCHEMA}>"
            )
        )
    row = F.col("row")
    for name in scores.schema["scores"].dataType.names:
        row = row.withField(name, F.col("scores")[name])
    return chunked.rows.join(scores, "serial").select(row.alias("row")).select("row.*")


class _NgramLevel(NamedTuple):
    """Sorted distinct hashes for one order (`contexts`, `grams`) and each token's index in them (`context`, `gram`)."""

    contexts: np.ndarray
    grams: np.ndarray
    context: np.ndarray
    gram: np.ndarray


def _iter_ngram_levels(
    ids: np.ndarray, offsets: np.ndarray, order: int
) -> Iterator[_NgramLevel]:
    # Append a sentinel position for the n-gram of only start tokens, which is the context of each text's first token.
    padded_ids = np.append(ids, np.uint64(_START_ID))
    prev_idx = np.arange(-1, len(ids))
    prev_idx[offsets] = len(ids)
    ngrams = np.zeros(1, np.uint64)
    ngram_idx = np.zeros(len(padded_ids), np.int64)
    for _ in range(order):
        contexts = ngrams
        context_idx = ngram_idx[prev_idx]
        ngrams, ngram_idx = distinct_hashes(mix64(contexts[context_idx] + padded_ids))
        yield _NgramLevel(contexts, ngrams, context_idx, ngram_idx)


def _score_texts(
    model: KneserNeyModel, texts: pa.Array, search: LookupFunction
) -> pa.Array:
    frequency, ids, offsets = _lookup_tokens(texts, search)
    # Each order's contexts are the previous order's n-grams, so those counts show whether a context was seen.
    probability = np.full(len(ids) + 1, 1 / (model.vocabulary + 1))
    seen = np.zeros(1, bool)
    for length, (contexts, ngrams, context_idx, ngram_idx) in enumerate(
        _iter_ngram_levels(ids, offsets, len(model.orders)), start=1
    ):
        discounts = np.array([0, *model.orders[length - 1].discounts])
        context_stats = search(2 * length - 1, contexts)
        seen[context_idx[-1]] = model.tokens > 0
        # Unseen contexts back off entirely to the lower-order probability.
        backoff_mass = np.where(
            context_stats[0],
            discounts[1:] @ context_stats[1:],
            np.where(seen, discounts[1], 1),
        )
        (count,) = search(2 * length, ngrams)
        discounted = count - discounts[np.minimum(count, 3)]
        seen = count > 0
        probability = (
            discounted[ngram_idx] + backoff_mass[context_idx] * probability
        ) / np.maximum(context_stats[0], 1)[context_idx]

    base_log_probability = np.log10(
        (frequency + _BASE_PRIOR)
        / (model.tokens + _BASE_PRIOR * (model.vocabulary + 1))
    )
    log_probability = group_sums(np.log10(probability[:-1]), offsets)
    return to_struct_array(
        n_tokens=np.diff(offsets),
        n_known=group_sums(frequency > 0, offsets),
        base_score=group_sums(base_log_probability, offsets),
        score=log_probability,
        perplexity=10 ** (-log_probability / np.diff(offsets)),
    )

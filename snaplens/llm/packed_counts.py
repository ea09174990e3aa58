"""Aggregate counts by key over billions of small records, shuffled through Spark as compressed blocks.

Stored as a Spark row, an n-gram and its count take several times the size of the source text. Here a *record set* is
a matrix of unsigned integers with one row per field, key fields first, and a *block* is a compressed record set.
Each task does a map-side combine before the shuffle, so a hot key costs only one record per block.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from snaplens.llm.arrays import mix64, run_start_mask, run_slices, sort_hashes

RecordSource = Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]]

# Approximate maximum number of records per shard. Each shard is aggregated by a single task.
SHARD_RECORDS = 1_000_000
# A task splits its records into at most 2^8 blocks. More shards take several shuffle stages, so blocks stay large.
FAN_OUT_BITS = 8

BLOCK_SCHEMA = "shard int, fields int, records int, item_bytes int, block binary"
_BLOCK_ARROW_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "fields": pa.int32(),
        "records": pa.int32(),
        "item_bytes": pa.int32(),
        "block": pa.binary(),
    }
)


def key_hashes(keys: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each record's key fields."""
    hashes = np.zeros(keys.shape[1], np.uint64)
    for field in keys:
        hashes = mix64(hashes + field)
    return hashes


def assign_shards(hashes: np.ndarray, shard_bits: int) -> np.ndarray:
    """Return each hash's shard id, taken from its leading `shard_bits` bits."""
    return hashes >> 32 >> 32 - shard_bits


def shard_slices(hashes: np.ndarray, shard_bits: int) -> Iterator[tuple[int, slice]]:
    """Split sorted hashes by shard into (shard id, slice) pairs."""
    shards = assign_shards(hashes, shard_bits)
    return (
        (int(shards[shard_slice.start]), shard_slice)
        for shard_slice in run_slices(shards)
    )


def compress_blocks(parts: Iterable[tuple[int, np.ndarray]]) -> pa.RecordBatch:
    """Compress (shard, records) pairs. Splitting into byte planes lets high-order bytes compress to almost nothing."""
    rows, codec = [], pa.Codec("zstd", 1)
    for shard, records in parts:
        downcast = np.ascontiguousarray(
            records, np.min_scalar_type(records.max(initial=0))
        )
        byte_planes = downcast.view(np.uint8).reshape(-1, downcast.itemsize).T
        rows.append(
            (
                shard,
                *downcast.shape,
                downcast.itemsize,
                codec.compress(np.concatenate(byte_planes), asbytes=True),
            )
        )
    return pa.RecordBatch.from_struct_array(
        pa.array(rows, pa.struct(_BLOCK_ARROW_SCHEMA))
    )


def from_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Decompress each block and yield its record set."""
    for batch in batches:
        for _, num_fields, num_records, item_bytes, block in map(
            dict.values, batch.select(_BLOCK_ARROW_SCHEMA.names).to_pylist()
        ):
            byte_planes = np.frombuffer(
                pa.decompress(block, num_fields * num_records * item_bytes, "zstd"),
                np.uint8,
            )
            yield np.stack(np.split(byte_planes, item_bytes), axis=1).view(
                f"<u{item_bytes}"
            ).reshape(num_fields, num_records)


def _concat_and_clear(parts: list[np.ndarray]) -> np.ndarray:
    """Concatenate `parts` into one record set, clearing the list so the task does not keep two copies in memory."""
    records = parts[0] if len(parts) == 1 else np.concatenate(parts, axis=1)
    parts.clear()
    return records


@dataclass(frozen=True)
class CountAggregator:
    """Sums records by key. `keys` is the number of key fields, and `bits` is log2 of the shard count."""

    keys: int
    bits: int

    @classmethod
    def sized(cls, num_key_fields: int, records: int) -> Self:
        """Create an aggregator with enough shards for `records` distinct keys."""
        return cls(
            num_key_fields, max(math.ceil(records / SHARD_RECORDS) - 1, 0).bit_length()
        )

    def combine(self, parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Sum the value fields by key and return the sorted key hashes and aggregated records. Clears `parts`."""
        records = _concat_and_clear(parts)
        hashes, order = sort_hashes(key_hashes(records[: self.keys]))
        group_ends = np.flatnonzero(np.roll(run_start_mask(hashes), -1))
        fields = list(records[: self.keys].take(order[group_ends], axis=1))
        # Most keys have a single record, so differencing a cumulative sum is much faster than summing each group.
        for field in records[self.keys :]:
            fields.append(
                np.diff(
                    np.cumsum(field.take(order), dtype=np.uint64)[group_ends],
                    prepend=np.uint64(0),
                )
            )
        del records, order
        return hashes[group_ends], np.array(
            fields, np.min_scalar_type(max(field.max(initial=0) for field in fields))
        )

    def gather(self, batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        """Merge all blocks into one record set, aggregating whenever the buffer doubles to bound its size."""
        buffer = []
        num_buffered = 0
        threshold = 2 * SHARD_RECORDS
        for records in from_blocks(batches):
            buffer.append(records)
            if (num_buffered := num_buffered + records.shape[1]) > threshold:
                buffer = [self.combine(buffer)[1]]
                num_buffered = buffer[0].shape[1]
                threshold = max(threshold, 2 * num_buffered)
        if buffer:
            yield _concat_and_clear(buffer)

    def shuffle(self, df: DataFrame, source: RecordSource) -> DataFrame:
        """Shuffle the records that `source` extracts from `df` as blocks, so that shard s ends up in partition s."""
        for prefix_bits in [*range(FAN_OUT_BITS, self.bits, FAN_OUT_BITS), self.bits]:
            df = df.mapInArrow(
                self._sender(source, prefix_bits), BLOCK_SCHEMA
            ).repartitionById(1 << self.bits, "shard")
            source = self.gather
        return df

    def _sender(
        self, source: RecordSource, prefix_bits: int
    ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        """Build one stage's mapper: the shard's top `prefix_bits` come from the hash, the rest from the partition id."""
        shards_per_prefix = 1 << self.bits - prefix_bits

        def emit_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            shard_offset = TaskContext.get().partitionId() % shards_per_prefix
            for input_records in source(batches):
                hashes, records = self.combine([input_records])
                yield compress_blocks(
                    (prefix * shards_per_prefix + shard_offset, records[:, shard_slice])
                    for prefix, shard_slice in shard_slices(hashes, prefix_bits)
                )

        return emit_blocks

    def sums(self, batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        """Yield the fully aggregated records for one partition of the `shuffle` output, sorted by key hash."""
        if parts := list(self.gather(batches)):
            yield self.combine(parts)[1]

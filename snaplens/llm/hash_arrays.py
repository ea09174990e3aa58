"""Lookup tables too large to broadcast, stored as sorted arrays of 64-bit hashes that tasks memory-map and search.

A table is a directory with one file per shard. Each file holds the hashes followed by the values, both in NumPy's array
format. Mapped pages are shared by all tasks on the same machine and use no heap memory.
"""

import io
import math
import mmap
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from snaplens.llm.packed_counts import shard_slices
from snaplens.sources.file_system import FileSystem


class HashTableMetadata(NamedTuple):
    """A table's storage location, shard count (2^bits) and number of values per hash."""

    folder: str
    bits: int
    fields: int

    def shard_folder(self, spark: SparkSession) -> str:
        """Return the directory containing a `shard=N` partition for each non-empty shard."""
        (name,) = FileSystem(spark, self.folder).list_names(self.folder)
        return f"{self.folder}/{name}"


def write_hash_table(
    df: DataFrame,
    build_shards: Callable[
        [Iterator[pa.RecordBatch]], Iterable[tuple[np.ndarray, np.ndarray]]
    ],
    shard_bits: int,
    folder: str,
) -> None:
    """Write the (sorted hashes, values) pairs that `build_shards` produces from `df`, one for each of up to 2^shard_bits shards."""

    def serialise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, values in build_shards(batches):
            for shard_id, shard_slice in shard_slices(hashes, shard_bits):
                buffer = io.BytesIO()
                np.save(buffer, hashes[shard_slice])
                np.save(
                    buffer,
                    np.ascontiguousarray(
                        values[:, shard_slice], np.min_scalar_type(values.max())
                    ),
                )
                yield pa.record_batch(
                    {"shard": [shard_id], "content": [buffer.getvalue()]}
                )

    # The text writer passes bytes through unchanged, so Spark can write and commit the files on any storage backend.
    files = df.mapInArrow(serialise, "shard bigint, content binary").selectExpr(
        "shard", "string(content)"
    )
    # Executors store fetched directories by basename, so the basename must be unique.
    files.write.partitionBy("shard").text(
        f"{folder}/arrays-{uuid.uuid4().hex}", compression="none"
    )


class Shard:
    """The memory-mapped file for one of a table's 2^shard_bits shards."""

    def __init__(self, buffer: mmap.mmap, shard_bits: int) -> None:
        self._keys = _read_next_array(buffer)
        self._values = _read_next_array(buffer)
        self._span = 2.0 ** (64 - shard_bits)

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Look up hashes belonging to this shard. Returns one row per field, with zeros for missing hashes."""
        positions = _interpolation_search(self._keys, hashes, self._span)
        return self._values.take(positions, axis=1) * (self._keys[positions] == hashes)


def mmap_shard(folder: str, shard_id: int, shard_bits: int) -> Shard | None:
    """Memory-map a shard, or return None if it is empty. Relative paths resolve against the SparkFiles root."""
    root = Path(SparkFiles.getRootDirectory(), folder)
    if not root.is_dir():
        raise FileNotFoundError(f"This executor cannot see {root}")
    for path in (root / f"shard={shard_id}").glob("part-*"):
        with path.open("rb") as file:
            return Shard(
                mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ), shard_bits
            )
    return None


@dataclass
class ShardedHashTable:
    """Task-local view of a table with `fields` values per hash. Shards are memory-mapped on first use and cached."""

    folder: str
    bits: int
    fields: int
    _mapped: dict[int, Shard | None] = field(default_factory=dict)

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Look up sorted hashes. Returns one row per field, with zeros for missing hashes."""
        values = np.zeros((self.fields, len(hashes)), np.int64)
        for shard_id, shard_slice in shard_slices(hashes, self.bits):
            if shard_id not in self._mapped:
                self._mapped[shard_id] = mmap_shard(self.folder, shard_id, self.bits)
            if shard := self._mapped[shard_id]:
                values[:, shard_slice] = shard.lookup(hashes[shard_slice])
        return values


def open_hash_arrays(
    spark: SparkSession, metadata: HashTableMetadata
) -> ShardedHashTable:
    """Open a table for use in tasks. It is read in place on a mounted file system, otherwise copied once per executor."""
    fs = FileSystem(spark, metadata.folder)
    folder = metadata.shard_folder(spark)
    if mounted_path := fs.mounted_path(folder):
        return ShardedHashTable(mounted_path, metadata.bits, metadata.fields)
    spark.sparkContext.addFile(fs.full_address(folder), recursive=True)
    return ShardedHashTable(folder.rpartition("/")[2], metadata.bits, metadata.fields)


def _interpolation_search(
    keys: np.ndarray, targets: np.ndarray, key_range: float
) -> np.ndarray:
    """Return the index of each target hash in `keys`, or an index adjacent to its insertion point if it is missing.

    Hashes are uniformly distributed over the key range, so a few interpolation steps get within one or two positions of
    the target. This touches a fifth of the memory that a binary search would.
    """
    density = len(keys) / key_range
    last_index = len(keys) - 1
    scaled_targets = targets * density
    positions = np.zeros(len(targets), np.int64)
    for _ in range(5):
        positions += (scaled_targets - keys[positions] * density).astype(np.int64)
        np.minimum(np.maximum(positions, 0, out=positions), last_index, out=positions)
    for step, needs_step, boundary in ((1, np.less, last_index), (-1, np.greater, 0)):
        active = np.flatnonzero(
            needs_step(keys[positions], targets) & (positions != boundary)
        )
        while len(active):
            positions[active] = next_positions = positions[active] + step
            active = active[
                needs_step(keys[next_positions], targets[active])
                & (next_positions != boundary)
            ]
    return positions


def _read_next_array(buffer: mmap.mmap) -> np.ndarray:
    np.lib.format.read_magic(buffer)
    shape, _, dtype = np.lib.format.read_array_header_1_0(buffer)
    array = np.frombuffer(buffer, dtype, math.prod(shape), buffer.tell()).reshape(shape)
    buffer.seek(array.nbytes, io.SEEK_CUR)
    return array

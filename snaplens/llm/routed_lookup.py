"""Distributed lookups in `hash_arrays` tables too large for one machine, with hashes routed to tasks by shard.

The distinct hashes in each chunk of texts are grouped by shard into lookup requests. One shuffle sends each request to
a task that memory-maps only the required shard, and a second returns the responses to their chunk. To avoid skew,
hashes are deduplicated within each chunk, and shards requested by many chunks are salted across several owner tasks.
"""

import mmap
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplens.llm.arrays import (
    to_list_array,
    unpack_list_array,
    run_start_mask,
    run_slices,
)
from snaplens.llm.batches import iter_chunks, apply_chunked_udf, whole_text
from snaplens.llm.hash_arrays import Shard, HashTableMetadata, mmap_shard
from snaplens.llm.packed_counts import assign_shards
from snaplens.sources.file_system import FileSystem
from snaplens.sources.scratch import as_table
from snaplens.sources.tables import literal_path

# Takes a table number and sorted distinct hashes, and returns their values with one row per field.
LookupFunction = Callable[[int, np.ndarray], np.ndarray]

# Limits for memory-mapping entire tables on every executor. Each mapped shard also holds a file descriptor.
MAPPED_BYTES, MAPPED_SHARDS = 2 << 30, 1_000
# Each shard owner looks up roughly this many chunks' worth of hashes.
CHUNKS_PER_OWNER = 16

# `numbers` holds hashes in a request, and their values, flattened in hash order, in a response.
_MESSAGES_SCHEMA = "chunk bigint, table_no int, shard bigint, numbers array<bigint>"


def can_replicate_tables(
    spark: SparkSession, tables: Sequence[HashTableMetadata]
) -> bool:
    """Return whether the tables' total shard count and file size are small enough for `open_hash_arrays`."""
    if sum(1 << table.bits for table in tables) > MAPPED_SHARDS:
        return False
    return (
        sum(FileSystem(spark, table.folder).size(table.folder) for table in tables)
        <= MAPPED_BYTES
    )


@dataclass(frozen=True)
class ChunkedTexts:
    """Materialised `rows` (`serial` ID, `chunk` ID and original `row`) and the lookup responses fetched so far."""

    rows: DataFrame
    count: int
    answers: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, chunk_bytes: int) -> Self:
        """Materialise documents in chunks of about `chunk_bytes` of text, so task retries see the same chunks."""

        def assign_chunk_id(row_ids: pa.Array, _: pa.Array) -> pa.Array:
            return pa.repeat(row_ids[0], len(row_ids))

        docs_with_ids = docs.select(
            F.monotonically_increasing_id().alias("serial"), F.struct("*").alias("row")
        )
        chunk = apply_chunked_udf(
            assign_chunk_id,
            "bigint",
            F.col("serial"),
            whole_text("row.text"),
            limit=chunk_bytes,
        )
        rows = as_table(docs_with_ids.withColumn("chunk", chunk))
        empty_responses = docs.sparkSession.createDataFrame([], _MESSAGES_SCHEMA).limit(
            0
        )
        return cls(rows, rows.where("serial = chunk").count(), empty_responses)

    def apply(
        self, func: Callable[[pa.RecordBatch, LookupFunction], pa.Table], schema: str
    ) -> DataFrame:
        """Apply `func` to each chunk's (chunk, serial, text) rows. Lookups must exactly match what `asked` fetched."""

        def process_chunk(texts: pa.Table, responses: pa.Table) -> pa.Table:
            def lookup(table_no: int, hashes: np.ndarray) -> np.ndarray:
                table_responses = responses.filter(
                    pc.field("table_no") == table_no
                ).sort_by("shard")
                return (
                    pc.list_flatten(table_responses["numbers"])
                    .to_numpy()
                    .reshape(len(hashes), -1)
                    .T
                )

            return func(pa.concat_batches(texts.to_batches()), lookup)

        # Chunks have similar processing costs, so derive the task count from the chunk count.
        num_tasks = self._tasks(self.count // CHUNKS_PER_OWNER)
        texts = self.rows.select(
            "chunk", "serial", whole_text("row.text").alias("text")
        )
        texts, responses = (
            df.repartition(num_tasks, "chunk").groupBy("chunk")
            for df in (texts, self.answers)
        )
        return texts.cogroup(responses).applyInArrow(process_chunk, schema)

    def asked(
        self,
        tables: dict[int, HashTableMetadata],
        hash_fn: Callable[[pa.Array, LookupFunction], Iterable[np.ndarray]],
    ) -> Self:
        """Return a copy with responses added for the sorted distinct hashes that `hash_fn` yields for each table."""

        def build_requests(chunk: pa.RecordBatch, lookup: LookupFunction) -> pa.Table:
            table_hashes = zip(tables, hash_fn(chunk["text"], lookup), strict=True)
            return pa.concat_tables(
                _build_lookup_requests(chunk["chunk"][0], i, tables[i].bits, hashes)
                for i, hashes in table_hashes
            )

        responses = as_table(
            self._answers(self.apply(build_requests, _MESSAGES_SCHEMA), tables)
        )
        return replace(self, answers=self.answers.union(responses))

    def _tasks(self, min_tasks: int) -> int:
        return max(min_tasks, self.rows.sparkSession.sparkContext.defaultParallelism)

    def _answers(
        self, requests: DataFrame, tables: dict[int, HashTableMetadata]
    ) -> DataFrame:
        """Resolve lookup requests. Shards on mounted storage are memory-mapped; others are shuffled as binary rows."""
        spark = requests.sparkSession
        shard_dirs = {
            table_no: table.shard_folder(spark) for table_no, table in tables.items()
        }
        mounted_paths = {
            table_no: FileSystem(spark, path).mounted_path(path)
            for table_no, path in shard_dirs.items()
        }
        replica_counts = [
            1 + self.count // (CHUNKS_PER_OWNER << table.bits)
            for table in tables.values()
        ]
        replicas = F.map_from_arrays(F.lit(list(tables)), F.lit(replica_counts))[
            F.col("table_no")
        ]
        shard_dfs = [
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(literal_path(path))
            .selectExpr(
                "bigint(regexp_extract(path, '.*/shard=([0-9]+)/')) AS shard", "content"
            )
            .withColumn("table_no", F.lit(table_no))
            .withColumn("owner", F.explode(F.sequence(F.lit(0), replicas - 1)))
            for table_no, path in shard_dirs.items()
            if not mounted_paths[table_no]
        ]

        def open_shard(first_batch: pa.RecordBatch) -> Shard | None:
            table_no = first_batch["table_no"][0].as_py()
            content = first_batch["content"][0].as_py()
            if mounted_paths[table_no]:
                return mmap_shard(
                    mounted_paths[table_no],
                    first_batch["shard"][0].as_py(),
                    tables[table_no].bits,
                )
            return (
                Shard(_to_anonymous_mmap(content), tables[table_no].bits)
                if content
                else None
            )

        def resolve_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for (table_no, _), shard_batches in groupby(
                _split_by_shard(batches), key=itemgetter(0)
            ):
                for batch_idx, (_, batch) in enumerate(shard_batches):
                    if not batch_idx:
                        shard = open_shard(batch)
                    yield _resolve_lookup_requests(
                        batch.drop_columns("content").drop_null(),
                        shard,
                        tables[table_no].fields,
                    )

        salted = requests.withColumns(
            {
                "content": F.expr("binary(NULL)"),
                "owner": F.pmod(F.xxhash64("chunk"), replicas),
            }
        )
        # Shard file rows have a null chunk, so they sort before the requests.
        return (
            reduce(
                partial(DataFrame.unionByName, allowMissingColumns=True),
                shard_dfs,
                salted,
            )
            .repartition(
                self._tasks(len(tables) * self.count // CHUNKS_PER_OWNER),
                "table_no",
                "shard",
                "owner",
            )
            .drop("owner")
            .sortWithinPartitions("table_no", "shard", "chunk")
            .mapInArrow(resolve_partition, _MESSAGES_SCHEMA)
        )


def _build_lookup_requests(
    chunk: pa.Scalar, table_no: int, shard_bits: int, hashes: np.ndarray
) -> pa.Table:
    shard_ids = assign_shards(hashes, shard_bits).view(np.int64)
    shard_starts = np.flatnonzero(run_start_mask(shard_ids))
    return pa.table(
        {
            "chunk": pa.repeat(chunk, len(shard_starts)),
            "table_no": np.full(len(shard_starts), table_no, np.int32),
            "shard": shard_ids[shard_starts],
            "numbers": to_list_array(
                np.append(shard_starts, len(hashes)), hashes.view(np.int64)
            ),
        }
    )


def _split_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    """Split sorted batches by (table_no, shard)."""
    for batch in iter_chunks(batches):
        table_nos = batch["table_no"].to_numpy()
        shard_ids = batch["shard"].to_numpy()
        for shard_slice in run_slices(table_nos.astype(np.int64) << 32 | shard_ids):
            yield (
                int(table_nos[shard_slice.start]),
                int(shard_ids[shard_slice.start]),
            ), batch[shard_slice]


def _resolve_lookup_requests(
    requests: pa.RecordBatch, shard: Shard | None, fields: int
) -> pa.RecordBatch:
    hashes, offsets = unpack_list_array(requests["numbers"])
    values = np.zeros((len(hashes), fields), np.int64)
    if shard:
        values[:] = shard.lookup(hashes.view(np.uint64)).T
    return requests.drop_columns("numbers").append_column(
        "numbers", to_list_array(fields * offsets, values.ravel())
    )


def _to_anonymous_mmap(content: bytes) -> mmap.mmap:
    mapping = mmap.mmap(-1, len(content))
    mapping[:] = content
    return mapping

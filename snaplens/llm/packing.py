"""Order-preserving packing of documents into training sequences.

Documents are concatenated into one token stream, which is split into sequences by dynamic programming. The cost of a
sequence is its padding, plus a penalty if it ends inside a document: small at a sentence boundary, large anywhere else.
Sequences whose length is a power of two are not padded. The stream is divided into *runs* of a few megabytes, each
solved exactly by a single task, so the result does not depend on how the input is partitioned.
"""

from bisect import bisect_left
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplens.llm.arrays import (
    to_byte_array,
    counts_to_offsets,
    concat_ranges,
    run_slices,
)
from snaplens.llm.batches import release_memory, whole_text
from snaplens.llm.tokenizing import WordTokenizer
from snaplens.operators.lookup import LookupTable
from snaplens.operators.ordered import running_sum

_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
    "sequence_tokens bigint, ids binary"
)
# Documents are assigned to runs in blocks of 2^8 consecutive ids.
_BLOCK_BITS = 8
# A sequence_id stores its index within the run in this many low bits, and the run number in the high bits.
_SEQUENCE_BITS = 32
# Each task processes several runs to get more reuse from the tokenizer's word cache.
_RUNS_PER_TASK = 12
# Huge documents can push a run past this multiple of its target size. It is then solved in chunks to bound task memory.
_MAX_RUN_SIZE_FACTOR = 2


@dataclass(frozen=True)
class PackingSettings:
    """Sequence length, end-of-document token id, and cut penalties (measured in padding tokens).

    Within a sentence, a cut is allowed every `forced_step` tokens. A shorter sequence whose length is a power of two
    needs no padding and costs at most `short_penalty`, which discourages fragmentation into tiny sequences. Each run
    holds about `run_bytes` of text, and sequences never cross run boundaries.
    """

    capacity: int = 4096
    end_id: int = 2
    sentence_penalty: int = 24
    forced_penalty: int = 160
    forced_step: int = 64
    run_bytes: int = 6 << 20
    short_penalty: int = 512


def _unpadded_lengths(positions: list[int], capacity: int) -> list[int]:
    """Return, for each position, a bitmask of its power-of-two distances (below `capacity`) to earlier positions."""
    position_array = np.array(positions)
    length_masks = np.zeros(len(positions), np.int64)
    for exponent in range((capacity - 1).bit_length()):
        length_masks[
            np.isin(position_array - 2**exponent, position_array, kind="table")
        ] += (2**exponent)
    return length_masks.tolist()


def choose_cuts(
    positions: list[int],
    penalties: list[int],
    capacity: int,
    short_penalty: int = PackingSettings.short_penalty,
) -> list[int]:
    """Return the minimum-cost cuts from the first position to the last, at most `capacity` apart.

    A sequence from cut i to cut j costs `capacity - (positions[j] - positions[i]) + penalties[j]`. The best i in range
    therefore minimizes cost plus position, a sliding-window minimum tracked with a monotonic queue. The few i at a
    power-of-two distance from j are also tried, with `short_penalty` in place of the padding.
    """
    predecessors = [0] * len(positions)
    costs = [0] * len(positions)
    queue = deque([(positions[0], 0)])
    length_masks = _unpadded_lengths(positions, capacity)
    for cut in range(1, len(positions)):
        while positions[queue[0][1]] < positions[cut] - capacity:
            queue.popleft()
        window_min, predecessors[cut] = queue[0]
        cost = window_min + capacity - positions[cut]
        length_mask = length_masks[cut]
        while length_mask:
            length = 2 ** (length_mask.bit_length() - 1)
            length_mask -= length
            start_cut = bisect_left(
                positions, positions[cut] - length, max(cut - length, 0), cut
            )
            if costs[start_cut] + short_penalty < cost:
                cost, predecessors[cut] = costs[start_cut] + short_penalty, start_cut
        costs[cut] = cost + penalties[cut]
        cost_plus_position = costs[cut] + positions[cut]
        while queue and queue[-1][0] >= cost_plus_position:
            queue.pop()
        queue.append((cost_plus_position, cut))

    cuts = [len(positions) - 1]
    while cuts[-1]:
        cuts.append(predecessors[cuts[-1]])
    return [positions[cut] for cut in reversed(cuts)]


def pack_documents(
    docs: DataFrame,
    tokenizer: WordTokenizer,
    settings: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Pack documents into sequences and return one row per *piece*, the part of a document within one sequence.

    Each piece has a doc_id, its token offset in the document (`start`), its `length`, `doc_tokens`, the `sequence_id`,
    its `offset` in the sequence, `sequence_tokens`, and its token `ids` as little-endian 32-bit integers. Sequence ids
    increase with doc_id but are not consecutive.

    All rows are packed, including duplicates. Rows with the same id are ordered by text, and rows with a null id use
    their text hash as the sort key. A null or empty text yields only the end token, and a long text spans as many
    sequences as needed. Empty input yields no pieces. Other columns are ignored, regardless of their names.
    """
    keyed_docs = (
        docs.select(F.col("doc_id").cast("bigint"), whole_text("text").alias("text"))
        .withColumn("place", F.coalesce("doc_id", F.xxhash64("text")))
        .withColumn("block", F.shiftright("place", _BLOCK_BITS))
    )
    block_sizes = keyed_docs.groupBy("block").agg(
        F.sum(F.octet_length("text") + 1).alias("bytes"), F.count("*").alias("rows")
    )
    cumulative_sizes = running_sum(block_sizes, [], ["block"], "bytes", "reached")
    run_lookup = LookupTable.of(
        cumulative_sizes.selectExpr(
            "block", "rows", f"(reached - bytes) DIV {settings.run_bytes:d} AS run"
        )
    )
    run_count = (run_lookup.table.agg(F.max("run")).first()[0] or 0) + 1
    num_partitions = max(
        run_count // _RUNS_PER_TASK,
        min(run_count, docs.sparkSession.sparkContext.defaultParallelism),
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Copy the tokenizer so that its word cache is scoped to this task.
        yield from _pack_runs(batches, replace(tokenizer), settings)
        release_memory()

    return (
        run_lookup.attach(keyed_docs, ["block"], load=F.col("rows"))
        .repartitionById(num_partitions, (F.col("run") % num_partitions).cast("int"))
        .sortWithinPartitions("run", "place", "text")
        .select("run", "doc_id", "text")
        .mapInArrow(pack_partition, _PIECES_SCHEMA)
    )


def _pack_runs(
    batches: Iterator[pa.RecordBatch],
    tokenizer: WordTokenizer,
    settings: PackingSettings,
) -> Iterator[pa.RecordBatch]:
    next_sequence_id = 0
    for (run, _), parts in groupby(
        _split_by_run(batches, _MAX_RUN_SIZE_FACTOR * settings.run_bytes),
        key=itemgetter(0),
    ):
        first_sequence_id = max(next_sequence_id, run << _SEQUENCE_BITS)
        pieces = _build_pieces(
            pa.concat_batches([part for _, part in parts]),
            first_sequence_id,
            tokenizer,
            settings,
        )
        next_sequence_id = pieces["sequence_id"][-1].as_py() + 1
        yield pieces


def _split_by_run(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    """Split sorted batches by (run, chunk index). A run has multiple chunks only if it exceeds `chunk_bytes`."""
    last_run, bytes_seen = None, 0
    for batch in batches:
        for rows in (batch[part] for part in run_slices(batch["run"].to_numpy())):
            run = rows["run"][0].as_py()
            byte_offsets = counts_to_offsets(
                pc.binary_length(rows["text"]).to_numpy() + 1
            ) + (bytes_seen if run == last_run else 0)
            for part in run_slices(byte_offsets[:-1] // chunk_bytes):
                yield (run, byte_offsets[part.start] // chunk_bytes), rows[part]
            last_run, bytes_seen = run, byte_offsets[-1]


def find_candidate_cuts(
    doc_bounds: np.ndarray, sentence_bounds: np.ndarray, settings: PackingSettings
) -> tuple[list[int], list[int]]:
    """Return the candidate cut positions and their penalties, given the document and sentence boundaries."""
    natural_cuts = np.union1d(doc_bounds, sentence_bounds)
    step = min(settings.forced_step, settings.capacity)
    forced_counts = (np.diff(natural_cuts) - 1) // step
    forced_cuts = np.repeat(natural_cuts[:-1], forced_counts) + step * concat_ranges(
        1, forced_counts
    )
    cuts_by_kind = [doc_bounds, sentence_bounds, forced_cuts]
    penalties = np.repeat(
        [0, settings.sentence_penalty, settings.forced_penalty],
        list(map(len, cuts_by_kind)),
    )
    positions, first_indices = np.unique(
        np.concatenate(cuts_by_kind), return_index=True
    )
    return positions.tolist(), penalties[first_indices].tolist()


def _build_pieces(
    batch: pa.RecordBatch,
    first_sequence_id: int,
    tokenizer: WordTokenizer,
    settings: PackingSettings,
) -> pa.RecordBatch:
    token_ids, doc_bounds, sentence_bounds = tokenizer.encode(
        batch["text"], settings.end_id
    )
    positions, penalties = find_candidate_cuts(doc_bounds, sentence_bounds, settings)
    cuts = np.array(
        choose_cuts(positions, penalties, settings.capacity, settings.short_penalty)
    )
    piece_bounds = np.union1d(doc_bounds, cuts)
    doc_index, sequence_index = (
        np.searchsorted(bounds, piece_bounds[:-1], "right") - 1
        for bounds in (doc_bounds, cuts)
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_index),
            "start": piece_bounds[:-1] - doc_bounds[doc_index],
            "length": np.diff(piece_bounds),
            "doc_tokens": np.diff(doc_bounds)[doc_index],
            "sequence_id": first_sequence_id + sequence_index,
            "offset": piece_bounds[:-1] - cuts[sequence_index],
            "sequence_tokens": np.diff(cuts)[sequence_index],
            "ids": to_byte_array(
                4 * piece_bounds, token_ids.astype("<u4"), pa.binary()
            ),
        }
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = PackingSettings.capacity
) -> DataFrame:
    """Concatenate pieces into one row per sequence: sequence_id, unpadded length (`tokens`), and `ids` in the same format.

    Sequences are padded to `capacity` with id 0, except those with a power-of-two length, which can be batched as is.
    """
    concat_sql = "aggregate(array_sort(collect_list((offset, ids))), X'', (ids, piece) -> concat(ids, piece.ids))"
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"), F.expr(f"{concat_sql} AS ids")
    )
    return sequences.withColumn(
        "ids",
        F.expr(f"if(bit_count(tokens) = 1, ids, rpad(ids, {4 * capacity:d}, X'00'))"),
    )

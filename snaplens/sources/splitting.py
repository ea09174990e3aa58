"""Decode a large CSV or TSV file in parallel, even when its quoted fields contain line breaks.

The file is split into *chunks* at line boundaries. A chunk may start inside or outside a quoted field, so it is
scanned under both assumptions. A prefix scan over the results then resolves each chunk's actual quote state and first
record number. Leading bytes that continue a record are moved to the chunk where that record began, and each chunk gets
a copy of the header so it can be decoded as a standalone file. Rows and row numbers match those of a sequential read.
"""

import codecs
import csv
import io
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, count, groupby
from typing import IO, Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from snaplens.operators.lookup import LookupTable
from snaplens.sources.decoding import (
    BLOCK_SCHEMA,
    NULL_MARKERS,
    SEPARATORS,
    decode_batches,
)
from snaplens.sources.scratch import as_table, store
from snaplens.sources.tables import literal_path

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PIECE_BYTES = 2 << 20
# SQL expression that derives file_id from the file path in any Spark file scan.
FILE_ID = "xxhash64(_metadata.file_path) AS file_id"

# Splitting strips the file's BOM. Prepending a new one stops the decoder from stripping a second BOM, which would be
# part of the header.
_UTF8_BOM = "X'EFBBBF'"
_FILE_COLUMNS = ["file_id", "file_format", "file_rows"]
_CHUNK_KEY = ["file_id", "split", "serial"]
_CHUNK_SCAN_TYPE = pa.struct(
    {"first_end": pa.int64(), "records": pa.int64(), "ends_inside": pa.bool_()}
)
_CHUNK_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "file_format": pa.string(),
        "split": pa.int64(),
        "serial": pa.int64(),
    }
    | {
        "content": pa.binary(),
        "opening": pa.binary(),
        "is_text": pa.bool_(),
        "outside": _CHUNK_SCAN_TYPE,
        "inside": _CHUNK_SCAN_TYPE,
    }
)


def scan_chunk(chunk: bytes, separator: str, inside: bool) -> dict[str, Any]:
    """Return where a chunk's first record ends, how many records start in it, and whether it ends inside quotes."""
    csv.field_size_limit(2**31 - 1)
    lines = io.StringIO(chunk.decode("latin-1"), newline="").readlines()
    # The appended empty line becomes part of a record only if a quoted field is still open.
    reader = csv.reader(chain(['"'] * inside, lines, ["\n"]), delimiter=separator)
    ends = [reader.line_num - inside for record in reader if record]
    first_end = sum(map(len, lines[: min(ends, default=0)]))
    return {
        "first_end": first_end,
        "records": len(ends) - inside,
        "ends_inside": max(ends, default=0) > len(lines),
    }


def _scan_chunks(
    file_id: int, file_format: str, split: int, chunks: Iterable[bytes]
) -> Iterator[pa.RecordBatch]:
    for chunk_index, chunk in enumerate(chunks):
        outside, inside = (
            scan_chunk(chunk, SEPARATORS[file_format], in_quotes)
            for in_quotes in (False, True)
        )
        metadata = {
            "file_id": file_id,
            "file_format": file_format,
            "split": split,
            "serial": chunk_index,
        }
        is_utf8 = chunk.decode(errors="ignore").encode() == chunk
        content = {
            "content": chunk,
            "opening": chunk[: outside["first_end"]],
            "is_text": is_utf8,
        }
        yield pa.RecordBatch.from_pylist(
            [{**metadata, **content, "outside": outside, "inside": inside}],
            _CHUNK_SCHEMA,
        )


def split_streams(
    files: DataFrame, column: str, open_file: Callable[[Any], IO[bytes]]
) -> DataFrame:
    """Split files into chunks, calling `open_file` on each value of `column`. Requires file_id and file_format."""

    def read_chunks(stream: IO[bytes]) -> Iterator[bytes]:
        for chunk_index in count():
            if not (chunk := stream.read(PIECE_BYTES) + stream.readline()):
                return
            yield chunk if chunk_index else chunk.removeprefix(codecs.BOM_UTF8)

    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_id, file_format, source in zip(*batch.columns, strict=True):
                with open_file(source.as_py()) as stream:
                    yield from _scan_chunks(
                        file_id.as_py(), file_format.as_py(), 0, read_chunks(stream)
                    )

    return files.select("file_id", "file_format", column).mapInArrow(
        split_files, from_arrow_schema(_CHUNK_SCHEMA)
    )


def split_folder_files(
    spark: SparkSession, folder: str, recursive: bool = False
) -> DataFrame:
    """Split a folder's CSV and TSV files into chunks tagged with `FILE_ID`. Each task reads a byte range of a file."""

    def concat_lines(batch: pa.RecordBatch) -> Iterator[tuple]:
        file_id, _, split, lines = batch.columns
        chunk_keys = np.array(
            [
                file_id,
                split,
                np.cumsum(pc.binary_length(lines), dtype=np.int64) // PIECE_BYTES,
            ]
        )
        offsets = np.flatnonzero(np.append(True, np.diff(chunk_keys).any(axis=0)))
        chunks = pc.binary_join(
            pa.ListArray.from_arrays([*offsets, len(lines)], lines),
            pa.scalar(b"", lines.type),
        )
        return zip(
            *batch.select([0, 1, 2]).take(offsets).to_pydict().values(),
            chunks.to_pylist(),
            strict=True,
        )

    def build_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split_key, rows in groupby(
            chain.from_iterable(map(concat_lines, batches)), key=lambda row: row[:-1]
        ):
            yield from _scan_chunks(*split_key, (row[-1] for row in rows))

    options = {
        "lineSep": "\n",
        "pathGlobFilter": "*.[cCtT][sS][vV]",
        "recursiveFileLookup": recursive,
    }
    lines = spark.read.text(literal_path(folder), **options).selectExpr(
        FILE_ID,
        "lower(right(_metadata.file_name, 3)) AS kind",
        "_metadata.file_block_start",
        "binary(value) || X'0A'",
    )
    return lines.mapInArrow(build_chunks, from_arrow_schema(_CHUNK_SCHEMA))


def _resolve_quote_states(scans: DataFrame) -> DataFrame:
    """Compute each chunk's `lead` (bytes continuing an earlier record) and record range [first_record, next_record).

    A chunk either sets the quote state unconditionally, preserves it, or flips it. The state after a chunk is therefore
    the last state set, inverted once for each flip since. The window holds only one narrow row per chunk.
    """
    window = "OVER (PARTITION BY file_id ORDER BY split, serial)"
    base_state = "if(outside.ends_inside = inside.ends_inside, inside.ends_inside <> is_flipped, NULL)"
    return (
        scans.selectExpr(
            "*",
            f"count_if(outside.ends_inside > inside.ends_inside) {window} % 2 = 1 AS is_flipped",
        )
        .selectExpr(
            "*",
            f"(last({base_state}, true) {window} IS TRUE) <> is_flipped AS ends_inside",
        )
        .selectExpr("*", f"lag(ends_inside) {window} IS TRUE AS starts_inside")
        .selectExpr(
            "*", "if(starts_inside, inside.records, outside.records) AS records"
        )
        .selectExpr("*", f"sum(records) {window} AS next_record")
        .selectExpr(
            *_CHUNK_KEY,
            "file_format",
            "if(starts_inside, int(inside.first_end), 0) AS lead",
            "next_record - records AS first_record",
            "next_record",
            "if(next_record = records AND records > 0, opening, NULL) AS header_start",
            "sum(records) OVER (PARTITION BY file_id) - 1 AS file_rows",
            "every(is_text) OVER (PARTITION BY file_id) AS is_text",
        )
    )


def decode_chunks(
    chunks: DataFrame, header_only: bool = False, missing: frozenset[str] = NULL_MARKERS
) -> DataFrame:
    """Decode chunks into file_id and `BLOCK_SCHEMA` columns. Non-UTF-8 or headerless files get a null header.

    With `header_only`, each file produces one block with no rows.
    """
    # Write one row group per chunk, so chunks produced by a single task can be read back in parallel.
    parquet_options = {
        "parquet.block.size": str(PIECE_BYTES),
        "parquet.page.size.row.check.min": "1",
    }
    stored, _ = store(chunks, parquet_options | {"parquet.enable.dictionary": "false"})
    plan = as_table(_resolve_quote_states(stored))
    is_valid = F.expr("is_text AND file_rows >= 0")
    aligned_chunks = _align_chunks_to_records(
        stored.select(*_CHUNK_KEY, "content"), plan.where(is_valid), header_only
    )
    schema = f"{aligned_chunks.drop('file_bytes').schema.toDDL()}, {BLOCK_SCHEMA}"
    blocks = (
        aligned_chunks.mapInArrow(
            lambda batches: decode_batches(batches, missing=missing), schema
        )
        .where(F.expr("row_count > 0 OR file_rows = 0") | header_only)
        .selectExpr(
            "file_id",
            "header",
            "file_rows AS row_count",
            "rows_before + first_row_no AS first_row_no",
            "rows",
        )
    )
    corrupt_files = plan.where(~is_valid).select("file_id").distinct()
    return blocks.union(
        corrupt_files.selectExpr("file_id", "NULL", "NULL", "0L", "array()")
    )


def _align_chunks_to_records(
    contents: DataFrame, plan: DataFrame, header_only: bool
) -> DataFrame:
    """Build each chunk's file_bytes (the header plus the full records starting in it) and its rows_before offset."""
    continuations = LookupTable.of(
        plan.where("lead > 0").selectExpr(
            *_CHUNK_KEY, "lead", "first_record AS next_record"
        )
    )
    tail = F.expr(
        "listagg(substring(content, 1, lead)) WITHIN GROUP (ORDER BY split, serial) AS tail"
    )
    tails = as_table(
        continuations.attach(contents, _CHUNK_KEY)
        .groupBy("file_id", "next_record")
        .agg(tail)
    )
    headers = (
        plan.where("header_start IS NOT NULL")
        .join(tails.where("next_record = 1"), "file_id", "left")
        .selectExpr(
            *_FILE_COLUMNS,
            f"{_UTF8_BOM} || header_start || coalesce(tail, X'') AS file_bytes",
        )
    )
    if header_only:
        return headers.selectExpr("*", "0L AS rows_before")
    ranges = plan.where("next_record > first_record").join(
        tails, ["file_id", "next_record"], "left"
    )
    chunks = LookupTable.of(
        ranges.select(*_CHUNK_KEY, "lead", "first_record", "tail")
    ).attach(contents, _CHUNK_KEY)
    bytes_expr = f"if(first_record = 0, {_UTF8_BOM}, file_bytes) || substring(content, lead + 1) || coalesce(tail, X'')"
    with_headers = LookupTable.of(headers).attach(chunks, ["file_id"])
    return with_headers.selectExpr(
        *_FILE_COLUMNS,
        f"{bytes_expr} AS file_bytes",
        "greatest(first_record - 1, 0) AS rows_before",
    )

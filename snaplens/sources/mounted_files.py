"""Executor-side helpers to write, find and read CSV table folders on a mounted file system.

This module has no dependencies on the rest of the package, so Spark can ship it to the executors with the job.
"""

import csv
import os
import sys
import uuid
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PART_FILE_NAME = "part-00000.csv"


def write_batches(
    batches: Iterator[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    """Write the `text` of consecutive rows with the same `folder` to one part file, and yield the count as `files`.

    Each file is staged and then renamed atomically, so a killed or retried task leaves no partial table.
    """
    rows = (
        row
        for batch in batches
        for row in zip(batch["folder"].to_pylist(), batch["text"], strict=True)
    )
    staging_dir = f"{root}/_writing-{uuid.uuid4().hex}"
    file_count = 0
    os.makedirs(staging_dir)
    for folder, folder_rows in groupby(rows, itemgetter(0)):
        with open(f"{staging_dir}/_{_PART_FILE_NAME}", "wb") as file:
            file.writelines(text.as_py() for _, text in folder_rows)
        os.makedirs(folder, exist_ok=True)
        os.replace(file.name, f"{folder}/{_PART_FILE_NAME}")
        file_count += 1
    os.rmdir(staging_dir)
    yield pa.record_batch({"files": [file_count]})


def _parts(folder: str | None) -> list[str]:
    """List a table's part files, skipping hidden and empty files as Spark's readers do."""
    try:
        entries = list(os.scandir(folder)) if folder else []
    except (FileNotFoundError, NotADirectoryError):
        return []
    return [
        entry.path
        for entry in entries
        if entry.name[0] not in "._" and entry.is_file() and entry.stat().st_size
    ]


def find_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Filter to rows whose `folder` contains a table, and drop that column."""
    for batch in batches:
        table_exists = [bool(_parts(folder)) for folder in batch["folder"].to_pylist()]
        yield batch.drop_columns("folder").filter(pa.array(table_exists, pa.bool_()))


def _count_rows_and_cells(folder: str | None) -> tuple[int, int]:
    row_count = cell_count = 0
    for path in _parts(folder):
        with open(path, encoding="utf-8", errors="replace", newline="") as file:
            for record in islice(filter(None, csv.reader(file)), 1, None):
                row_count += 1
                cell_count += len(record) - record.count("")
    return row_count, cell_count


def measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the `folder` column with the row_count and filled_cells (non-empty cell count) of its table."""
    csv.field_size_limit(2**31 - 1)
    for batch in batches:
        counts = [
            _count_rows_and_cells(folder) for folder in batch["folder"].to_pylist()
        ]
        yield (
            batch.drop_columns("folder")
            .append_column(
                "row_count",
                pa.array([row_count for row_count, _ in counts], pa.int64()),
            )
            .append_column(
                "filled_cells",
                pa.array([cell_count for _, cell_count in counts], pa.int64()),
            )
        )

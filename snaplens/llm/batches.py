"""Helpers for running vectorised functions on text columns in size-bounded chunks.

Texts are never split across chunks, so task memory scales with the larger of the chunk size and the longest text.
"""

import ctypes
import platform
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplens.llm.arrays import counts_to_offsets, run_slices

CHUNK_BYTES = 2 << 20


def whole_text(text: Column | str) -> Column:
    """Normalise a text column for use by operators: replace nulls with empty strings and invalid UTF-8 with U+FFFD."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def release_memory() -> None:
    """Release unused memory to the OS. Python workers are reused and would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about `limit` bytes of string and list data, assuming 8 bytes per list element."""
    for batch in batches:
        row_sizes = np.ones(batch.num_rows, np.int64)
        for column in batch.columns:
            if pa.types.is_list(column.type):
                row_sizes += 8 * pc.list_value_length(column).fill_null(
                    0
                ).to_numpy().astype(np.int64)
            elif column.type in (pa.string(), pa.large_string()):
                row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        for chunk_slice in run_slices(counts_to_offsets(row_sizes)[:-1] // limit):
            yield batch[chunk_slice]
    release_memory()


def apply_chunked_udf(
    function: Callable[..., pa.Array],
    return_type: str,
    *inputs: Column,
    limit: int = CHUNK_BYTES,
) -> Column:
    """Apply `function` to chunks of the input columns as an Arrow UDF. Each task gets its own copy of `function`."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_chunks(map(pa.RecordBatch.from_struct_array, batches), limit):
            yield function(*chunk.columns)

    input_struct = F.struct(
        *[column.alias(f"input_{index}") for index, column in enumerate(inputs)]
    )
    # Marked nondeterministic only to stop Spark from inlining the UDF into a downstream filter and evaluating it twice.
    return F.arrow_udf(process_batches, return_type).asNondeterministic()(input_struct)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine named arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def flatten_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns with the same names."""
    field_names = df.select(struct).schema[0].dataType.names
    temp_col = field_names[0]
    return df.withColumn(temp_col, struct).withColumns(
        {name: F.col(temp_col)[name] for name in field_names}
    )

"""Decode the latest version of each file in a raw_files table (see `tables.SCHEMAS`) into rows.

Files are decoded into *blocks*. Each block has its file's metadata columns, the `header`, the file's `row_count`, and
up to a few hundred `rows` starting at `first_row_no`. Values derived from the header can therefore be computed once
per block, without joining headers to rows. An unreadable file has a null header and row_count.
"""

import io

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplens.functions.file_names import edition_key, list_label, stem, suffix
from snaplens.operators.lookup import LookupTable
from snaplens.operators.ordered import number_rows
from snaplens.sources.decoding import BLOCK_SCHEMA, decode_batches, stream_batches
from snaplens.sources.scratch import Scratch, as_table
from snaplens.sources.splitting import split_streams, decode_chunks

READABLE_FORMATS = ("csv", "tsv", "xlsx")
# Legacy workbooks are recognised as list files, so that they can be reported, but they are not read.
SOURCE_FORMATS = (*READABLE_FORMATS, "xls")

# Maximum file size for which a task holds all decoded rows in memory.
WHOLE_FILE_BYTES = 4 << 20
# Above this many input splits per core, the scan is balanced enough without repartitioning.
_SPLITS_PER_CORE = 2


def get_latest_versions(raw_files: DataFrame) -> DataFrame:
    """Return the latest version of each file per feed, with its version_count. Skip hidden and non-list files."""
    versions = raw_files.withColumn("file_format", suffix("file_name")).where(
        f"file_format IN {SOURCE_FORMATS} AND NOT startswith(file_name, '.')"
    )
    other_columns = [
        column
        for column in raw_files.columns
        if column not in ("feed_id", "file_name", "file_bytes")
    ]
    struct_fields = ", ".join(dict.fromkeys(["modified_at", "file_id", *other_columns]))
    return (
        versions.groupBy("feed_id", "file_name", "file_format")
        .agg(
            F.expr(f"max(({struct_fields})) AS newest"),
            F.expr("count(*) AS version_count"),
        )
        .selectExpr("feed_id", "file_name", "file_format", "newest.*", "version_count")
    )


def with_source_csv(files: DataFrame) -> DataFrame:
    """Add each file's stem and source_csv, its format-independent edition name."""
    return files.withColumn("stem", stem("file_name")).selectExpr(
        "*", "stem || '.csv' AS source_csv"
    )


def get_source_files(raw_files: DataFrame) -> DataFrame:
    """Return `get_latest_versions` with stem, source_csv and a flag for duplicate stems within a feed."""
    # Files with the same stem differ only in their suffix, so each window partition has only a few rows.
    shares_stem_expr = "count(*) OVER (PARTITION BY feed_id, stem) > 1 AS shares_stem"
    return with_source_csv(get_latest_versions(raw_files)).selectExpr(
        "*", shares_stem_expr
    )


def catalog(raw_files: DataFrame) -> DataFrame:
    """Return `get_source_files` with size, edition and sequence number within the feed. No file is decoded."""
    with_size = raw_files.selectExpr("*", "bigint(length(file_bytes)) AS size_bytes")
    files = (
        get_source_files(with_size)
        .drop("shares_stem", "modified_at")
        .withColumn("list_edition", edition_key("stem"))
    )
    numbered = number_rows(
        files, ["feed_id"], ["list_edition", "source_csv", "file_name"]
    )
    return numbered.withColumn("source_list", list_label("file_name")).selectExpr(
        "file_id",
        "feed_id",
        "file_name",
        "file_format",
        "size_bytes",
        "version_count",
        "list_edition",
        "source_list",
        "int(place) AS edition_seq",
    )


def _with_contents(files: DataFrame, raw_files: DataFrame) -> DataFrame:
    contents = raw_files.select("file_id", "file_bytes")
    parallelism = raw_files.sparkSession.sparkContext.defaultParallelism
    if contents.rdd.getNumPartitions() > _SPLITS_PER_CORE * parallelism:
        # Materialize the file list so Spark knows its size. If it can be broadcast, the contents are never shuffled.
        return contents.join(as_table(files), "file_id")
    # Decoding costs far more per byte than shuffling, so repartition a small table evenly first.
    return contents.repartition(parallelism, "file_id").join(
        files.hint("shuffle_hash"), "file_id"
    )


def decode(
    raw_files: DataFrame,
    files: DataFrame,
    only_if: Column | None = None,
    header_only: bool = False,
) -> DataFrame:
    """Decode the selected `files`, which must have file_id and file_format columns, into blocks.

    Files that have an unsupported format or fail `only_if` are not opened and get a null header. With `header_only`,
    each file produces one block with no rows and a null row_count. File size does not affect the result, but large
    delimited files are split across tasks, and each large workbook is streamed through a single task.
    """
    should_decode = F.expr(f"file_format IN {READABLE_FORMATS}")
    if only_if is not None:
        should_decode &= only_if
    selected = _with_contents(files, raw_files).withColumn(
        "file_bytes", F.when(should_decode, F.col("file_bytes"))
    )
    is_large = F.expr(f"(length(file_bytes) > {WHOLE_FILE_BYTES}) IS TRUE")

    def decode_small_files(small_files: DataFrame) -> DataFrame:
        schema = f"{small_files.drop('file_bytes').schema.toDDL()}, {BLOCK_SCHEMA}"
        return small_files.mapInArrow(
            lambda batches: decode_batches(batches, header_only), schema
        )

    if not raw_files.where(is_large).count():
        return decode_small_files(selected)
    with Scratch() as scratch:
        blocks = LookupTable.of(files).attach(
            _decode_large_files(selected.where(is_large), header_only), ["file_id"]
        )
        if header_only:
            cleared_columns = {
                "row_count": F.expr("bigint(NULL)"),
                "rows": F.slice("rows", 1, 0),
            }
            blocks = blocks.where("first_row_no = 0").withColumns(cleared_columns)
        return decode_small_files(selected.where(~is_large)).unionByName(
            scratch.keep(blocks)
        )


def _decode_large_files(files: DataFrame, header_only: bool) -> DataFrame:
    """Decode large files into blocks with a file_id. Keep a workbook's blocks only if its trailer marks it valid."""
    chunks = split_streams(
        files.where("file_format <> 'xlsx'"), "file_bytes", io.BytesIO
    )
    workbooks = files.where("file_format = 'xlsx'").select(
        "file_id", "file_format", "file_bytes"
    )
    streamed = as_table(
        workbooks.mapInArrow(
            stream_batches, f"file_id bigint, file_format string, {BLOCK_SCHEMA}"
        )
    )
    trailers = streamed.where("first_row_no IS NULL")
    valid_workbooks = LookupTable.of(
        trailers.where("row_count > 0").select("file_id", "row_count")
    )
    return (
        valid_workbooks.attach(
            streamed.where("first_row_no IS NOT NULL").drop("row_count"), ["file_id"]
        )
        .unionByName(
            trailers.where("(row_count > 0) IS NOT TRUE").fillna(0, ["first_row_no"])
        )
        .drop("file_format")
        .unionByName(decode_chunks(chunks, header_only))
    )


def decode_valid_blocks(raw_files: DataFrame, header_only: bool = False) -> DataFrame:
    """Return the blocks of readable source files whose stem, and therefore source_csv, is unique within the feed."""
    files = get_source_files(raw_files).where("NOT shares_stem")
    files = files.select(
        "file_id", "feed_id", "source_csv", "file_format", "modified_at"
    )
    return decode(raw_files, files, header_only=header_only).where("header IS NOT NULL")


def get_file_headers(blocks: DataFrame) -> DataFrame:
    """Return one row per file, with its header but without its data rows."""
    return blocks.where("first_row_no = 0").drop("first_row_no", "rows")


def file_rows(blocks: DataFrame) -> DataFrame:
    """Explode blocks into data rows, each with a zero-based row_no and its `cells` in header order."""
    rows = blocks.selectExpr("*", "posexplode(rows) AS (_offset, cells)")
    return rows.selectExpr(
        "* EXCEPT (rows, first_row_no, _offset)", "first_row_no + _offset AS row_no"
    )


def explode_records(blocks: DataFrame) -> DataFrame:
    """Explode blocks into records with `cells` and a record_no. The header is record 0 and data rows start at 1."""
    records = blocks.selectExpr(
        "*", "posexplode(array_prepend(rows, header)) AS (_offset, cells)"
    )
    numbered = records.withColumn("record_no", F.expr("first_row_no + _offset"))
    return numbered.where("first_row_no = 0 OR _offset > 0").drop(
        "header", "rows", "first_row_no", "_offset"
    )


def scan_cells(raw_files: DataFrame, *formats: str) -> DataFrame:
    """Return every cell, with its position and header, from the latest version of each readable file in `formats`."""
    selected = raw_files.where(suffix("file_name").isin(*formats))
    blocks = decode(
        selected, get_latest_versions(selected).select("file_id", "file_format")
    )
    cells = file_rows(blocks).selectExpr("*", "posexplode(cells) AS (column_no, cell)")
    return cells.selectExpr(
        "file_id", "row_no", "column_no", "header[column_no] AS header", "cell"
    )

"""Read list files directly from folders. Files are opened only on executors, and dotfiles are skipped.

Spark's readers also skip names that start with an underscore, so tasks open those through Arrow's file systems.
"""

import io
import sys
from collections.abc import Iterable, Mapping
from functools import partial
from typing import IO

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplens.errors import MissingInputError, format_file_list
from snaplens.functions.file_names import suffix
from snaplens.operators.layouts import blocks_to_listings, with_present_columns
from snaplens.operators.lookup import LookupTable
from snaplens.panel import Panel
from snaplens.session import run_concurrently
from snaplens.sources.decoding import SEPARATORS
from snaplens.sources.file_system import FileSystem
from snaplens.sources.raw_files import SOURCE_FORMATS, get_file_headers, with_source_csv
from snaplens.sources.scratch import Scratch, materialize
from snaplens.sources.splitting import (
    FILE_ID,
    split_folder_files,
    split_streams,
    decode_chunks,
)
from snaplens.sources.tables import SCHEMAS, literal_path

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _open_input_stream(address: str) -> IO[bytes]:
    filesystem, path = fs.FileSystem.from_uri(address)
    return io.BufferedReader(filesystem.open_input_stream(path, compression=None))


def _read_contents(addresses: pa.Array) -> pa.Array:
    def read_bytes(address: str) -> bytes:
        with _open_input_stream(address) as stream:
            return stream.read()

    return pa.array(map(read_bytes, addresses.to_pylist()), pa.binary())


def _scan_folders(spark: SparkSession, folders: Iterable[str]) -> DataFrame:
    """Load the list files of all folders in one scan. `address` is set only for files that Spark's readers skip."""
    patterns = list(map(literal_path, folders))
    files = spark.read.load(patterns, "binaryFile").selectExpr(
        "path",
        "string(NULL) AS address",
        "unix_millis(modificationTime) AS millis",
        FILE_ID,
        "content AS file_bytes",
    )
    glob_calls = [
        partial(FileSystem(spark, pattern).matching_files, f"{pattern}/_*")
        for pattern in patterns
    ]
    # Spark does not skip names containing an equals sign, because it treats them as partitions.
    if skipped := [
        file
        for matches in run_concurrently(spark, glob_calls)
        for file in matches
        if "=" not in file.name
    ]:
        listed = spark.createDataFrame(
            skipped, "name string, path string, address string, millis bigint"
        ).drop("name")
        files = files.union(
            listed.select(
                "*",
                F.xxhash64("address"),
                F.arrow_udf(_read_contents, "binary")("address"),
            )
        )
    enriched = files.selectExpr(
        "* EXCEPT (path, millis)",
        "substring_index(path, '/', -1) AS file_name",
        "left(path, length(path) - length(file_name) - 1) AS folder",
        "timestampadd(MILLISECOND, millis, TIMESTAMP_NTZ '1970-01-01') AS modified_at",
    )
    return enriched.withColumn("file_format", suffix("file_name")).where(
        F.col("file_format").isin(*SOURCE_FORMATS)
    )


def read_raw_folders(spark: SparkSession, folders: Mapping[int, str]) -> DataFrame:
    """Read the list files in each feed's folder as a raw_files table. Missing folders are treated as empty."""
    paths = run_concurrently(
        spark,
        [partial(FileSystem(spark, path).full_path, path) for path in folders.values()],
    )
    if not (
        feeds := {
            feed_id: path for feed_id, path in zip(folders, paths, strict=True) if path
        }
    ):
        return spark.createDataFrame([], SCHEMAS["raw_files"])
    # Safe to broadcast: the caller already holds this mapping in memory.
    feed_lookup = F.broadcast(
        spark.createDataFrame(
            pa.table({"feed_id": feeds.keys(), "folder": feeds.values()})
        )
    )
    files = _scan_folders(spark, set(feeds.values())).join(feed_lookup, "folder")
    version_key = "feed_id", "file_name", "modified_at"
    return files.select(
        F.xxhash64(*version_key).alias("file_id"), *version_key, "file_bytes"
    )


def list_csv_editions(spark: SparkSession, folder: str) -> DataFrame:
    """List the files that `read_csv_editions` would read, with source_csv and modified_at, without opening them."""
    if not FileSystem(spark, folder).exists(folder):
        raise MissingInputError(f"There is no folder {folder}")
    files = materialize(
        with_source_csv(_scan_folders(spark, [folder]).drop("file_bytes"))
    )
    if workbooks := format_file_list(
        files.where(~F.col("file_format").isin(*SEPARATORS)).select("file_name")
    ):
        raise ValueError(
            f"{folder} holds workbooks, which need to be converted first: {workbooks}"
        )
    if files.isEmpty():
        raise MissingInputError(f"There is no csv or tsv file in {folder}")
    if duplicate_stems := format_file_list(
        files.groupBy("stem").count().where("count > 1").select("stem")
    ):
        raise ValueError(
            f"Files in {folder} differ only in their suffix: {duplicate_stems}"
        )
    return files


def read_csv_catalog(
    spark: SparkSession, folder: str, list_name: str = "perf"
) -> Panel:
    """Like `read_csv_editions`, but without data rows. Files are scanned in full, but only headers are decoded."""
    return _read_editions(spark, folder, list_name, header_only=True)


def read_csv_editions(
    spark: SparkSession, folder: str, list_name: str = "perf"
) -> Panel:
    """Read a folder's CSV and TSV files as the editions of one list. Files of any size are split across tasks.

    A workbook or corrupt file raises an error, because skipping it would make the adjacent editions look consecutive.
    """
    return _read_editions(spark, folder, list_name, header_only=False)


def _read_editions(
    spark: SparkSession, folder: str, list_name: str, header_only: bool
) -> Panel:
    files = list_csv_editions(spark, folder)
    with Scratch() as scratch:
        chunks = split_folder_files(spark, folder).union(
            split_streams(
                files.where("address IS NOT NULL"), "address", _open_input_stream
            )
        )
        name_lookup = LookupTable.of(files.select("file_id", "source_csv"))
        blocks = scratch.keep(
            name_lookup.attach(decode_chunks(chunks, header_only), ["file_id"])
        )
    file_headers = files.join(
        get_file_headers(blocks).select("file_id", "header"), "file_id", "left"
    )
    if corrupt_files := format_file_list(
        file_headers.where("header IS NULL").select("file_name")
    ):
        raise ValueError(
            f"Files in {folder} that are not UTF-8 or have no header: {corrupt_files}"
        )
    editions = with_present_columns(file_headers).withColumn(
        "list_name", F.lit(list_name)
    )
    return Panel.of(
        editions.select("source_csv", "list_name", "modified_at", "present_columns"),
        blocks_to_listings(blocks),
    )

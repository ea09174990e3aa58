"""Tests that files split across tasks, or streamed within one task, yield the same rows as a whole-file read."""

import tracemalloc
from random import Random

import pyarrow as pa
from pyspark.sql import functions as F

from snaplens.sources import raw_files, splitting
from snaplens.sources.decoding import BLOCK_ROWS, decode_file, stream_batches
from snaplens.sources.file_system import FileSystem
from snaplens.sources.folders import read_csv_editions, read_raw_folders
from snaplens.sources.raw_files import (
    decode,
    get_file_headers,
    file_rows,
    get_latest_versions,
)
from snaplens.sources.splitting import FILE_ID, split_folder_files, decode_chunks
from tests.builders import delimited_bytes, raw_file, table, workbook, workbook_from_xml
from tests.comparing import assert_rows, physical_plan


def make_malformed_files() -> dict[str, bytes]:
    """Generate synthetic files with unbalanced and doubled quotes, including some that are deliberately corrupt."""
    rng = Random(1)
    tokens = [
        '"',
        '"',
        '""',
        ',"',
        '",',
        ",",
        "\t",
        "\n",
        "\n",
        "\r\n",
        "\r",
        "a",
        "é",
        "\ufeff",
    ]
    texts = {
        f"{n}.{rng.choice(['csv', 'tsv'])}": "".join(rng.choices(tokens, k=n)) + "\n"
        for n in range(120)
    }
    texts |= {
        "header.csv": '\ufeff\n\n"a long\n\nheader,\n""cell""",b\n\n\n\n\n1,2\n3',
        "cell.csv": 'a,b\n1,"' + "2,3\n" * 50 + '"\n4,5\n',
        "bare.csv": "a,b",
        "blank.csv": "\n" * 40,
    }
    return {name: text.encode() for name, text in texts.items()} | {
        "late.csv": b"a\n" * 50 + b"caf\xe9"
    }


def assert_matches_whole_file_read(blocks, contents: dict[str, bytes]):
    expected_headers, expected_rows = [], []
    for name, content in contents.items():
        header, decoded_blocks = decode_file(content, name.partition(".")[2])
        decoded_rows = [row for block in decoded_blocks for row in block[0].as_py()]
        expected_headers.append((name, header, len(decoded_rows) if header else None))
        expected_rows += [
            (name, row_no, row) for row_no, row in enumerate(decoded_rows)
        ]
    assert_rows(
        get_file_headers(blocks).select("file_name", "header", "row_count"),
        expected_headers,
    )
    assert_rows(file_rows(blocks).select("file_name", "row_no", "cells"), expected_rows)


def test_byte_range_chunks_resolve_parser_state_with_arbitrary_quoting(spark, tmp_path):
    for name, content in (contents := make_malformed_files()).items():
        (tmp_path / name).write_bytes(content)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 7)
    session.conf.set("spark.sql.files.maxPartitionNum", 8)
    chunks = split_folder_files(session, str(tmp_path)).checkpoint()
    session.conf.unset("spark.sql.files.maxPartitionBytes")
    assert chunks.count() > 1_000
    file_names = session.read.load(str(tmp_path), "binaryFile").selectExpr(
        FILE_ID, "_metadata.file_name"
    )
    assert_matches_whole_file_read(
        decode_chunks(chunks).join(file_names, "file_id"), contents
    )


def test_decoding_large_files_from_table_matches_whole_file_read(spark, monkeypatch):
    monkeypatch.setattr(raw_files, "WHOLE_FILE_BYTES", 30)
    monkeypatch.setattr(splitting, "PIECE_BYTES", 3)
    contents = make_malformed_files() | {
        "long.xlsx": workbook([[str(number)] for number in range(2 * BLOCK_ROWS + 5)]),
        "head.xlsx": workbook([["Name"]]),
        "broken.xlsx": workbook_from_xml("<row><c><v>1</v></c></row>" * 9000 + "<row>"),
    }
    files = table(
        spark,
        "raw_files",
        [raw_file(file_id, *file) for file_id, file in enumerate(contents.items())],
    )
    blocks = decode(files, get_latest_versions(files))
    assert_matches_whole_file_read(blocks, contents)
    expected_headers = get_file_headers(blocks).withColumns(
        {"row_count": F.lit(None), "rows": F.array()}
    )
    assert_rows(
        decode(files, get_latest_versions(files), header_only=True).drop(
            "first_row_no"
        ),
        expected_headers,
    )


def test_multiline_csv_is_split_across_tasks_and_preserves_row_numbers(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(FileSystem, "read_bytes", None)
    cells = [f'{number},"\n{number}\n' for number in range(3_000)]
    (tmp_path / "long.csv").write_bytes(
        delimited_bytes([["Rank"], *[[cell] for cell in cells]])
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 8_000)
    rows = read_csv_editions(session, str(tmp_path)).rows
    assert_rows(
        rows.select("row_id", "server_key", "list_rank"),
        [(n, str(n), cell) for n, cell in enumerate(cells)],
    )
    chunks = split_folder_files(session, str(tmp_path))
    for df in (chunks, decode_chunks(chunks)):
        assert df.select(F.spark_partition_id()).distinct().count() >= 6


def test_workbook_streaming_bounds_peak_memory():
    content = workbook([[f"{number} " * 100] for number in range(40 * BLOCK_ROWS)])
    baseline_bytes = pa.total_allocated_bytes()
    memory_samples = []
    tracemalloc.start()
    for batch in stream_batches(
        [pa.record_batch({"file_format": ["xlsx"], "file_bytes": [content]})]
    ):
        memory_samples.append(
            (
                batch.nbytes,
                pa.total_allocated_bytes()
                - baseline_bytes
                + tracemalloc.get_traced_memory()[1],
            )
        )
    tracemalloc.stop()
    assert (
        max(memory for _, memory in memory_samples)
        < sum(size for size, _ in memory_samples) / 4
    )


def test_all_feeds_are_read_in_a_single_file_scan(spark, tmp_path):
    folders = {feed_id: tmp_path / f"féed [{feed_id}] 100%" for feed_id in range(12)}
    for feed_id, folder in folders.items():
        folder.mkdir()
        for name in ("a.csv", "_é 1%.tsv", "_a=b.csv", ".hidden.csv", "_SUCCESS"):
            (folder / name).write_bytes(b"%d" % feed_id)
    files = read_raw_folders(
        spark,
        {
            feed_id: f"{folder}/"
            for feed_id, folder in (folders | {12: folders[0]}).items()
        },
    )
    assert physical_plan(files).count("FileScan") == 1
    expected = [
        (feed, name, b"%d" % (feed % 12))
        for feed in range(13)
        for name in ("a.csv", "_é 1%.tsv", "_a=b.csv")
    ]
    assert_rows(files.select("feed_id", "file_name", "file_bytes"), expected)

"""Decode the bytes of a list file into rows of strings.

This module has no intra-package dependencies, so Spark can pickle it by value and ship it to executors with the job.
"""

import csv
import io
import posixpath
import sys
import zipfile
import zlib
from collections.abc import Iterator
from itertools import islice
from string import ascii_uppercase
from typing import IO
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Strings that represent missing values in spreadsheets and DataFrame exports.
NULL_MARKERS = frozenset(
    {"", "N/A", "n/a", "NA", "<NA>", "#N/A", "#NA", "#N/A N/A", "None", "NULL", "null"}
    | {"NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"}
)

SEPARATORS = {"csv": ",", "tsv": "\t"}

# Rows are grouped into bounded blocks so that Spark row size does not grow with file size.
BLOCK_ROWS = 500
BLOCK_SCHEMA = "header array<string>, row_count bigint, first_row_no bigint, rows array<array<string>>"
_BATCH_ROWS = 5_000
_XML_CHUNK_BYTES = 1 << 16
_MAX_SHEET_COLUMNS = 16_384
_COLUMN_INDEX_BY_LETTER = {
    letter: index for index, letter in enumerate(ascii_uppercase)
}
_ROWS_TYPE = pa.list_(pa.list_(pa.string()))
_EMPTY_BLOCK = pa.array([[]], _ROWS_TYPE)

# Exceptions the standard library raises when content is not the valid text, ZIP or XML that its file name implies.
_CORRUPT_FILE_ERRORS = (
    ValueError,
    LookupError,
    EOFError,
    OSError,
    RuntimeError,
    SyntaxError,
    csv.Error,
    zipfile.BadZipFile,
    zlib.error,
)


def _read_delimited_rows(content: bytes, separator: str) -> Iterator[list[str]]:
    csv.field_size_limit(2**31 - 1)
    text = io.TextIOWrapper(io.BytesIO(content), encoding="utf-8-sig", newline="")
    return filter(None, csv.reader(text, delimiter=separator))


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the archive members referenced by a workbook part, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    targets = {}
    for relationship in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        member = posixpath.normpath(
            posixpath.join(folder, relationship.attrib["Target"])
        ).lstrip("/")
        targets[relationship.attrib["Id"]] = targets[
            posixpath.basename(relationship.get("Type", ""))
        ] = member
    return targets


def _parse_column_index(letters: str) -> int:
    """Convert column letters to a zero-based index (A is 0, Z is 25, AA is 26). Return -1 for an empty string."""
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - 64
    return number - 1


def _iter_child_elements(
    xml: IO[bytes], parent_path: str
) -> Iterator[ElementTree.Element]:
    """Yield the child elements of `parent_path`, parsing incrementally to avoid holding the whole tree in memory."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    while chunk := xml.read(_XML_CHUNK_BYTES):
        parser.feed(chunk)
        for parent in document.iterfind(parent_path):
            yield from parent[:-1]
            del parent[:-1]
    parser.close()
    yield from document.iterfind(f"{parent_path}/*")


def _read_workbook_rows(content: bytes, header_only: bool) -> Iterator[list[str]]:
    archive = zipfile.ZipFile(io.BytesIO(content))
    members = archive.namelist()
    main_part = (
        "xl/workbook.xml"
        if "xl/workbook.xml" in members
        else _read_relationships(archive, "")["officeDocument"]
    )
    workbook = ElementTree.fromstring(archive.read(main_part))
    parts = _read_relationships(archive, main_part)
    ns = workbook.tag.removesuffix("workbook")
    cell_tag, value_tag, inline_tag, run_tag, text_tag = (
        ns + tag for tag in ("c", "v", "is", "r", "t")
    )

    def get_text(item: ElementTree.Element) -> str:
        return item.findtext(text_tag) or "".join(
            run.findtext(text_tag, "") for run in item.findall(run_tag)
        )

    first_sheet = {
        name.rpartition("}")[2]: value
        for name, value in workbook.findall(f"*/{ns}sheet")[0].items()
    }
    strings_part = parts.get("sharedStrings", "xl/sharedStrings.xml")
    shared_strings = (
        list(map(get_text, _iter_child_elements(archive.open(strings_part), "*")))
        if strings_part in members
        else []
    )
    for row_no, row in enumerate(
        _iter_child_elements(archive.open(parts[first_sheet["id"]]), f"*/{ns}sheetData")
    ):
        if header_only and row_no:
            continue
        cells = []
        for cell in row.findall(cell_tag):
            cell_type, value = cell.get("t"), cell.findtext(value_tag, "")
            if cell_type == "s" and value:
                value = shared_strings[int(value)]
            elif (
                cell_type == "inlineStr" and (item := cell.find(inline_tag)) is not None
            ):
                value = get_text(item)
            letters = cell.get("r", "").rstrip("0123456789")
            # Fast path: most cells are contiguous, so their column index does not need to be parsed.
            if _COLUMN_INDEX_BY_LETTER.get(letters) != len(cells):
                if (column_no := _parse_column_index(letters)) >= _MAX_SHEET_COLUMNS:
                    raise ValueError(
                        "A cell lies beyond the last column that a sheet can have"
                    )
                cells += [""] * (column_no - len(cells))
            cells.append(value)
        yield cells


def _read_file(
    content: bytes, file_format: str, header_only: bool, missing: frozenset[str]
) -> tuple[list[str], Iterator[pa.Array]]:
    """Return a file's header and a lazy block iterator. The call and the iteration may raise `_CORRUPT_FILE_ERRORS`."""
    if file_format == "xlsx":
        rows = _read_workbook_rows(content, header_only)
    else:
        rows = _read_delimited_rows(content, SEPARATORS[file_format])
    if not (header := next(rows, None)):
        raise ValueError("The file has no header")

    def normalize_row(row: list[str]) -> list[str | None]:
        return [None if cell in missing else cell for cell in row[: len(header)]] + [
            None
        ] * (len(header) - len(row))

    def iter_blocks() -> Iterator[pa.Array]:
        while block := list(islice(rows, BLOCK_ROWS)):
            if not header_only:
                yield pa.array([list(map(normalize_row, block))], _ROWS_TYPE)

    return header, iter_blocks()


def decode_file(
    content: bytes,
    file_format: str,
    header_only: bool = False,
    missing: frozenset[str] = NULL_MARKERS,
) -> tuple[list[str] | None, list[pa.Array]]:
    """Decode a small CSV, TSV or XLSX file into its header and row blocks. Return `(None, [])` if it is corrupt.

    Rows are truncated or padded to the header width, and values in `missing` become null. With `header_only`, the rest
    of the file is only checked for corruption.
    """
    try:
        header, blocks = _read_file(content, file_format, header_only, missing)
        return header, list(blocks)
    except _CORRUPT_FILE_ERRORS:
        return None, []


def stream_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Like `decode_batches`, but yield each block immediately, before the whole file has been validated.

    Only a file's *trailer row*, which has a null `first_row_no`, carries the `row_count`. Its `header` is null if the
    file is corrupt.
    """
    for batch in batches:
        file_metadata = batch.drop_columns("file_bytes")
        for index, (content, file_format) in enumerate(
            zip(batch["file_bytes"], batch["file_format"], strict=True)
        ):
            try:
                (header, blocks), row_count = (
                    _read_file(
                        content.as_py(), file_format.as_py(), False, NULL_MARKERS
                    ),
                    0,
                )
                for block in blocks:
                    yield _to_record_batch(
                        file_metadata, [(index, header, None, row_count, block)]
                    )
                    row_count += len(block.values)
            except _CORRUPT_FILE_ERRORS:
                header = row_count = None
            yield _to_record_batch(
                file_metadata, [(index, header, row_count, None, _EMPTY_BLOCK)]
            )


def decode_batches(
    batches: Iterator[pa.RecordBatch],
    header_only: bool = False,
    missing: frozenset[str] = NULL_MARKERS,
) -> Iterator[pa.RecordBatch]:
    """Replace `file_bytes` with the decoded `BLOCK_SCHEMA` columns. Every file produces at least one block."""
    for batch in batches:
        file_metadata = batch.drop_columns("file_bytes")
        pending_blocks = []
        pending_rows = 0
        for index, (content, file_format) in enumerate(
            zip(batch["file_bytes"], batch["file_format"], strict=True)
        ):
            header, blocks = decode_file(
                content.as_py() or b"", file_format.as_py(), header_only, missing
            )
            row_count = (
                None
                if header is None or header_only
                else sum(len(block.values) for block in blocks)
            )
            for block_no, block in enumerate(blocks or [_EMPTY_BLOCK]):
                pending_blocks.append(
                    (index, header, row_count, block_no * BLOCK_ROWS, block)
                )
                pending_rows += len(block.values)
                if pending_rows >= _BATCH_ROWS:
                    yield _to_record_batch(file_metadata, pending_blocks)
                    pending_blocks, pending_rows = [], 0
        if pending_blocks:
            yield _to_record_batch(file_metadata, pending_blocks)


def _to_record_batch(
    file_metadata: pa.RecordBatch, blocks: list[tuple]
) -> pa.RecordBatch:
    indices, headers, row_counts, first_row_nos, rows = zip(*blocks, strict=True)
    return (
        file_metadata.take(list(indices))
        .append_column("header", pa.array(headers, pa.list_(pa.string())))
        .append_column("row_count", pa.array(row_counts, pa.int64()))
        .append_column("first_row_no", pa.array(first_row_nos, pa.int64()))
        .append_column("rows", pa.concat_arrays(rows))
    )

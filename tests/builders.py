"""Builders for small test inputs: tables, panels and list file contents. All data is synthetic."""

import csv
import io
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from snaplens.panel import Panel
from snaplens.sources.tables import CELL_COLUMNS, SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}
_SHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_LINK_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def day(offset: float) -> datetime:
    return datetime(2022, 1, 1) + timedelta(days=offset)


def arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input schema. Columns missing from a row are null."""
    fields = [field.split() for field in SCHEMAS[name].split(", ")]
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields]),
    )


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows), SCHEMAS[name])


def append_part_file(data_dir: Path, name: str, rows: Iterable[Mapping]) -> None:
    """Add a Parquet part file to a table. The file appears atomically, as a running stream requires."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(name, rows), table_dir / ".draft")
    (table_dir / ".draft").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def edition(
    source_csv: str,
    lacks: Sequence[str] = (),
    modified: float = 0,
    list_name: str = "perf",
) -> dict:
    columns = [column for column in CELL_COLUMNS if column not in lacks]
    return {
        "source_csv": source_csv,
        "list_name": list_name,
        "modified_at": day(modified),
        "present_columns": columns,
    }


def amd(system_id: object, year: object = 2024, **cells: str | None) -> dict:
    return {
        "system_id": str(system_id),
        "year_built": str(year),
        "processor_generation": "AMD Korvin",
        **cells,
    }


def intel(system_id: object, year: object = 2024, **cells: str | None) -> dict:
    return {**amd(system_id, year), "processor_generation": "Xeon Orrel", **cells}


def make_panel(
    spark: SparkSession, listings: Mapping[str, Sequence[Mapping]], *editions: Mapping
) -> Panel:
    """Build a panel from each file's ordered rows. Files not described in `editions` have all columns."""
    catalog = {name: edition(name) for name in listings} | {
        override["source_csv"]: override for override in editions
    }
    rows = [
        {"source_csv": name, **row}
        for name, file_rows in listings.items()
        for row in file_rows
    ]
    rows_with_ids = [{"row_id": row_id, **row} for row_id, row in enumerate(rows)]
    return Panel.of(
        table(spark, "editions", catalog.values()),
        table(spark, "listings", rows_with_ids[::-1]),
    )


def raw_file(
    file_id: int, file_name: str, content: bytes, modified: float = 0, feed_id: int = 1
) -> dict:
    return {
        "file_id": file_id,
        "feed_id": feed_id,
        "file_name": file_name,
        "modified_at": day(modified),
        "file_bytes": content,
    }


def delimited_bytes(
    rows: Iterable[Sequence], separator: str = ",", **dialect: object
) -> bytes:
    buffer = io.StringIO(newline="")
    csv.writer(buffer, delimiter=separator, **dialect).writerows(rows)
    return buffer.getvalue().encode()


def read_csv_file(path: Path) -> list[list[str]]:
    with path.open(encoding="utf-8", newline="") as stream:
        return list(csv.reader(stream))


def workbook_from_xml(rows_xml: str, strings_xml: str | None = None) -> bytes:
    """Build an XLSX workbook whose first sheet is not the first worksheet in the archive by file name."""
    rels = [
        ("first", "worksheet", "worksheets/sheet2.xml"),
        ("second", "worksheet", "/xl/worksheets/sheet1.xml"),
    ]
    sheets = '<sheet name="List" sheetId="7" r:id="first"/><sheet name="Notes" sheetId="1" r:id="second"/>'
    sheet_template = (
        f'<worksheet xmlns="{_SHEET_NS}"><sheetData>%s</sheetData></worksheet>'
    )
    members = {
        "xl/workbook.xml": f'<workbook xmlns="{_SHEET_NS}" xmlns:r="{_LINK_NS}"><sheets>{sheets}</sheets></workbook>',
        "xl/worksheets/sheet1.xml": sheet_template % "<row><c><v>0</v></c></row>",
        "xl/worksheets/sheet2.xml": sheet_template % rows_xml,
    }
    if strings_xml is not None:
        rels.append(("strings", "sharedStrings", "/xl/words.xml"))
        members["xl/words.xml"] = f'<sst xmlns="{_SHEET_NS}">{strings_xml}</sst>'
    rels_xml = "".join(
        f'<Relationship Id="{key}" Type="{_LINK_NS}/{kind}" Target="{path}"/>'
        for key, kind, path in rels
    )
    members["xl/_rels/workbook.xml.rels"] = f"<Relationships>{rels_xml}</Relationships>"
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in members.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def workbook(rows: Iterable[Sequence]) -> bytes:
    """Build an XLSX workbook of up to 26 columns, using inline strings and omitting null cells."""

    def render_cell(address: str, value: str) -> str:
        text = escape(value, {"\r": "&#13;"})
        return f'<c r="{address}" t="inlineStr"><is><t>{text}</t></is></c>'

    rendered_rows = [
        "".join(
            render_cell(f"{chr(65 + col)}{row_num}", value)
            for col, value in enumerate(row)
            if value is not None
        )
        for row_num, row in enumerate(rows, start=1)
    ]
    return workbook_from_xml(
        "".join(f"<row>{cells_xml}</row>" for cells_xml in rendered_rows)
    )

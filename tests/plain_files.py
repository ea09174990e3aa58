"""Slow, single-machine reference reader for the raw_files table, used to validate the Spark jobs.

It shares no code with the library: delimited text is parsed with a regex, and workbooks with a DOM parser.
"""

import io
import re
import zipfile
from collections import Counter
from dataclasses import dataclass
from functools import cache, cached_property
from xml.dom import minidom

from tests.builders import read_table_rows

REFERENCE_NULL_MARKERS = "|N/A|n/a|NA|<NA>|#N/A|#NA|#N/A N/A|None|NULL|null|NaN|nan|-NaN|-nan|1.#IND|-1.#IND|1.#QNAN|-1.#QNAN".split(
    "|"
)

# Patterns for each column role, matched in priority order against the normalised headers.
ROLE_PATTERNS = {
    "list_rank": ["rank"],
    "system_id": ["(?=.*system)(?=.*id)"],
    "system_name": ["name", "computer"],
    "key_name": ["name", "computer", "system"],
    "computer": ["computer"],
    "site": ["site"],
    "site_id": ["(?=.*site)(?=.*id)"],
    "country": ["country"],
    "manufacturer": ["manufacturer"],
    "year_built": ["^(?!.*first)(?!.*appearance).*year", "year"],
    "processor": ["^processor$"],
    "processor_generation": ["(?=.*processor)(?=.*generation)"],
    "processor_technology": ["(?=.*processor)(?=.*technology)"],
    "accelerator": [
        "^accelerator co processor$",
        "^(?=.*accelerator)(?=.*co)(?=.*processor)(?!.*core)",
    ],
    "interconnect_family": ["(?=.*interconnect)(?=.*family)"],
    "rmax": ["rmax", "(?=.*r)(?=.*max)"],
}


def has(pattern: str, cell: str | None) -> bool:
    return bool(cell and re.search(pattern, cell, re.IGNORECASE))


def _parse_text_rows(text: str, delimiter: str) -> list[list[str]]:
    rows, row = [], []
    for field in re.finditer(
        rf'(?:"((?:[^"]|"")*+)"|([^{delimiter}\r\n]*))({delimiter}|\r?\n|\Z)', text
    ):
        if row or field[0].strip("\r\n"):
            row.append(field[2] if field[1] is None else field[1].replace('""', '"'))
        if row and field[3] != delimiter:
            rows.append(row)
            row = []
    return rows


def _parse_sheet_rows(content: bytes) -> list[list[str]]:
    archive = zipfile.ZipFile(io.BytesIO(content))

    def read_elements(member: str, tag: str) -> list:
        return minidom.parseString(
            archive.read(f"xl/{member.removeprefix('/xl/')}")
        ).getElementsByTagName(tag)

    def get_text(element: minidom.Element, tag: str) -> str:
        return "".join(
            node.data
            for part in element.getElementsByTagName(tag)
            for node in part.childNodes
        )

    targets = {
        relationship.getAttribute("Id"): relationship.getAttribute("Target")
        for relationship in read_elements("_rels/workbook.xml.rels", "Relationship")
    }
    has_strings = "xl/sharedStrings.xml" in archive.namelist()
    shared_strings = (
        [get_text(item, "t") for item in read_elements("sharedStrings.xml", "si")]
        if has_strings
        else []
    )
    rows = []
    for row in read_elements(
        targets[read_elements("workbook.xml", "sheet")[0].getAttribute("r:id")], "row"
    ):
        cells = {
            ord(cell.getAttribute("r")[0])
            - ord("A"): (
                shared_strings[int(get_text(cell, "v"))]
                if cell.getAttribute("t") == "s"
                else get_text(cell, "v") + get_text(cell, "t")
            )
            for cell in row.getElementsByTagName("c")
        }
        rows.append(
            [cells.get(index, "") for index in range(max(cells, default=-1) + 1)]
        )
    return rows


@dataclass
class ReferenceFile:
    """The latest version of a source file."""

    file_id: int
    feed_id: int
    name: str
    content: bytes
    versions: int
    shares_stem: bool = False

    @property
    def stem(self) -> str:
        return self.name.rpartition(".")[0]

    @property
    def kind(self) -> str:
        return self.name.rpartition(".")[2].lower()

    @property
    def source_csv(self) -> str:
        return f"{self.stem}.csv"

    @property
    def source_list(self) -> str:
        return [*re.findall(r"20\d\d", self.stem), self.stem][0]

    @property
    def list_edition(self) -> int:
        return int(
            [
                *re.findall(r"20\d{4}", self.stem),
                *[f"{year}00" for year in re.findall(r"20\d\d", self.stem)],
                0,
            ][0]
        )

    @cached_property
    def lines(self) -> list[list[str]]:
        try:
            if self.kind in ("csv", "tsv"):
                return _parse_text_rows(
                    self.content.decode("utf-8-sig"),
                    "," if self.kind == "csv" else "\t",
                )
            return _parse_sheet_rows(self.content) if self.kind == "xlsx" else []
        except (UnicodeDecodeError, zipfile.BadZipFile):
            return []

    @property
    def outcome(self) -> str:
        if self.shares_stem:
            return "duplicate_stem"
        if self.kind == "xls":
            return "unsupported"
        return "converted" if self.lines else "damaged"

    @property
    def header(self) -> list[str]:
        return self.lines[0]

    @cached_property
    def rows(self) -> list[list[str | None]]:
        padded = [
            (line + [""] * len(self.header))[: len(self.header)]
            for line in self.lines[1:]
        ]
        return [
            [None if cell in REFERENCE_NULL_MARKERS else cell for cell in line]
            for line in padded
        ]

    @cached_property
    def forms(self) -> list[str]:
        return [
            " ".join(re.findall("[a-z0-9]+", header.lower())) for header in self.header
        ]

    def find(self, *patterns: str) -> int | None:
        return next(
            (
                index
                for pattern in patterns
                for index, header in enumerate(self.forms)
                if re.search(pattern, header)
            ),
            None,
        )

    @cached_property
    def roles(self) -> dict[str, int]:
        index_by_role = {
            role: self.find(*patterns) for role, patterns in ROLE_PATTERNS.items()
        }
        return {
            role: index for role, index in index_by_role.items() if index is not None
        }

    def cell(self, row: list, role: str) -> str | None:
        return row[self.roles[role]] if role in self.roles else None

    def key(self, row: list, row_no: int) -> str:
        system_id, site_id, name = (
            self.cell(row, role) or "nan"
            for role in ("system_id", "site_id", "key_name")
        )
        if "system_id" in self.roles:
            return system_id.removesuffix(".0")
        if "key_name" not in self.roles:
            return str(row_no)
        return (
            f"{name}::{site_id.removesuffix('.0')}" if "site_id" in self.roles else name
        )

    def build_year(self, row: list) -> int | None:
        try:
            year = float(self.cell(row, "year_built") or "")
        except ValueError:
            return None
        return int(year) if year.is_integer() and abs(year) < 2**31 else None

    @cached_property
    def cohort(self) -> dict[str, list]:
        members = {}
        for row_no, row in enumerate(
            row
            for row in self.rows
            if has(r"\bamd\b", self.cell(row, "processor_generation"))
        ):
            members.setdefault(self.key(row, row_no), row)
        return members


@cache
def source_files(data_dir: str) -> list[ReferenceFile]:
    """Return the latest version of each source file, sorted by feed and edition."""
    raw_files = sorted(
        read_table_rows(data_dir, "raw_files"),
        key=lambda file: (file["modified_at"], file["file_id"]),
    )
    version_counts = Counter((file["feed_id"], file["file_name"]) for file in raw_files)
    latest_files = {
        (file["feed_id"], file["file_name"]): file
        for file in raw_files
        if has(r"^[^.].*\.(csv|tsv|xlsx?)$", file["file_name"])
    }
    files = [
        ReferenceFile(file["file_id"], *key, file["file_bytes"], version_counts[key])
        for key, file in latest_files.items()
    ]
    stem_counts = Counter((file.feed_id, file.stem) for file in files)
    for file in files:
        file.shares_stem = stem_counts[file.feed_id, file.stem] > 1
    return sorted(
        files, key=lambda file: (file.feed_id, file.list_edition, file.source_csv)
    )


def load_valid_files(data_dir: str) -> list[ReferenceFile]:
    return [file for file in source_files(data_dir) if file.outcome == "converted"]

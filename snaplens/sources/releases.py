"""Publish a job's tables atomically.

Each run writes to a new numbered folder, such as `release-000001`, and commits by writing a small manifest. Readers
use the highest-numbered release that has a manifest. A new result therefore replaces the old one only when complete,
a failed run has no effect, and no directory is ever renamed or overwritten, which also suits object stores.
The manifest records the release's inputs, so a job can check whether its output is up to date.

Only one job may write to a folder at a time.
"""

import json
import logging
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from snaplens.errors import MissingInputError
from snaplens.session import run_concurrently
from snaplens.sources.csv_files import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS
from snaplens.sources.file_system import FileSystem
from snaplens.sources.scratch import Scratch
from snaplens.sources.tables import literal_path

logger = logging.getLogger(__name__)

_MANIFEST_FILE = "_receipt.json"


@dataclass
class Release:
    """A set of tables published together. `token` is its unique ID and `facts` is metadata recorded by the job."""

    series: "Releases"
    number: int
    token: str
    facts: dict[str, Any]
    tables: dict[str, dict[str, Any]] = field(default_factory=dict)

    def path(self, name: str) -> str:
        """Return the path of a table or export folder in this release."""
        return f"{self.series.path(self.number)}/{name}"

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        keep: Sequence[int] = (),
    ) -> None:
        """Write a table. `keep` lists earlier releases whose data remains part of the table."""
        writer = df.write.format(file_format).options(
            **(CSV_WRITE_OPTIONS if file_format == "csv" else {})
        )
        writer.partitionBy(*partition_by).save(self.path(name))
        self._record(name, file_format, df.schema, keep)

    def write_parts(
        self, name: str, column: str, partitions: Mapping[str, DataFrame]
    ) -> None:
        """Write a table partitioned by a new column, from one DataFrame per value. Values must be path-safe."""
        writes = [
            partial(df.write.parquet, f"{self.path(name)}/{column}={value}")
            for value, df in partitions.items()
        ]
        run_concurrently(self.series.spark, writes)
        data_schema = next(iter(partitions.values())).schema
        self._record(
            name,
            "parquet",
            StructType([*data_schema, StructField(column, StringType())]),
        )

    def _record(
        self, name: str, file_format: str, schema: StructType, keep: Sequence[int] = ()
    ) -> None:
        metadata = {"format": file_format, "schema": schema.jsonValue()}
        self.tables[name] = {
            **metadata,
            "parts": [*keep, self.number],
            "bytes": self.series.files.size(self.path(name)),
        }

    def write_all(
        self, tables: Mapping[str, DataFrame], file_format: str = "parquet"
    ) -> None:
        """Write several independent tables concurrently."""
        writes = [
            partial(self.write, name, df, file_format=file_format)
            for name, df in tables.items()
        ]
        run_concurrently(self.series.spark, writes)

    def add_folder(self, name: str, keep: Sequence[int] = ()) -> str:
        """Register an export folder and return its path. The caller must write and validate its files."""
        self.tables[name] = {"parts": [*keep, self.number]}
        return self.path(name)

    def folders(self, name: str) -> list[str]:
        """Return the paths of a table's `parts`."""
        return [f"{self.series.path(number)}/{name}" for number in self.parts(name)]

    def parts(self, name: str) -> list[int]:
        """Return the numbers of the releases that store part of a table."""
        return self.tables[name]["parts"]

    def read(
        self, name: str, part_column: str | None = None, salvage: bool = False
    ) -> DataFrame:
        """Read a table, optionally adding `part_column` with the number of the release that stores each row.

        With `salvage`, missing folders and corrupt files are skipped instead of raising an error.
        """
        table = self.tables[name]
        schema = StructType.fromJson(table["schema"])
        reader = (
            self.series.spark.read.format(table["format"])
            .schema(schema)
            .option("ignoreCorruptFiles", salvage)
        )
        reader = reader.options(
            **(CSV_READ_OPTIONS if table["format"] == "csv" else {})
        )
        columns = [f"`{column}`" for column in schema.names]

        def read_part(number: int) -> DataFrame:
            folder = f"{self.series.path(number)}/{name}"
            part = reader.load(
                []
                if salvage and not self.series.files.exists(folder)
                else literal_path(folder)
            )
            return part.selectExpr(
                *columns, *([f"{number} AS {part_column}"] if part_column else [])
            )

        return reduce(DataFrame.union, map(read_part, table["parts"]))

    def is_intact(self, *names: str) -> bool:
        """Check that each table's folders exist and its part in this release has the recorded size.

        Checks all tables if no names are given.
        """
        files, names = self.series.files, names or [
            name for name, table in self.tables.items() if "schema" in table
        ]
        return all(
            all(map(files.exists, self.folders(name)))
            and files.size(self.path(name)) == self.tables[name].get("bytes")
            for name in names
        )

    def has_facts(self, **facts: Any) -> bool:
        """Return whether the recorded metadata exactly matches `facts`."""
        return self.facts == json.loads(json.dumps(facts))


class Releases:
    """The releases in one output folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.files = FileSystem(spark, self.folder)
        self._made_here: set[int] = set()

    def path(self, number: int) -> str:
        """Return the path of a release's folder."""
        return f"{self.folder}/release-{number:06d}"

    def current(self) -> Release | None:
        """Return the latest committed release, or None if there is none."""
        for number in sorted(self._numbers(), reverse=True):
            try:
                return Release(
                    self,
                    number,
                    **json.loads(
                        self.files.read_bytes(f"{self.path(number)}/{_MANIFEST_FILE}")
                    ),
                )
            except json.JSONDecodeError:
                continue
        return None

    def require(self, description: str) -> Release:
        """Return the `current` release, or raise `MissingInputError` if there is none."""
        release = self.current()
        if release is None:
            raise MissingInputError(
                f"No {description} has been published in {self.folder}"
            )
        return release

    def built_from(self, **facts: Any) -> Release | None:
        """Return the `current` release if it is intact and exactly matches `facts`, meaning no rebuild is needed."""
        release = self.current()
        return (
            release
            if release and release.has_facts(**facts) and release.is_intact()
            else None
        )

    @contextmanager
    def publish(self, **facts: Any) -> Iterator[Release]:
        """Start a release and commit it as the current one if the context exits without an exception.

        Scratch tables created inside the context are deleted on exit.
        """
        release = Release(
            self, max(self._numbers(), default=0) + 1, uuid.uuid4().hex, facts
        )
        with Scratch():
            yield release
        manifest = {
            "token": release.token,
            "facts": release.facts,
            "tables": release.tables,
        }
        self.files.write_text(release.path(_MANIFEST_FILE), json.dumps(manifest))
        self._made_here.add(release.number)
        logger.info("Published %s", self.path(release.number))

    def unused(self) -> list[int]:
        """List earlier releases that the current one does not reference, which a retention policy may delete."""
        release = self.current()
        if release is None:
            return []
        referenced = {
            number for name in release.tables for number in release.parts(name)
        }
        return sorted(
            number
            for number in self._numbers()
            if number < release.number and number not in referenced
        )

    def discard_own_unused(self) -> None:
        """Delete the `unused` releases published by this instance. Releases from other runs are never deleted."""
        for number in self._made_here.intersection(self.unused()):
            self.files.remove_tree(self.path(number))
            self._made_here.remove(number)

    def _numbers(self) -> list[int]:
        matches = (
            re.fullmatch(r"release-([0-9]+)", name)
            for name in self.files.list_names(self.folder)
        )
        return [int(match[1]) for match in matches if match]

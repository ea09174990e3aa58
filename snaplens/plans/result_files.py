"""Export the cohort and the build-year tables as plain CSV files for use in spreadsheets."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplens.functions.file_names import edition_key
from snaplens.operators.cohort import SUMMARY_COLUMNS
from snaplens.operators.lookup import LookupTable
from snaplens.panel import Panel
from snaplens.plans.cohort_phase import read_cohort
from snaplens.plans.workspace import Workspace
from snaplens.plans.year_phase import require_cohort_and_year_tables
from snaplens.session import run_concurrently
from snaplens.sources import csv_files
from snaplens.sources.raw_files import explode_records
from snaplens.sources.releases import Release
from snaplens.sources.scratch import Scratch
from snaplens.sources.splitting import split_folder_files, decode_chunks
from snaplens.sources.tables import CELL_COLUMNS

_SYSTEM_COLUMNS = list(dict.fromkeys([*SUMMARY_COLUMNS, *CELL_COLUMNS]))
# Sort keys shared by all output files. Keys that do not apply to a file are null.
_SORT_COLUMNS = ("row_id", "list_edition", "source_csv", "build_year")


def _build_system_files(
    members: Panel, systems: DataFrame, label: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the headers and rows for one file per edition, using that edition's columns with summary columns first."""
    name_sql = (
        "if(array_contains(present_columns, 'system_name'), 'system_name', 'computer')"
    )
    columns_sql = ", ".join(
        name_sql if column == "system_name" else f"'{column}'"
        for column in _SYSTEM_COLUMNS
    )
    header = F.expr(
        f"array_intersect(array({columns_sql}), present_columns || array('source_file', 'source_list'))"
    )
    layouts = members.editions.select(
        *members.scope, "source_csv", label.alias("file_label"), header.alias("header")
    )
    return layouts, csv_files.apply_layouts(
        systems, _SYSTEM_COLUMNS, layouts, [*members.scope, "source_csv"]
    )


def _build_table_file(
    latest: Panel, label: str, table: DataFrame, *sort_keys: Column | str
) -> tuple[DataFrame, DataFrame]:
    """Return the headers and rows for one file per series, from a table with a fixed schema."""
    columns = table.drop(*latest.scope).columns
    file_columns = [
        *latest.scope,
        F.lit(label).alias("file_label"),
        F.lit(columns).alias("header"),
    ]
    cells = F.array(*[F.col(column).cast("string") for column in columns]).alias(
        "cells"
    )
    return latest.editions.select(*file_columns), table.select(
        *file_columns, cells, *sort_keys
    )


def publish_result_files(workspace: Workspace) -> Release:
    """Write each edition's cohort, the latest recent systems, the manifest, the counts and the transitions as CSV.

    Each table is written to one file, sorted in file or edition order, with a header even if it is empty. `files` maps
    each file_label to its csv_path. All files are built from the same cohort and fully replace any earlier output.
    """
    cohort, year_tables = require_cohort_and_year_tables(workspace)
    members = read_cohort(cohort)
    latest = members.latest()
    file_keys = [*members.scope, "file_label"]
    current_edition = edition_key("current_source_csv").alias("list_edition"), F.col(
        "current_source_csv"
    ).alias("source_csv")
    counts = "edition_build_year_counts"
    transitions = "edition_transitions"
    tables = [
        _build_system_files(members, members.rows, F.expr("'cohort/' || source_csv")),
        _build_system_files(
            latest, year_tables.read("latest_systems"), F.lit("latest_systems")
        ),
        _build_table_file(
            latest,
            "manifest",
            cohort.read("manifest").drop("total_count"),
            "source_csv",
        ),
        _build_table_file(
            latest,
            counts,
            year_tables.read(counts),
            "list_edition",
            "source_csv",
            "build_year",
        ),
        _build_table_file(
            latest,
            transitions,
            year_tables.read(transitions),
            *current_edition,
            "build_year",
        ),
    ]
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    headers, rows = (
        reduce(union_by_name, parts) for parts in zip(*tables, strict=True)
    )
    headers = headers.select(*file_keys, "header")
    with workspace["result_files"].publish(year_tables=year_tables.token) as release:
        file_index = headers.withColumn(
            "csv_path", csv_files.table_path(release.path("csv"), file_keys)
        )
        writes = [
            partial(
                csv_files.write_row_files,
                headers,
                rows,
                release.add_folder("csv"),
                file_keys,
                _SORT_COLUMNS,
            ),
            partial(
                release.write, "files", file_index.drop("header").hint("rebalance")
            ),
        ]
        run_concurrently(workspace.spark, writes)
    return release


def read_result_files(release: Release) -> DataFrame:
    """Read every record of the result files as written, returning its `cells` and record_no (0 for a header)."""
    spark = release.series.spark
    root = release.path("csv")
    labels = (
        release.read("files")
        .join(csv_files.stored_tables(spark, [root]), "csv_path")
        .drop("csv_path")
    )
    with Scratch() as scratch:
        blocks = decode_chunks(
            split_folder_files(spark, root, recursive=True), missing=frozenset()
        )
        records = explode_records(LookupTable.of(labels).attach(blocks, ["file_id"]))
        return scratch.keep(
            records.select(*labels.drop("file_id").columns, "record_no", "cells")
        )

"""Queries that read the raw CSV, TSV and workbook files."""

from pyspark.sql import DataFrame, SparkSession

from snaplens.operators import layouts
from snaplens.operators.layouts import HeaderOverrides
from snaplens.plans import exports, working_store
from snaplens.plans.conversion import convert_files
from snaplens.plans.workspace import Workspace
from snaplens.sources.raw_files import catalog, scan_cells, decode_valid_blocks
from snaplens.sources.tables import read_table


def source_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each list file per feed, with its edition, label and position in the feed."""
    return catalog(read_table(spark, data_dir, "raw_files"))


def scan_delimited_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cells from the CSV and TSV files, parsing each file with its own header."""
    return scan_cells(read_table(spark, data_dir, "raw_files"), "csv", "tsv")


def scan_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cells from the first sheet of each workbook, skipping corrupt workbooks."""
    return scan_cells(read_table(spark, data_dir, "raw_files"), "xlsx")


def bind_headers(
    spark: SparkSession, data_dir: str, overrides: HeaderOverrides = None
) -> DataFrame:
    """Map each logical role to a header in each file. `overrides` supplies custom role-to-header mappings."""
    return layouts.header_bindings(
        decode_valid_blocks(read_table(spark, data_dir, "raw_files"), header_only=True),
        overrides,
    )


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect columns added or removed between consecutive files in a feed."""
    return layouts.detect_header_drift(
        decode_valid_blocks(read_table(spark, data_dir, "raw_files"), header_only=True)
    )


def filter_amd_any_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows that mention AMD or its GPUs in a descriptive column, regardless of file schema."""
    return layouts.filter_amd_mentions(
        decode_valid_blocks(read_table(spark, data_dir, "raw_files"))
    )


def convert_raw_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    force: bool = False,
) -> DataFrame:
    """Convert new and changed files to CSV, quarantine unconvertible files, and return each file's outcome."""
    release = convert_files(
        read_table(spark, data_dir, "raw_files"), Workspace(spark, output_dir), force
    )
    return release.read("files").select(
        "file_id",
        "feed_id",
        "file_name",
        "source_csv",
        "outcome",
        "row_count",
        "column_count",
        "filled_cells",
    )


def harmonize_editions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish files with different schemas as one fixed-schema table with provenance and keys, and return its rows."""
    release = exports.publish_harmonized(
        read_table(spark, data_dir, "raw_files"), Workspace(spark, output_dir)
    )
    return release.read("systems").drop("year_built", "other_cells")


def export_cohort_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each file's AMD processor systems as CSV with the summary columns first, and return the manifest."""
    release = exports.export_cohort_files(
        read_table(spark, data_dir, "raw_files"), Workspace(spark, output_dir)
    )
    return release.read("manifest").drop("csv_path")


def repair_working_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite missing or stale converted and cohort files, then read back all outputs and return their statistics.

    A new store is initialized with the files listed in the working_files table.
    """
    raw_files = read_table(spark, data_dir, "raw_files")
    workspace = Workspace(spark, output_dir)
    if workspace["working_files"].current() is None:
        working_store.bootstrap_store(
            raw_files, read_table(spark, data_dir, "working_files"), workspace
        )
    return working_store.compute_output_stats(
        working_store.repair_outputs(raw_files, workspace)
    )

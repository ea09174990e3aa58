"""Select the cohort of systems to analyze."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaplens.functions.detection import (
    AMD_WORD_PATTERN,
    GPU_COLUMNS,
    amd_gpu_column,
    has_amd_generation,
    mentions_amd_gpu,
)
from snaplens.functions.file_names import cohort_file_name, list_label
from snaplens.functions.text import found
from snaplens.operators.ordered import number_rows
from snaplens.panel import Panel
from snaplens.sources.scratch import as_table
from snaplens.sources.tables import CELL_COLUMNS

# Leading columns of a stored or exported cohort.
SUMMARY_COLUMNS = (
    "list_rank",
    "system_name",
    "site",
    "country",
    "year_built",
    "processor",
    "processor_generation",
    "rmax",
    "source_file",
    "source_list",
)
_DERIVED_COLUMNS = ("row_id", "key_kind", "server_key", "build_year", "cpu_text")
# Listings read directly from files also include the raw header and cell values as arrays.
_SOURCE_COLUMNS = ("header", "cells")
# Cohort rows are partitioned into ranges of 2**_RANGE_BITS row ids to spread a large edition across many tasks.
_RANGE_BITS = 19


def _source_columns(panel: Panel) -> list[str]:
    return [column for column in _SOURCE_COLUMNS if column in panel.rows.columns]


def filter_cohort_listings(panel: Panel, pattern: str = AMD_WORD_PATTERN) -> Panel:
    """The listings in whose processor generation the pattern is found, repeats included."""
    return panel.where(found("processor_generation", pattern))


def cohort(
    panel: Panel, pattern: str = AMD_WORD_PATTERN, renumber: bool = False
) -> Panel:
    """Return the first matching listing per system and edition, with all cell columns, clustered by edition.

    `filter_cohort_listings` runs before deduplication, so a system listed with both a non-AMD and an AMD CPU is
    included. With `renumber`, positional keys are replaced by the zero-based index among the file's cohort members.

    Deduplication uses only the key columns and emits a marker that sorts directly after each selected row. The full
    rows therefore go through a single shuffle, which is needed anyway to stop every task writing a file per edition.
    """
    listings = filter_cohort_listings(panel, pattern)
    selected_keys = (
        _reassign_positional_keys(listings) if renumber else listings.systems().rows
    )
    markers = selected_keys.selectExpr(*panel.edition, "row_id", "server_key AS _mark")
    rows = listings.rows.select(
        *panel.edition,
        "last_seq",
        *_DERIVED_COLUMNS,
        *CELL_COLUMNS,
        *_source_columns(panel),
    )
    window = Window.partitionBy(
        *panel.edition, F.shiftright("row_id", _RANGE_BITS)
    ).orderBy("row_id", "_mark")
    marked = rows.unionByName(markers, allowMissingColumns=True).withColumn(
        "server_key", F.lead("_mark").over(window)
    )
    return replace(
        panel, rows=marked.where("server_key IS NOT NULL").drop("_mark"), unique=True
    )


def _reassign_positional_keys(listings: Panel) -> DataFrame:
    row_key = [*listings.edition, "row_id"]
    deduplicated = as_table(
        listings.with_columns(by_row=F.expr("key_kind = 'row'")).systems("by_row").rows
    )
    numbered = number_rows(
        deduplicated.where("by_row").select(*row_key), listings.edition, ["row_id"]
    )
    return (
        deduplicated.where("NOT by_row")
        .select(*row_key, "server_key")
        .union(numbered.selectExpr(*row_key, "string(place - 1)"))
    )


def build_cohort_and_all_populations(panel: Panel) -> Panel:
    """Build the 'cohort' (see `filter_cohort_listings`) and 'all' populations in a single scan."""
    populations_sql = "if(is_member, array('cohort', 'all'), array('all'))"
    rows = panel.rows.withColumn("is_member", has_amd_generation()).selectExpr(
        "*", f"explode({populations_sql}) AS population"
    )
    return panel.per_population(rows, ["cohort", "all"])


def is_gpu_listing(panel: Panel) -> Column:
    """Return whether a listing mentions an AMD GPU, reusing the file reader's header-based flag if present."""
    return (
        F.col("mentions_gpu")
        if "mentions_gpu" in panel.rows.columns
        else mentions_amd_gpu()
    )


def filter_gpu_listings(panel: Panel) -> Panel:
    """Return listings that mention an AMD GPU in any descriptive column, regardless of CPU."""
    return panel.where(is_gpu_listing(panel))


def find_gpu_mentions(panel: Panel) -> DataFrame:
    """Return the first matching column and its value for each listing from `filter_gpu_listings`."""
    when_clauses = " ".join(f"WHEN '{column}' THEN {column}" for column in GPU_COLUMNS)
    matched = filter_gpu_listings(panel).rows.withColumn(
        "matched_column", amd_gpu_column()
    )
    return matched.selectExpr(
        *panel.scope,
        "row_id",
        "source_csv",
        "server_key",
        "matched_column",
        f"CASE matched_column {when_clauses} END AS matched_cell",
    )


def with_provenance(panel: Panel) -> DataFrame:
    """Add each row's source file and list year as source_file and source_list."""
    provenance = panel.editions.selectExpr(
        *panel.edition, "source_csv", "list_edition", "source_csv AS source_file"
    )
    provenance = provenance.withColumn("source_list", list_label("source_csv"))
    return panel.rows.drop(
        "source_csv", "list_edition", "source_file", "source_list"
    ).join(provenance, panel.edition)


def select_summary_columns_first(panel: Panel) -> DataFrame:
    """Select all cell, provenance and key columns, with `SUMMARY_COLUMNS` first."""
    columns = [
        *SUMMARY_COLUMNS,
        *CELL_COLUMNS,
        *panel.scope,
        "source_csv",
        "list_edition",
        *_DERIVED_COLUMNS,
    ]
    return with_provenance(panel).selectExpr(
        *dict.fromkeys(columns), *_source_columns(panel)
    )


def manifest(counts: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return each edition's cohort size and its series total, given a catalog with server_count per edition."""
    if scope := list(scope):
        with_totals = counts.join(
            as_table(
                counts.groupBy(*scope).agg(F.expr("sum(server_count) AS total_count"))
            ),
            scope,
        )
    else:
        # The window is small: one row per edition of a single list.
        with_totals = counts.selectExpr(
            "*", "sum(server_count) OVER (PARTITION BY last_seq) AS total_count"
        )
    return with_totals.withColumn("amd_csv", cohort_file_name("source_csv")).selectExpr(
        *scope,
        "source_csv",
        "amd_csv",
        "server_count AS amd_server_count",
        "total_count",
    )

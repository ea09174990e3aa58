"""Build-year phase: publish the stored cohort's recent systems, their counts, and transitions between editions."""

import logging
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplens.errors import (
    DamagedStoreError,
    MissingColumnError,
    StaleInputError,
    format_file_list,
)
from snaplens.operators.churn import year_transitions
from snaplens.operators.cohort import select_summary_columns_first
from snaplens.operators.lookup import LookupTable
from snaplens.operators.trends import year_counts
from snaplens.operators.years import YearWindow, years_with_data
from snaplens.panel import Panel
from snaplens.plans.cohort_phase import read_cohort
from snaplens.plans.edition_store import require_complete_release
from snaplens.plans.workspace import Workspace
from snaplens.session import run_concurrently
from snaplens.sources.releases import Release
from snaplens.sources.scratch import materialize

logger = logging.getLogger(__name__)


def editions_without_year(panel: Panel) -> DataFrame:
    """Return the series keys and source_csv of editions whose file has no year_built column."""
    return panel.editions.where(
        "NOT array_contains(present_columns, 'year_built')"
    ).select(*panel.scope, "source_csv")


def require_year_column(editions_missing_year: DataFrame) -> None:
    """Raise MissingColumnError if any editions lack a year column, identifying each by its row values."""
    if file_names := format_file_list(editions_missing_year):
        raise MissingColumnError(f"Editions without a year_built column: {file_names}")


def _require_valid_cohort(workspace: Workspace, audited: bool) -> Release:
    return (
        workspace["cohort"].require("cohort")
        if audited
        else require_complete_release(workspace["cohort"], "cohort")
    )


def require_cohort_and_year_tables(
    workspace: Workspace, audited: bool = False
) -> tuple[Release, Release]:
    """Return the current cohort and year table releases, raising if they are incomplete or out of sync."""
    cohort = _require_valid_cohort(workspace, audited)
    year_tables = workspace["year_tables"].require("set of year tables")
    if year_tables.facts["cohort"] != cohort.token:
        raise StaleInputError(
            "The cohort has changed since the year tables were built; run the build-year phase first"
        )
    if not year_tables.is_intact():
        raise DamagedStoreError(
            "The year tables have lost files; run the build-year phase again"
        )
    return cohort, year_tables


def build_year_tables(
    workspace: Workspace,
    window: YearWindow,
    force: bool = False,
    strict: bool = False,
    audited: bool = False,
) -> Release:
    """Publish the year tables, unless they were already built from the current cohort with this window.

    The latest edition's recent systems are written to latest_systems, and again to a path that includes the years
    with data. Editions without a year column trigger a warning and are listed in a table; with `strict` the run fails.
    A cohort with missing rows always fails the run. Set `audited` to skip this row count check when the cohort phase
    has just validated it.
    """
    cohort_release = _require_valid_cohort(workspace, audited)
    cohort = read_cohort(cohort_release)
    editions_missing_year = editions_without_year(cohort)
    if not editions_missing_year.isEmpty():
        if strict:
            require_year_column(editions_missing_year)
        logger.warning(
            "Some editions have no year_built column; the table editions_without_year lists them"
        )

    metadata = {"cohort": cohort_release.token, "window": asdict(window)}
    if not force and (
        current_release := workspace["year_tables"].built_from(**metadata)
    ):
        return current_release

    counts = materialize(year_counts(cohort, window))
    years = materialize(years_with_data(cohort.with_rows(counts), window))
    tables = {
        "edition_transitions": year_transitions(cohort, window),
        "edition_build_year_counts": cohort.by_edition(
            counts, "build_year", "server_count"
        ),
        "year_window": years,
        "editions_without_year": editions_missing_year,
    }
    with workspace["year_tables"].publish(**metadata) as release:
        write_latest = partial(
            _write_latest_systems, release, cohort.latest().where(window.holds()), years
        )
        run_concurrently(
            workspace.spark, [partial(release.write_all, tables), write_latest]
        )
    return release


def _write_latest_systems(release: Release, recent: Panel, years: DataFrame) -> None:
    systems = select_summary_columns_first(recent)
    window_labels = years.selectExpr(
        *recent.scope, "array_join(years, '_') AS window_label"
    )
    if recent.scope:
        # The years can differ between series, so use the label as a partition column.
        release.write(
            "latest_systems",
            LookupTable.of(window_labels).attach(systems, recent.scope),
        )
        release.write(
            "latest_systems_by_window",
            release.read("latest_systems"),
            partition_by=["window_label"],
        )
    else:
        label = window_labels.first().window_label
        release.write(
            "latest_systems", systems.withColumn("window_label", F.lit(label))
        )
        release.write(f"latest_systems_{label}", release.read("latest_systems"))

"""Entry points that run the pipeline phases in order.

Up-to-date phases are skipped, so an interrupted run resumes from the first incomplete phase.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplens.functions.rules import RulePack
from snaplens.operators.cohort import select_summary_columns_first
from snaplens.operators.years import YearWindow
from snaplens.panel import Panel
from snaplens.plans.cohort_phase import build_cohort, read_cohort
from snaplens.plans.conversion import (
    convert_files,
    load_feed_panel,
    require_complete_conversion,
)
from snaplens.plans.report_phase import build_report
from snaplens.plans.workspace import Workspace
from snaplens.plans.year_phase import build_year_tables, require_cohort_and_year_tables
from snaplens.sources.releases import Release
from snaplens.sources.scratch import Scratch


def run_analysis(
    panel: Panel,
    rules: RulePack,
    workspace: Workspace,
    window: YearWindow,
    force: bool = False,
    strict: bool = False,
) -> Release:
    """Build the cohort, the year tables and the report from converted editions. Return the report release.

    With `strict`, an edition without a year column fails the run.
    """
    build_cohort(panel, workspace, force=force)
    build_year_tables(workspace, window, force, strict, audited=True)
    return build_report(panel, rules, workspace, force, audited=True)


def build_feed_tables(
    workspace: Workspace, window: YearWindow, force: bool = False, strict: bool = False
) -> Panel:
    """Build the cohort and the year tables of all feeds from their converted files, and return the feeds' listings."""
    panel = load_feed_panel(workspace, force, strict)
    build_cohort(panel, workspace, force=force, renumber=True)
    build_year_tables(workspace, window, force, audited=True)
    return panel


def run_all(
    raw_files: DataFrame,
    rules: RulePack,
    workspace: Workspace,
    window: YearWindow,
    force: bool = False,
    skip_conversion: bool = False,
    csv_copies: bool = True,
    strict: bool = False,
) -> Release:
    """Convert the raw files, then run the other phases for all feeds at once. Every table has a feed_id column.

    A file without a year column is excluded, or fails the run if `strict` is set.
    """
    with Scratch():
        if skip_conversion:
            require_complete_conversion(workspace)
        else:
            convert_files(raw_files, workspace, force, csv_copies)
        return build_report(
            build_feed_tables(workspace, window, force, strict),
            rules,
            workspace,
            force,
            audited=True,
        )


def summarize_run(workspace: Workspace) -> DataFrame:
    """Return per-edition counts of cohort, recent, GPU, added and dropped systems from the published tables."""
    scope = workspace["cohort"].require("cohort").facts["scope"]
    year_tables = workspace["year_tables"].require("set of year tables")
    report = workspace["report"].require("report")
    file_keys = [*scope, "source_csv"]
    transitions = year_tables.read("edition_transitions").withColumnRenamed(
        "current_source_csv", "source_csv"
    )
    metric_dfs = [
        report.read("cohort_growth").selectExpr(
            *file_keys, "list_edition", "server_count AS cohort", "previous_count"
        ),
        report.read("gpu_system_growth").select(*file_keys, "amd_gpu_count"),
        year_tables.read("edition_build_year_counts").selectExpr(
            *file_keys, "server_count AS recent"
        ),
        transitions.select(*file_keys, "added", "dropped"),
    ]
    metrics = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), metric_dfs
    )
    return metrics.groupBy(*file_keys).agg(
        F.expr("max(list_edition) AS list_edition"),
        F.expr("sum(cohort) AS cohort_count"),
        F.expr("coalesce(sum(recent), 0) AS recent_count"),
        F.expr("sum(amd_gpu_count) AS gpu_count"),
        F.expr("if(count(previous_count) > 0, coalesce(sum(added), 0), NULL) AS added"),
        F.expr(
            "if(count(previous_count) > 0, coalesce(sum(dropped), 0), NULL) AS dropped"
        ),
    )


def export_results(workspace: Workspace) -> Release:
    """Publish the current cohort, year tables and report datasets as CSV, under results_csv, for use outside Spark."""
    cohort, year_tables = require_cohort_and_year_tables(workspace)
    tables = {"cohort": select_summary_columns_first(read_cohort(cohort))}
    for phase in (year_tables, workspace["report"].require("report")):
        tables |= {name: phase.read(name) for name in phase.tables}
    # CSV does not support complex types, such as the array of a row's source cells, so serialize them as JSON.
    for name, table in tables.items():
        tables[name] = table.withColumns(
            {
                column: F.to_json(column)
                for column, dtype in table.dtypes
                if "<" in dtype
            }
        )
    with workspace["results_csv"].publish() as release:
        release.write_all(tables, file_format="csv")
    return release

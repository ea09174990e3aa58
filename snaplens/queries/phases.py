"""Entry points for individual analysis phases, end-to-end runs and incremental refresh jobs."""

from pyspark.sql import DataFrame, SparkSession

from snaplens.functions.detection import AMD_PRODUCT_PATTERN, AMD_WORD_PATTERN
from snaplens.operators.counting import count_by, fill_editions
from snaplens.operators.trends import union_named_results
from snaplens.operators.years import YearWindow
from snaplens.plans import (
    cohort_phase,
    refresh,
    report_phase,
    result_files,
    runs,
    year_phase,
)
from snaplens.plans.conversion import convert_files
from snaplens.plans.edition_store import read_stored_panel
from snaplens.plans.workspace import Workspace
from snaplens.queries.inputs import ANCHOR_YEAR, load_panel, load_rules
from snaplens.sources.scratch import Scratch
from snaplens.sources.tables import read_table


def _read_reissues(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "edition_reissues"), read_table(
        spark, data_dir, "reissued_listings"
    )


def build_cohort_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    force: bool = False,
) -> DataFrame:
    """Write each edition's AMD processor systems and return the manifest of system counts."""
    release = cohort_phase.build_cohort(
        load_panel(spark, data_dir), Workspace(spark, output_dir), force=force
    )
    return release.read("manifest")


def build_year_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    anchor_year: int = ANCHOR_YEAR,
    force: bool = False,
    strict: bool = True,
) -> DataFrame:
    """Write the year tables for the cohort stored in `output_dir` and return the latest edition's recent systems.

    If `output_dir` is None, there is no previous output to reuse, so the cohort phase runs first. Editions without a
    year column fail the job unless `strict` is False.
    """
    workspace = Workspace(spark, output_dir)
    if output_dir is None:
        cohort_phase.build_cohort(load_panel(spark, data_dir), workspace)
    latest_df = year_phase.build_year_tables(
        workspace, YearWindow(anchor_year), force, strict
    ).read("latest_systems")
    columns = (
        "list_rank",
        "system_name",
        "site",
        "country",
        "build_year",
        "processor",
        "processor_generation",
        "rmax",
    )
    return latest_df.select(
        "server_key", "row_id", *columns, "source_file", "source_list", "window_label"
    )


def publish_result_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    anchor_year: int = ANCHOR_YEAR,
) -> DataFrame:
    """Export the cohort and build-year results as one CSV file each, then read back and return their records."""
    workspace = Workspace(spark, output_dir)
    cohort_phase.build_cohort(load_panel(spark, data_dir), workspace)
    year_phase.build_year_tables(workspace, YearWindow(anchor_year), audited=True)
    records_df = result_files.read_result_files(
        result_files.publish_result_files(workspace)
    )
    return records_df.selectExpr(
        "file_label", "record_no", "array_join(cells, '|', '') AS record_text"
    )


def recover_lost_editions(
    spark: SparkSession, data_dir: str, output_dir: str, anchor_year: int = ANCHOR_YEAR
) -> DataFrame:
    """Audit the cohort stored in `output_dir`, rebuild editions with missing rows, and return the audit report."""
    panel = load_panel(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    return cohort_phase.recover_cohort(panel, workspace, YearWindow(anchor_year)).read(
        "report"
    )


def build_report_datasets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    force: bool = False,
) -> DataFrame:
    """Publish the datasets for the nine report pages from the phase outputs in `output_dir` and return their index.

    If `output_dir` is None, there is no previous output to reuse, so the cohort and build-year phases run first.
    """
    panel = load_panel(spark, data_dir)
    rules = load_rules(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    if output_dir is None:
        return runs.run_analysis(panel, rules, workspace, YearWindow(ANCHOR_YEAR)).read(
            "index"
        )
    return report_phase.build_report(panel, rules, workspace, force).read("index")


def run_analysis_phases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    anchor_year: int = 2024,
    force: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Run the cohort, build-year and report phases for one anchor year and return a summary per edition."""
    panel = load_panel(spark, data_dir)
    rules = load_rules(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    runs.run_analysis(panel, rules, workspace, YearWindow(anchor_year), force, strict)
    return runs.summarize_run(workspace)


def run_all_from_raw_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    anchor_year: int = ANCHOR_YEAR,
    force: bool = False,
    skip_conversion: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Build each feed's cohort, year tables and report from its raw files and return the edition transitions."""
    raw_files_df = read_table(spark, data_dir, "raw_files")
    workspace = Workspace(spark, output_dir)
    rules = load_rules(spark, data_dir)
    window = YearWindow(anchor_year)
    runs.run_all(
        raw_files_df, rules, workspace, window, force, skip_conversion, strict=strict
    )
    return (
        workspace["year_tables"]
        .require("set of year tables")
        .read("edition_transitions")
    )


def build_feed_system_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    anchor_year: int = ANCHOR_YEAR,
    strict: bool = False,
) -> DataFrame:
    """Write each feed's cohort and latest systems with all source columns and return one row per stored cell."""
    workspace = Workspace(spark, output_dir)
    with Scratch():
        convert_files(
            read_table(spark, data_dir, "raw_files"), workspace, csv_copies=False
        )
        runs.build_feed_tables(workspace, YearWindow(anchor_year), strict=strict)
    tables = {
        "cohort": cohort_phase.read_cohort(workspace["cohort"].require("cohort")).rows,
        "latest_systems": workspace["year_tables"]
        .require("set of year tables")
        .read("latest_systems"),
    }
    cells_df = union_named_results("table_name", tables).selectExpr(
        "*", "posexplode(cells) AS (column_no, cell)"
    )
    return cells_df.selectExpr(
        "feed_id",
        "table_name",
        "source_csv",
        "row_id AS row_no",
        "column_no",
        "header[column_no] AS header",
        "cell",
    )


def build_feed_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    anchor_year: int = ANCHOR_YEAR,
) -> DataFrame:
    """Publish each feed's report from its raw files and return the counts for its trend panels."""
    raw_files_df = read_table(spark, data_dir, "raw_files")
    rules = load_rules(spark, data_dir)
    report = runs.run_all(
        raw_files_df,
        rules,
        Workspace(spark, output_dir),
        YearWindow(anchor_year),
        csv_copies=False,
    )
    return report_phase.trend_counts(report, ["feed_id"])


def refresh_changed_editions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    force: bool = False,
) -> DataFrame:
    """Upsert reissued files into the stored listings and cohort and return the action taken for each edition.

    Runs an initial load if nothing is stored yet. Then writes the highest-precedence version of each file, whether
    original or reissued, unless that version is already stored.
    """
    panel = load_panel(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    if workspace["listings"].current() is None:
        refresh.load_editions(panel, workspace)
    reissues_df, rows_df = _read_reissues(spark, data_dir)
    merged = read_stored_panel(
        refresh.load_editions(
            refresh.apply_reissues(panel, reissues_df, rows_df), workspace, force
        )
    )
    return (
        fill_editions(merged, count_by(merged))
        .join(workspace["cohort"].require("cohort").read("manifest"), "source_csv")
        .join(
            refresh.select_latest_reissues(panel.editions, reissues_df).select(
                "source_csv", "action"
            ),
            "source_csv",
            "left",
        )
        .selectExpr(
            "source_csv",
            "list_edition",
            "coalesce(action, 'kept') AS action",
            "server_count AS row_count",
            "amd_server_count",
        )
    )


def refresh_transitions_after_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    anchor_year: int = ANCHOR_YEAR,
) -> DataFrame:
    """Refresh the stored transitions for backfilled and corrected editions and return them with their change status.

    If no transitions are stored yet, first builds the cohort and transitions from the original editions.
    """
    panel = load_panel(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    window = YearWindow(anchor_year)
    if workspace["transitions"].current() is None:
        cohort_phase.build_cohort(panel, workspace)
        refresh.refresh_transitions(workspace, window)
    cohort_phase.build_cohort(
        refresh.apply_reissues(panel, *_read_reissues(spark, data_dir)), workspace
    )
    return refresh.refresh_transitions(workspace, window).read("transitions")


def rebuild_after_rule_change(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pattern: str = AMD_PRODUCT_PATTERN,
    old_pattern: str = AMD_WORD_PATTERN,
) -> DataFrame:
    """Rebuild the stored cohort with a new detection pattern and return the effect on each edition.

    The cohort is first refreshed with the old pattern to isolate the effect of the rule change.
    """
    panel = load_panel(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    cohort_phase.build_cohort(panel, workspace, old_pattern)
    return cohort_phase.apply_rule_change(panel, workspace, pattern).read("effect")

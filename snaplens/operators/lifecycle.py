"""Track each system's lifecycle across the editions of one list.

Per-system collections have at most one entry per edition, so they stay small even for hot keys.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snaplens.functions.labels import Label
from snaplens.functions.numbers import number
from snaplens.functions.text import trim_to_null
from snaplens.panel import Panel

# A change in any of these columns starts a new version of a system.
HARDWARE_COLUMNS = ("processor_generation", "accelerator", "total_cores")


def _find_consecutive_runs(
    systems: Panel, tracked_columns: tuple[str, ...], *aggregates: str
) -> DataFrame:
    """Find each system's maximal runs of consecutive editions with unchanged `tracked_columns`, numbered as run_no."""
    system_key = [*systems.scope, "server_key"]
    # Gaps and islands: edition_seq minus the row number is constant within a run.
    run_id = F.col("edition_seq") - F.row_number().over(
        Window.partitionBy(*system_key, *tracked_columns).orderBy("edition_seq")
    )
    bounds = (
        "min(edition_seq) AS from_seq",
        "max(edition_seq) AS to_seq",
        "max(last_seq) AS last_seq",
    )
    return (
        systems.rows.repartition(*system_key)
        .withColumn("run", run_id)
        .groupBy(*system_key, *tracked_columns, "run")
        .agg(*map(F.expr, (*bounds, *aggregates)))
        .withColumn(
            "run_no",
            F.row_number().over(Window.partitionBy(*system_key).orderBy("from_seq")),
        )
    )


def compute_listing_periods(panel: Panel) -> DataFrame:
    """Return each system's continuous listing periods with their first and last editions, length and best rank."""
    ranked = panel.with_columns(rank=number("list_rank")).systems("rank")
    periods = panel.with_names(
        _find_consecutive_runs(ranked, (), "min(rank) AS best_rank"),
        first_csv="from_seq",
        last_csv="to_seq",
    )
    return periods.selectExpr(
        *panel.scope,
        "server_key",
        "run_no AS spell_no",
        "first_csv",
        "last_csv",
        "to_seq - from_seq + 1 AS edition_count",
        "best_rank",
        "to_seq = last_seq AS ongoing",
    )


def version_history(panel: Panel) -> DataFrame:
    """Build an SCD Type 2 history of each system's hardware. valid_to_csv is exclusive, and null if still current."""
    cleaned = {column: trim_to_null(column) for column in HARDWARE_COLUMNS}
    hardware = panel.systems(*HARDWARE_COLUMNS).with_columns(**cleaned)
    versions = _find_consecutive_runs(hardware, HARDWARE_COLUMNS).selectExpr(
        "*", "to_seq + 1 AS next_seq"
    )
    return panel.with_names(
        versions, valid_from_csv="from_seq", valid_to_csv="next_seq"
    ).selectExpr(
        *panel.scope,
        "server_key",
        "run_no AS version_no",
        "valid_from_csv",
        "valid_to_csv",
        *HARDWARE_COLUMNS,
    )


def compute_retention(panel: Panel) -> DataFrame:
    """Group systems by their first edition and compute retention in every later edition, including zero counts."""
    scope = panel.scope
    histories = panel.rows.groupBy(*scope, "last_seq", "server_key").agg(
        F.expr("collect_set(edition_seq) AS listed")
    )
    curves = (
        histories.selectExpr(
            *scope,
            "last_seq",
            "array_min(listed) AS entry_seq",
            "explode(listed) AS edition_seq",
        )
        .groupBy(*scope, "last_seq", "entry_seq", "edition_seq")
        .agg(F.expr("count(*) AS systems"))
        .groupBy(*scope, "last_seq", "entry_seq")
        .agg(F.expr("map_from_entries(collect_list((edition_seq, systems))) AS curve"))
    )
    points = curves.selectExpr(
        "*", "explode(sequence(entry_seq, last_seq)) AS edition_seq"
    ).selectExpr(
        "*",
        "curve[entry_seq] AS entered",
        "coalesce(curve[edition_seq], 0) AS still_listed",
    )
    return panel.with_names(
        points, entry_csv="entry_seq", source_csv="edition_seq"
    ).selectExpr(
        *scope,
        "entry_csv",
        "source_csv",
        "edition_seq - entry_seq AS editions_later",
        "entered",
        "still_listed",
        "still_listed / entered AS retention",
    )


def survival(panel: Panel, label: Label) -> DataFrame:
    """Compute Kaplan-Meier curves for the duration of each system's first listing period, by its label at entry.

    Systems in the first edition are excluded because their entry was not observed. Ongoing periods are right-censored.
    """
    scope = panel.scope
    input_columns = sorted(label.reads)
    histories = panel.rows.groupBy(*scope, "last_seq", "server_key").agg(
        F.expr("sort_array(collect_set(edition_seq)) AS listed"),
        F.min(F.struct("edition_seq", "row_id", *input_columns)).alias("debut"),
    )
    duration_counts = (
        histories.where("listed[0] > 1")
        .selectExpr(
            "*",
            "debut.*",
            "size(filter(listed, (seq, i) -> seq - i = listed[0])) AS duration",
        )
        .groupBy(
            *scope,
            *input_columns,
            "duration",
            F.expr("edition_seq + duration > last_seq AS is_censored"),
        )
        .agg(F.expr("count(*) AS systems"))
    )
    event_table = duration_counts.groupBy(*scope, label.column, "duration").agg(
        F.expr("sum(if(is_censored, 0, systems)) AS exits"),
        F.expr("sum(if(is_censored, systems, 0)) AS censored"),
    )
    window = Window.partitionBy(*scope, label.name)
    return (
        event_table.withColumn(
            "at_risk",
            F.sum(F.expr("exits + censored")).over(window.orderBy(F.desc("duration"))),
        )
        .withColumn(
            "survival",
            F.product(F.expr("1 - exits / at_risk")).over(window.orderBy("duration")),
        )
        .select(
            *scope, label.name, "duration", "at_risk", "exits", "censored", "survival"
        )
    )

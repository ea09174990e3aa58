"""Maintain each feed's working files: one converted CSV and one cohort CSV per source file.

A release contains the files it wrote and `outputs`, a log of all current files. The log is keyed by feed_id and
output_path and records each file's csv_path, its input timestamp, and the release that stores it.
`damaged` lists the source files that failed to decode. A repair is planned from these two tables, the source file names
and timestamps, and a check of which outputs exist. It decodes only the required files, and none if the store is intact
and up to date.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplens.functions.file_names import cohort_file_name
from snaplens.plans.exports import build_cohort_blocks
from snaplens.plans.workspace import Workspace
from snaplens.sources import csv_files
from snaplens.sources.decoding import BLOCK_SCHEMA
from snaplens.sources.raw_files import READABLE_FORMATS, decode, get_source_files
from snaplens.sources.releases import Release
from snaplens.sources.scratch import as_table, materialize

_OUTPUT_KEY = ["feed_id", "output_path"]
_PROVENANCE_COLUMN_COUNT = 2


def _expected_outputs(raw_files: DataFrame) -> DataFrame:
    """Return the converted and cohort outputs expected for each usable source file, based on file names only."""
    outputs_expr = "stack(2, 'csv/' || source_csv, false, 'cohort/' || amd_csv, true) AS (output_path, is_cohort)"
    return (
        get_source_files(raw_files)
        .where(f"NOT shares_stem AND file_format IN {READABLE_FORMATS}")
        .withColumn("amd_csv", cohort_file_name("source_csv"))
        .selectExpr(
            "file_id",
            "feed_id",
            "source_csv",
            "amd_csv",
            "file_format",
            "modified_at AS input_at",
            outputs_expr,
        )
    )


def bootstrap_store(
    raw_files: DataFrame, working_files: DataFrame, workspace: Workspace
) -> Release:
    """Initialize a store with only the outputs listed in `working_files`, using their recorded timestamps."""
    listed_outputs = working_files.groupBy(*_OUTPUT_KEY).agg(
        F.max("modified_at").alias("modified_at")
    )
    placeholders = (
        "string(NULL) AS csv_path",
        "int(NULL) AS stored_in",
        "0L AS row_count",
        "bigint(NULL) AS decoded_id",
    )
    plan = materialize(
        _expected_outputs(raw_files)
        .join(listed_outputs, _OUTPUT_KEY)
        .selectExpr("*", "'adopted' AS action", *placeholders)
    )
    return _publish_outputs(raw_files, plan, plan.select("file_id").limit(0), workspace)


def repair_outputs(raw_files: DataFrame, workspace: Workspace) -> Release:
    """Rewrite missing outputs (`action` is 'restored') and stale outputs ('refreshed'), leaving the rest unchanged.

    An output is stale if its input is newer or was just rewritten. A cohort file's input is the converted file.
    """
    previous_release = workspace["working_files"].require("store of working files")
    logged_outputs = previous_release.read("outputs")
    damaged = previous_release.read("damaged")
    existing_tables = csv_files.find_existing_tables(
        logged_outputs, previous_release.folders("csv")
    )
    existing_outputs = logged_outputs.join(
        existing_tables, "csv_path", "left_semi"
    ).drop("is_cohort", "action")
    converted_filter = "FILTER (WHERE NOT is_cohort)"
    output_state = materialize(
        _expected_outputs(raw_files)
        .join(damaged, "file_id", "left_anti")
        .join(existing_outputs, _OUTPUT_KEY, "left")
    )
    conversion_state = output_state.groupBy("feed_id", "source_csv").agg(
        F.expr(
            f"any(modified_at IS NULL OR modified_at < input_at) {converted_filter} AS is_converted_anew"
        ),
        F.expr(
            f"max(greatest(modified_at, input_at)) {converted_filter} AS converted_at"
        ),
    )
    action_expr = """CASE
        WHEN modified_at IS NULL THEN 'restored'
        WHEN is_converted_anew OR modified_at < converted_at THEN 'refreshed'
        ELSE 'kept' END"""
    plan = output_state.join(conversion_state, ["feed_id", "source_csv"]).withColumns(
        {
            "action": F.expr(action_expr),
            "modified_at": F.greatest("modified_at", "converted_at"),
        }
    )
    return _publish_outputs(raw_files, materialize(plan), damaged, workspace)


def _decode_pending_files(raw_files: DataFrame, plan: DataFrame) -> DataFrame:
    """Return decoded blocks for files that have an output to write or have not yet been checked for corruption."""
    pending_outputs = plan.where("action <> 'kept' OR decoded_id <> file_id")
    pending_files = pending_outputs.selectExpr(
        "file_id", "feed_id", "source_csv", "file_format", "input_at AS modified_at"
    ).distinct()
    if pending_outputs.isEmpty():
        return plan.sparkSession.createDataFrame(
            [], f"{pending_files.schema.toDDL()}, {BLOCK_SCHEMA}"
        ).limit(0)
    return as_table(decode(raw_files, pending_files))


def _output_blocks(blocks: DataFrame) -> DataFrame:
    common_columns = ["feed_id", "header", "first_row_no", "rows"]
    converted_blocks = blocks.selectExpr(
        "'csv/' || source_csv AS output_path", *common_columns
    )
    return converted_blocks.union(
        build_cohort_blocks(blocks).selectExpr("'cohort/' || amd_csv", *common_columns)
    )


def _publish_outputs(
    raw_files: DataFrame, plan: DataFrame, damaged: DataFrame, workspace: Workspace
) -> Release:
    is_unchanged = F.col("action") == "kept"
    retained_releases = sorted(
        row.stored_in
        for row in plan.where(is_unchanged).select("stored_in").distinct().collect()
    )
    with workspace["working_files"].publish() as release:
        csv_root = release.add_folder("csv", keep=retained_releases)
        decoded_blocks = _decode_pending_files(raw_files, plan)
        damaged = damaged.union(
            decoded_blocks.where("header IS NULL").select("file_id")
        )
        blocks = _output_blocks(decoded_blocks.where("header IS NOT NULL")).join(
            plan.where(~is_unchanged), _OUTPUT_KEY, "left_semi"
        )
        blocks = csv_files.materialize_by_width(blocks)
        csv_files.write_whole_files(blocks, csv_root, _OUTPUT_KEY)

        row_counts = blocks.groupBy(*_OUTPUT_KEY, "header").agg(
            F.expr("sum(size(rows)) AS size")
        )
        column_updates = {
            "csv_path": csv_files.table_path(csv_root, _OUTPUT_KEY),
            "stored_in": release.number,
            "row_count": F.col("size"),
        }
        current_outputs = as_table(
            plan.join(damaged, "file_id", "left_anti")
            .join(row_counts, _OUTPUT_KEY, "left")
            .withColumns(
                {
                    column: F.when(is_unchanged, F.col(column)).otherwise(value)
                    for column, value in column_updates.items()
                }
            )
        )
        output_log = current_outputs.selectExpr(
            *_OUTPUT_KEY,
            "is_cohort",
            "action",
            "modified_at",
            *column_updates,
            "file_id AS decoded_id",
        )
        cohort_outputs = current_outputs.where("is_cohort")
        manifest = cohort_outputs.selectExpr(
            "feed_id", "source_csv", "amd_csv", "row_count AS amd_server_count"
        )
        release.write_all(
            {"outputs": output_log, "manifest": manifest, "damaged": damaged}
        )
    return release


def compute_output_stats(release: Release) -> DataFrame:
    """Read back each current output and count its rows and non-empty cells, excluding provenance columns."""
    outputs = release.read("outputs").drop("row_count")
    table_stats = csv_files.compute_table_stats(
        outputs, release.folders("csv"), "feed_id bigint, output_path string"
    )
    output_stats = outputs.join(table_stats, "csv_path", "left").fillna(0)
    source_cells_expr = f"filled_cells - if(is_cohort, {_PROVENANCE_COLUMN_COUNT} * row_count, 0) AS filled_cells"
    return output_stats.selectExpr(
        *_OUTPUT_KEY, "action", "row_count", source_cells_expr
    )

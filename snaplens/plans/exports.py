"""Export harmonized tables, per-file cohorts and per-edition CSV files for use in other tools."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplens.functions.detection import has_amd_generation
from snaplens.functions.file_names import cohort_file_name, edition_key, list_label
from snaplens.functions.headers import ROLES, HeaderMatcher, find_header_index
from snaplens.functions.keys import system_key
from snaplens.operators.layouts import (
    HeaderOverrides,
    bind_roles,
    bound_roles,
    harmonize,
    unbound_cells,
)
from snaplens.operators.lookup import LookupTable
from snaplens.operators.ordered import key_hash
from snaplens.panel import Panel
from snaplens.plans.workspace import Workspace
from snaplens.session import run_concurrently
from snaplens.sources import csv_files
from snaplens.sources.raw_files import get_file_headers, decode_valid_blocks
from snaplens.sources.releases import Release
from snaplens.sources.scratch import as_table, materialize
from snaplens.sources.tables import CELL_COLUMNS

HARMONIZED_COLUMNS = (
    *(
        "feed_id",
        "source_csv",
        "row_no",
        "list_edition",
        "source_list",
        "server_key",
        "build_year",
    ),
    *[column for column in CELL_COLUMNS if column in ROLES],
)

# Indices of the summary columns, which precede the two provenance columns in an exported cohort.
_SUMMARY_INDICES_SQL = """array(
    list_rank_at, system_name_at, site_at, country_at, year_built_at, any_processor_at, processor_generation_at, rmax_at
)"""


def publish_harmonized(
    raw_files: DataFrame, workspace: Workspace, overrides: HeaderOverrides = None
) -> Release:
    """Publish the rows of all valid files as the `systems` table, plus a `files` catalog with their column roles.

    The table is partitioned by list date and sorted by feed and file within each partition, so filtering on one edition
    skips most other data. Cells that map to no role are kept with their headers in other_cells.
    """
    blocks = materialize(
        decode_valid_blocks(raw_files).withColumn(
            "list_edition", edition_key("source_csv")
        )
    )
    sort_keys = ("list_edition", "feed_id", "source_csv")
    clustered = blocks.repartitionByRange(
        *sort_keys, "first_row_no"
    ).sortWithinPartitions(*sort_keys, "first_row_no")
    systems = harmonize(clustered, overrides).select(
        *HARMONIZED_COLUMNS, unbound_cells().alias("other_cells")
    )
    files = bind_roles(get_file_headers(blocks), overrides).select(
        "file_id", *sort_keys, "row_count", "header", bound_roles().alias("roles")
    )
    with workspace["harmonized"].publish() as release:
        writes = [
            partial(
                release.write,
                "systems",
                systems.sortWithinPartitions(*sort_keys, "row_no"),
                ["list_edition"],
            ),
            partial(release.write, "files", files),
        ]
        run_concurrently(workspace.spark, writes)
    return release


def _with_export_order(blocks: DataFrame) -> DataFrame:
    """Add the indices of the columns exported before and after the provenance columns, which replace existing ones."""
    data_indices = "filter(sequence(0, size(header) - 1), i -> header[i] NOT IN ('source_file', 'source_list'))"
    return (
        blocks.withColumn(
            "any_processor_at", find_header_index(HeaderMatcher("processor"))
        )
        .selectExpr(
            "*", f"array_distinct(array_compact({_SUMMARY_INDICES_SQL})) AS front"
        )
        .selectExpr("*", f"array_except({data_indices}, front) AS back")
    )


def _in_export_order(values: str, provenance: str) -> str:
    return f"transform(front, i -> {values}[i]) || array({provenance}) || transform(back, i -> {values}[i])"


def _filter_blocks_to_cohort(blocks: DataFrame) -> DataFrame:
    """Filter each block to its cohort listings, keeping duplicates. Order columns for export and add system `keys`."""
    suffixed_names = "transform(sequence(1, size(stamped)), n -> name || '.' || n)"
    unique_header = f"""aggregate(stamped, CAST(array() AS array<string>), (names, name) -> array_append(names,
        if(array_contains(names, name), array_except({suffixed_names}, names || stamped)[0], name)))"""
    key = system_key(
        "get(member.cells, {}_at)", "{}_at IS NOT NULL", "first_row_no + member.place"
    )

    def to_cohort_member(cells: Column, position: Column) -> Column:
        is_member = has_amd_generation(F.get(cells, "processor_generation_at"))
        return F.when(
            is_member, F.struct(cells.alias("cells"), position.alias("place"))
        )

    return (
        _with_export_order(bind_roles(blocks))
        .withColumns(
            {
                "amd_csv": cohort_file_name("source_csv"),
                "source_list": list_label("source_csv"),
                "stamped": F.expr(
                    _in_export_order("header", "'source_file', 'source_list'")
                ),
                "members": F.array_compact(F.transform("rows", to_cohort_member)),
            }
        )
        .selectExpr(
            *("file_id", "feed_id", "source_csv", "amd_csv", "modified_at"),
            f"if(size(array_distinct(stamped)) = size(stamped), stamped, {unique_header}) AS header",
            "first_row_no",
            f"transform(members, member -> {_in_export_order('member.cells', 'source_csv, source_list')}) AS rows",
            f"transform(members, member -> {key}) AS keys",
        )
    )


def _find_duplicate_positions(cohort_blocks: DataFrame) -> DataFrame:
    """Return `repeats`, the positions of rows whose system appears earlier in the file, for each affected block_id."""
    keys = ["file_id", "server_key"]
    position = F.struct("first_row_no", "block_id", "place")
    rows = cohort_blocks.selectExpr(
        "file_id", "first_row_no", "block_id", "posexplode(keys) AS (place, server_key)"
    )
    systems = rows.groupBy(key_hash(keys), *keys).agg(
        F.min(position).alias("first"), F.count("*").alias("copies")
    )
    duplicates = LookupTable.of(systems.where("copies > 1").drop("_key_hash")).attach(
        rows, keys, load=F.col("copies")
    )
    return (
        duplicates.where(position != F.col("first"))
        .groupBy("block_id")
        .agg(F.collect_list("place").alias("repeats"))
    )


def build_cohort_blocks(blocks: DataFrame) -> DataFrame:
    """Return each decoded file's cohort as the blocks of its amd_csv, keeping all columns with the summary ones first.

    Duplicate column names get the first unused suffix (.1, .2 and so on).

    The blocks are scanned once and the result is materialized. Rows stay in their blocks: only their keys are shuffled,
    to deduplicate the systems within each file.
    """
    members = as_table(
        _filter_blocks_to_cohort(blocks).withColumn(
            "block_id", F.monotonically_increasing_id()
        )
    )
    flagged = LookupTable.of(_find_duplicate_positions(members)).attach(
        members, ["block_id"], "left", load=F.lit(1)
    )
    dedup_sql = "if(repeats IS NULL, rows, filter(rows, (cells, place) -> NOT array_contains(repeats, place)))"
    return flagged.withColumn("rows", F.expr(dedup_sql)).drop(
        "block_id", "keys", "repeats"
    )


def export_cohort_files(raw_files: DataFrame, workspace: Workspace) -> Release:
    """Write each valid file's cohort as CSV, plus a `manifest` with its row count, columns and csv_path."""
    file_keys = ["feed_id", "amd_csv"]
    with workspace["cohort_files"].publish() as release:
        cohort_blocks = build_cohort_blocks(decode_valid_blocks(raw_files))
        manifest = (
            cohort_blocks.groupBy("file_id", *file_keys, "header")
            .agg(F.expr("sum(size(rows)) AS amd_server_count"))
            .withColumn("column_order", F.array_join("header", "|"))
            .withColumn(
                "csv_path", csv_files.table_path(release.path("csv"), file_keys)
            )
        )
        writes = [
            partial(release.write, "manifest", manifest.drop("header")),
            partial(
                csv_files.write_whole_files,
                cohort_blocks,
                release.add_folder("csv"),
                file_keys,
            ),
        ]
        run_concurrently(workspace.spark, writes)
    return release


def export_editions(panel: Panel, workspace: Workspace) -> Release:
    """Write each edition as CSV in row order, with the columns present in its source file.

    The `editions` table records each edition's header and csv_path.
    """
    column_names = F.lit(list(CELL_COLUMNS))
    file_keys = ["source_csv"]
    layouts = panel.editions.select(
        "source_csv", F.array_intersect("present_columns", column_names).alias("header")
    )
    rows = csv_files.apply_layouts(panel.rows, CELL_COLUMNS, layouts, file_keys)
    with workspace["editions_csv"].publish() as release:
        file_index = layouts.withColumn(
            "csv_path", csv_files.table_path(release.path("csv"), file_keys)
        )
        writes = [
            partial(
                csv_files.write_row_files,
                layouts,
                rows,
                release.add_folder("csv"),
                file_keys,
                ["row_id"],
                split=True,
            ),
            partial(release.write, "editions", file_index.hint("rebalance")),
        ]
        run_concurrently(workspace.spark, writes)
    return release


def compute_export_stats(release: Release) -> DataFrame:
    """Count rows, non-null cells and characters per edition of an `export_editions` release with Spark's CSV reader."""
    stats = (
        csv_files.read_tables(
            release.series.spark, release.path("csv"), "source_csv string"
        )
        .groupBy(F.expr("source_csv AS folder"))
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("sum(size(array_compact(cells))) AS filled_cells"),
            F.expr("sum(length(concat_ws('', cells))) AS char_count"),
        )
    )
    editions = release.read("editions").select(
        "source_csv", csv_files.safe_partition_value("source_csv").alias("folder")
    )
    return editions.join(stats, "folder", "left").fillna(0).drop("folder")

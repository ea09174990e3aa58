"""Conversion phase: decode each feed's list files once and record unusable files as rejected."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplens.errors import DamagedStoreError, MissingInputError, format_file_list
from snaplens.operators.layouts import (
    ROLE_INDEX_COLUMNS,
    PLACES_VERSION,
    blocks_to_listings,
    with_role_indices,
    with_present_columns,
)
from snaplens.panel import Panel
from snaplens.plans.workspace import Workspace
from snaplens.plans.year_phase import require_year_column
from snaplens.session import run_concurrently
from snaplens.sources.csv_files import (
    find_existing_tables,
    table_path,
    with_width,
    write_whole_files,
)
from snaplens.sources.raw_files import READABLE_FORMATS, decode, get_source_files
from snaplens.sources.releases import Release
from snaplens.sources.scratch import materialize

_FILE_KEY = ["feed_id", "source_csv"]
# A file must be reconverted when any of these columns changes.
_VERSION_COLUMNS = ["feed_id", "file_name", "file_id", "modified_at", "shares_stem"]

_OUTCOME_SQL = f"""CASE
    WHEN shares_stem THEN 'duplicate_stem'
    WHEN file_format NOT IN {READABLE_FORMATS} THEN 'unsupported'
    WHEN header IS NULL THEN 'damaged'
    ELSE 'converted' END AS outcome"""


def _build_file_log(blocks: DataFrame, release: Release) -> DataFrame:
    files = blocks.groupBy(
        *_VERSION_COLUMNS,
        "source_csv",
        "file_format",
        "header",
        "row_count",
        *ROLE_INDEX_COLUMNS,
    ).agg(
        F.expr("sum(size(array_compact(flatten(rows)))) AS filled_cells"),
        F.expr("count(*) AS block_count"),
    )
    csv_path = F.when(
        F.isnotnull("header") & release.facts["csv_copies"],
        table_path(release.path("csv"), _FILE_KEY),
    )
    return with_present_columns(files.withColumn("csv_path", csv_path)).selectExpr(
        *_VERSION_COLUMNS,
        "source_csv",
        _OUTCOME_SQL,
        "header",
        "row_count",
        "array_size(header) AS column_count",
        "if(header IS NULL, NULL, filled_cells) AS filled_cells",
        f"{release.number} AS stored_in",
        "block_count",
        "csv_path",
        "present_columns",
    )


def _has_current_role_indices(release: Release) -> bool:
    return release.facts.get("places") == PLACES_VERSION


def _find_files_with_missing_blocks(release: Release) -> DataFrame:
    """Return the rows of `files` that have missing decoded blocks."""
    blocks = release.read("blocks", part_column="stored_in", salvage=True)
    block_counts = blocks.groupBy("file_id", "stored_in").agg(
        F.count("*").alias("block_count")
    )
    return release.read("files").join(block_counts, block_counts.columns, "left_anti")


def require_complete_conversion(workspace: Workspace) -> None:
    """Raise unless a previous run converted the files and all their rows are still stored."""
    release = workspace["converted"].require("conversion")
    if not release.is_intact("files"):
        raise DamagedStoreError(
            "The conversion has lost its log; convert the files again"
        )
    if damaged := format_file_list(
        _find_files_with_missing_blocks(release).select("feed_id", "file_name")
    ):
        raise DamagedStoreError(
            f"Converted files have lost rows; convert them again: {damaged}"
        )


def convert_files(
    raw_files: DataFrame,
    workspace: Workspace,
    force: bool = False,
    csv_copies: bool = True,
) -> Release:
    """Incrementally convert new or changed source files.

    The release contains `files` (each source file's outcome and the release that stores it), `set_aside` (rejected
    files) and `blocks` (decoded data for downstream phases). With `csv_copies`, each file is also written as CSV to
    the directory given by csv_path in `files`, preserving its headers and row order. Files with a missing CSV copy
    or missing blocks are reconverted.

    Header roles are resolved once here and their column indices are stored with the blocks, so changing the header
    matching rules reconverts all files.
    """
    pending = materialize(
        get_source_files(raw_files).select(
            *_VERSION_COLUMNS, "source_csv", "file_format"
        )
    )
    if pending.isEmpty():
        raise MissingInputError("There is no csv, tsv, xlsx or xls file to convert")

    previous = None if force else workspace["converted"].current()
    unchanged, retained_parts, metadata = (
        None,
        [],
        {"csv_copies": csv_copies, "places": PLACES_VERSION},
    )
    if previous and previous.has_facts(**metadata) and previous.is_intact("files"):
        file_log = previous.read("files")
        existing_csvs = find_existing_tables(file_log, previous.folders("csv"))
        damaged = file_log.where("csv_path IS NOT NULL").join(
            existing_csvs, "csv_path", "left_anti"
        )
        damaged = damaged.unionByName(_find_files_with_missing_blocks(previous))
        unchanged = materialize(
            file_log.join(pending, _VERSION_COLUMNS, "left_semi").join(
                damaged, "file_id", "left_anti"
            )
        )
        pending = pending.join(unchanged, _VERSION_COLUMNS, "left_anti")
        if (
            pending.isEmpty()
            and unchanged.count() == file_log.count()
            and previous.is_intact()
        ):
            return previous
        retained_parts = sorted(
            row.stored_in for row in unchanged.select("stored_in").distinct().collect()
        )

    with workspace["converted"].publish(**metadata) as release:
        decoded = with_width(
            with_role_indices(decode(raw_files, pending, only_if=~F.col("shares_stem")))
        )
        release.write(
            "blocks",
            decoded,
            partition_by=["width"] if csv_copies else [],
            keep=retained_parts,
        )
        blocks = release.read("blocks", part_column="stored_in").where(
            f"stored_in = {release.number}"
        )
        readable = blocks.where("width > 0")

        def write_log() -> None:
            files = _build_file_log(blocks, release)
            release.write("files", files.unionByName(unchanged) if unchanged else files)
            rejected = release.read("files").where("outcome <> 'converted'")
            release.write(
                "set_aside",
                rejected.select("file_id", "feed_id", "file_name", "outcome"),
            )

        write_csv_copies = partial(
            write_whole_files,
            readable,
            release.add_folder("csv", keep=retained_parts),
            _FILE_KEY,
        )
        run_concurrently(
            workspace.spark,
            [write_log, write_csv_copies] if csv_copies else [write_log],
        )
    return release


def read_converted_blocks(release: Release) -> DataFrame:
    """Read the blocks for the current version of each converted file."""
    blocks = release.read("blocks", part_column="stored_in").where("header IS NOT NULL")
    if len(release.parts("blocks")) > 1:
        blocks = blocks.join(
            release.read("files"), ["file_id", "stored_in"], "left_semi"
        )
    return blocks.drop(
        "stored_in", *([] if _has_current_role_indices(release) else ROLE_INDEX_COLUMNS)
    )


def select_editions(
    workspace: Workspace, force: bool = False, strict: bool = False
) -> Release:
    """Publish valid converted files (`editions`) and rejected files (`set_aside`) to feed_editions.

    Files without a year column are rejected because the build-year tables require one. With `strict`, such a file
    fails the run instead.
    """
    converted = workspace["converted"].require("conversion")
    missing_year_sql = (
        "outcome = 'converted' AND NOT array_contains(present_columns, 'year_built')"
    )
    outcome = F.expr(f"if({missing_year_sql}, 'no_year_column', outcome)")
    files = converted.read("files")
    if not _has_current_role_indices(converted):
        files = materialize(with_present_columns(files.drop("present_columns")))
    files = files.withColumn("outcome", outcome)
    if strict:
        require_year_column(
            files.where("outcome = 'no_year_column'").select("feed_id", "file_name")
        )
    if not force and (
        current := workspace["feed_editions"].built_from(converted=converted.token)
    ):
        return current
    with workspace["feed_editions"].publish(converted=converted.token) as release:
        release.write_all(
            {
                "editions": files.where("outcome = 'converted'").select(
                    "feed_id", "source_csv", "file_id", "modified_at", "present_columns"
                ),
                "set_aside": files.where("outcome <> 'converted'").select(
                    "file_id", "feed_id", "file_name", "outcome"
                ),
            }
        )
    return release


def load_feed_panel(
    workspace: Workspace, force: bool = False, strict: bool = False
) -> Panel:
    """Load the converted files as a panel with one independent series per feed."""
    editions = select_editions(workspace, force, strict).read("editions")
    blocks = read_converted_blocks(workspace["converted"].require("conversion"))
    return Panel.of(editions, blocks_to_listings(blocks, "feed_id"), scope=["feed_id"])

"""Streaming ingestion of list files, where each new version supersedes the previous one.

Each micro-batch appends to two tables: `log` (its version count and latest load status per file name) and `blocks`
(the decoded rows). `read_file_states` and `read_loaded_rows` return the current state, excluding superseded versions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from snaplens.functions.detection import has_amd_generation
from snaplens.operators.layouts import harmonize
from snaplens.sources.raw_files import (
    READABLE_FORMATS,
    decode,
    get_file_headers,
    get_latest_versions,
    with_source_csv,
)
from snaplens.sources.releases import Release, Releases
from snaplens.streaming import sink

_FILE_KEY = ["feed_id", "file_name"]

_OUTCOME_SQL = f"""CASE
    WHEN file_format NOT IN {READABLE_FORMATS} THEN 'unsupported'
    WHEN header IS NULL THEN 'damaged'
    ELSE 'loaded' END"""


def start_file_ingestion_stream(
    raw_files: DataFrame, target: Releases, interval: str | None = None
) -> StreamingQuery:
    """Ingest a stream of raw files. Only the latest version so far is decoded, even if it turns out to be corrupt."""
    return sink.start(raw_files, target, _load_batch, interval)


def read_file_states(release: Release) -> DataFrame:
    """Return each source file's latest version, version count, load outcome, and row and AMD server counts."""
    return _compact_log(release.read("log")).select(
        *_FILE_KEY,
        "status.file_id",
        "version_count",
        "status.outcome",
        "status.row_count",
        "status.amd_server_count",
    )


def read_loaded_rows(release: Release) -> DataFrame:
    """Return the harmonized rows from the latest version of each loaded file."""
    return harmonize(_filter_latest_versions(release.read("blocks"), release))


def _load_batch(batch: DataFrame, previous: Release | None, release: Release) -> None:
    incoming = with_source_csv(get_latest_versions(batch))
    new_versions = (
        _drop_stale_versions(incoming, previous.read("log")) if previous else incoming
    )
    with sink.cached(
        decode(batch, new_versions.drop("version_count", "stem"))
    ) as blocks:
        log_entries = incoming.select(*_FILE_KEY, "version_count").join(
            _build_load_statuses(blocks), _FILE_KEY, "left"
        )
        sink.append(release, previous, "log", log_entries, compact=_compact_log)
        sink.append(
            release,
            previous,
            "blocks",
            blocks,
            compact=lambda df: _filter_latest_versions(df, release),
        )


def _drop_stale_versions(incoming: DataFrame, log: DataFrame) -> DataFrame:
    loaded = log.selectExpr(
        "feed_id AS loaded_feed", "file_name AS loaded_name", "status"
    )
    is_stale = """loaded_feed = feed_id AND loaded_name = file_name
        AND (status.modified_at, status.file_id) >= (modified_at, file_id)"""
    return incoming.join(loaded, F.expr(is_stale), "left_anti")


def _build_load_statuses(blocks: DataFrame) -> DataFrame:
    amd_listings = harmonize(blocks).where(has_amd_generation())
    amd_counts = amd_listings.groupBy("file_id").agg(
        F.expr("count(DISTINCT server_key) AS members")
    )
    cohort_size = "if(header IS NULL, NULL, coalesce(members, 0))"
    status = f"struct(modified_at, file_id, {_OUTCOME_SQL} AS outcome, row_count, {cohort_size} AS amd_server_count)"
    return (
        get_file_headers(blocks)
        .join(amd_counts, "file_id", "left")
        .selectExpr(*_FILE_KEY, f"{status} AS status")
    )


def _compact_log(log: DataFrame) -> DataFrame:
    return log.groupBy(*_FILE_KEY).agg(
        F.expr("sum(version_count) AS version_count"), F.expr("max(status) AS status")
    )


def _filter_latest_versions(blocks: DataFrame, release: Release) -> DataFrame:
    return blocks.join(read_file_states(release), "file_id", "left_semi")

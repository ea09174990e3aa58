"""Streaming queries that process all available input and return the current result.

When rerun with the same `output_dir`, they resume from their checkpoint and read only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from snaplens.operators.years import YearWindow
from snaplens.panel import Panel
from snaplens.plans.workspace import Workspace
from snaplens.queries.inputs import ANCHOR_YEAR
from snaplens.sources.tables import read_table, stream_table
from snaplens.streaming import listings
from snaplens.streaming.raw_files import read_file_states, start_file_ingestion_stream


def _load_streaming_panel(spark: SparkSession, data_dir: str) -> Panel:
    return Panel.of(
        read_table(spark, data_dir, "editions"),
        stream_table(spark, data_dir, "listings"),
    )


def stream_raw_file_loads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally ingest list files, replacing older versions, and return the state of each file."""
    target = Workspace(spark, output_dir)["loaded_files"]
    start_file_ingestion_stream(
        stream_table(spark, data_dir, "raw_files"), target
    ).awaitTermination()
    return read_file_states(target.require("batch"))


def stream_cohort_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    anchor_year: int = ANCHOR_YEAR,
    buckets: int = 32,
) -> DataFrame:
    """Incrementally count cohort systems by edition and recent build year, handling out-of-order listings."""
    target = Workspace(spark, output_dir)["cohort_counts"]
    query = listings.start_cohort_counts_stream(
        _load_streaming_panel(spark, data_dir),
        target,
        YearWindow(anchor_year),
        buckets=buckets,
    )
    query.awaitTermination()
    return target.require("batch").read("counts")


def stream_edition_churn(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally track cohort systems retained, added and dropped between editions, handling late-arriving rows."""
    target = Workspace(spark, output_dir)["edition_churn"]
    listings.start_edition_churn_stream(
        _load_streaming_panel(spark, data_dir), target
    ).awaitTermination()
    return target.require("batch").read("churn")


def stream_country_leaderboards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally track the three top-ranked AMD processor listings per country and edition."""
    target = Workspace(spark, output_dir)["country_leaderboards"]
    listings.start_country_leaderboards_stream(
        _load_streaming_panel(spark, data_dir), target
    ).awaitTermination()
    return target.require("batch").read("leaderboards")


def stream_arrival_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count total and late-arriving rows by edition and arrival date."""
    target = Workspace(spark, output_dir)["arrival_monitor"]
    listings.start_arrival_monitor_stream(
        _load_streaming_panel(spark, data_dir), target
    ).awaitTermination()
    return target.require("batch").read("arrivals")

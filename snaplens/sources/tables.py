"""Input table schemas and readers. Each table is a Parquet file or folder at `<data_dir>/<name>.parquet`."""

import re

from pyspark.sql import DataFrame, SparkSession

# The data columns of a listing, in file order. All are raw strings, exactly as published in the list.
CELL_COLUMNS = (
    "list_rank",
    "system_id",
    "system_name",
    "site",
    "site_id",
    "country",
    "market_segment",
    "manufacturer",
    "year_built",
    "computer",
    "processor",
    "processor_generation",
    "processor_technology",
    "accelerator",
    "accelerator_cores",
    "interconnect_family",
    "total_cores",
    "rmax",
    "power_kw",
)

_CELLS = ", ".join(f"{column} string" for column in CELL_COLUMNS)
_EDITION_SCHEMA = "source_csv string, list_name string, modified_at timestamp_ntz, present_columns array<string>"

# Timestamps are UTC values stored without a time zone, so results do not depend on the session time zone.
SCHEMAS = {
    "editions": _EDITION_SCHEMA,
    "listings": f"row_id bigint, source_csv string, {_CELLS}, received_at timestamp_ntz",
    "edition_reissues": f"reissue_id bigint, {_EDITION_SCHEMA}",
    "reissued_listings": f"row_id bigint, reissue_id bigint, {_CELLS}",
    "label_rules": (
        "rule_id bigint, rule_set string, rule_order int, target_column string, rule_regex string, rule_label string"
    ),
    "cohort_filters": "filter_id bigint, cohort_name string, target_column string, rule_regex string",
    "feeds": "feed_id bigint, site_base string, list_type string, span_years int, as_of_date date, forced boolean",
    "list_pages": (
        "fetch_id bigint, feed_id bigint, page_url string, fetched_at timestamp_ntz, http_status int, html string"
    ),
    "raw_files": "file_id bigint, feed_id bigint, file_name string, modified_at timestamp_ntz, file_bytes binary",
    "working_files": "feed_id bigint, output_path string, modified_at timestamp_ntz",
}


def literal_path(path: str) -> str:
    """Escape glob metacharacters so Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table defined in `SCHEMAS`."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        f"{literal_path(data_dir)}/{name}.parquet"
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Read a table defined in `SCHEMAS` as a streaming file source."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source accepts a single file only through a glob.
    return reader.parquet(f"{literal_path(data_dir)}/{{{name}.parquet}}")

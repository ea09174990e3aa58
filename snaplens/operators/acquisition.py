"""Determine which list files each feed needs to download, and their URLs. This module makes no network calls."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplens.functions.text import SEARCH_FLAGS
from snaplens.functions.urls import resolve_url


@dataclass(frozen=True)
class ListType:
    """URL and file naming conventions of a list. Templates use format_string, with year as 1$ and month as 2$."""

    page_path: str
    file_name: str
    default_folder: str
    link_pattern: str


# Page path, file name, default download folder and workbook link pattern of the performance and efficiency lists.
LIST_TYPES = {
    "perf": ListType(
        page_path="/lists/perf/%1$04d/%2$02d/",
        file_name="PERF_%1$04d%2$02d.xlsx",
        default_folder="/lists/perf/%1$04d/%2$02d/download/",
        link_pattern=r'href="([^"]+/download/[^"]+\.xlsx)"',
    ),
    "eco": ListType(
        page_path="/lists/eco/%1$04d/%2$02d/",
        file_name="eco_top_%1$04d%2$02d.xlsx",
        default_folder="/files/eco/",
        link_pattern=r'href="([^"]*/files/eco/[^"]+\.xlsx)"',
    ),
}
PUBLICATION_MONTHS = (6, 11)
DEFAULT_SPAN_YEARS = 4

_EDITION_URL_PATTERN = rf"/lists/({'|'.join(LIST_TYPES)})/([0-9]{{4}})/([0-9]{{2}})/\z"


def _case_by_list_type(values: dict[str, Column]) -> Column:
    return F.coalesce(
        *[
            F.when(F.expr(f"list_type = '{name}'"), value)
            for name, value in values.items()
        ]
    )


def _build_location_columns() -> dict[str, Column]:
    """Derive the edition, file name and URL columns from site_base, list_type, year and month."""

    def render_template(template_name: str) -> Column:
        return _case_by_list_type(
            {
                name: F.format_string(
                    getattr(list_type, template_name), "year", "month"
                )
                for name, list_type in LIST_TYPES.items()
            }
        )

    file_name = render_template("file_name")
    return {
        "list_edition": F.expr("year * 100 + month"),
        "file_name": file_name,
        "page_url": F.concat("site_base", render_template("page_path")),
        "default_url": F.concat(
            "site_base", render_template("default_folder"), file_name
        ),
    }


def validate_feeds(feeds: DataFrame) -> DataFrame:
    """Apply feed defaults and add a `rejection` column with the validation error, or null for a valid feed.

    A span is too long if it starts before year 1, which cannot be represented in a date or file name.
    """
    defaults = {"span_years": DEFAULT_SPAN_YEARS, "forced": False}
    normalised_df = feeds.fillna(defaults).withColumn("list_type", F.lower("list_type"))
    span_error = F.expr(
        "CASE WHEN span_years < 1 THEN 'span_below_one' WHEN span_years > year(as_of_date) THEN 'span_too_long' END"
    )
    rejection = F.when(F.col("list_type").isin(*LIST_TYPES), span_error).otherwise(
        "unknown_list_type"
    )
    return normalised_df.withColumn("rejection", rejection)


def build_edition_calendar(feeds: DataFrame) -> DataFrame:
    """Return each valid feed's expected editions: those in the last span_years calendar years due by as_of_date."""
    years_sql = "sequence(year(as_of_date) - span_years + 1, year(as_of_date))"
    return (
        validate_feeds(feeds)
        .where("rejection IS NULL")
        .selectExpr("*", f"explode({years_sql}) AS year")
        .withColumn("month", F.explode(F.lit(list(PUBLICATION_MONTHS))))
        .where("year < year(as_of_date) OR month <= month(as_of_date)")
        .withColumns(_build_location_columns())
    )


def _with_is_needed(expected_editions: DataFrame, raw_files: DataFrame) -> DataFrame:
    existing_files = (
        raw_files.select("feed_id", "file_name")
        .distinct()
        .selectExpr("*", "true AS is_held")
    )
    return expected_editions.join(
        existing_files, ["feed_id", "file_name"], "left"
    ).selectExpr("*", "forced OR is_held IS NULL AS is_needed")


def find_missing_editions(feeds: DataFrame, raw_files: DataFrame) -> DataFrame:
    """Return each feed's expected editions with no exact file name match in `raw_files`, or all of them if forced."""
    missing_df = _with_is_needed(build_edition_calendar(feeds), raw_files).where(
        "is_needed"
    )
    return missing_df.select(
        "feed_id", "list_edition", "list_type", "file_name", "page_url", "default_url"
    )


def _parse_edition_fetches(list_pages: DataFrame) -> DataFrame:
    """Filter to fetches of edition pages, and replace each page's HTML with its first workbook link."""
    links = {
        name: F.regexp_extract("html", SEARCH_FLAGS + list_type.link_pattern, 1)
        for name, list_type in LIST_TYPES.items()
    }
    return (
        list_pages.withColumn(
            "list_type", F.regexp_extract("page_url", _EDITION_URL_PATTERN, 1)
        )
        .where("list_type <> ''")
        .withColumn("link", F.nullif(_case_by_list_type(links), F.lit("")))
        .drop("html")
    )


def _download_url() -> Column:
    return F.coalesce(resolve_url("page_url", "link"), "default_url")


def resolve_download_links(list_pages: DataFrame) -> DataFrame:
    """Resolve the absolute workbook URL for each successful edition page fetch, falling back to the default URL."""
    url_parts = {
        "site_base": F.regexp_replace("page_url", _EDITION_URL_PATTERN, ""),
        "year": F.regexp_extract("page_url", _EDITION_URL_PATTERN, 2).cast("int"),
        "month": F.regexp_extract("page_url", _EDITION_URL_PATTERN, 3).cast("int"),
    }
    return (
        _parse_edition_fetches(list_pages.where("http_status BETWEEN 200 AND 299"))
        .select("fetch_id", "page_url", "list_type", "link")
        .distinct()
        .withColumns(url_parts)
        .withColumns(_build_location_columns())
        .select(
            "fetch_id",
            "list_type",
            "list_edition",
            "link",
            _download_url().alias("download_url"),
        )
    )


def build_download_plan(
    feeds: DataFrame, raw_files: DataFrame, list_pages: DataFrame
) -> DataFrame:
    """Choose an action for each expected edition, based on the latest fetch of its page.

    Efficiency list files are hosted separately from their pages, so they are fetched even if the page is missing.
    """
    latest_fetches = (
        _parse_edition_fetches(list_pages)
        .groupBy("feed_id", "page_url")
        .agg(F.expr("max((fetched_at, fetch_id, http_status, link)) AS latest"))
        .selectExpr(
            "feed_id",
            "page_url",
            "latest.http_status BETWEEN 200 AND 299 AS is_served",
            "latest.link",
        )
        .withColumn("link", F.expr("if(is_served, link, NULL)"))
    )
    action_sql = """CASE
        WHEN NOT is_needed THEN 'skip'
        WHEN is_served IS NULL THEN 'unreachable'
        WHEN NOT is_served AND list_type = 'perf' THEN 'page_missing'
        ELSE 'fetch' END AS action"""
    return (
        _with_is_needed(build_edition_calendar(feeds), raw_files)
        .join(latest_fetches, ["feed_id", "page_url"], "left")
        .selectExpr("*", action_sql)
        .withColumn("download_url", F.when(F.expr("action = 'fetch'"), _download_url()))
        .select("feed_id", "list_edition", "file_name", "action", "download_url")
    )

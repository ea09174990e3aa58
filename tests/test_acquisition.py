"""Tests for edition calendars, link resolution and download plans."""

import re
from datetime import date
from urllib.parse import urljoin

from snaplens.functions.urls import resolve_url
from snaplens.operators.acquisition import build_edition_calendar, validate_feeds
from snaplens.queries import feeds as queries
from tests.builders import read_table_rows, table
from tests.comparing import assert_rows

LINK_PATTERNS = {
    "perf": r'href="([^"]+/download/[^"]+\.xlsx)"',
    "eco": r'href="([^"]*/files/eco/[^"]+\.xlsx)"',
}

# Examples from RFC 3986 section 5.4, all resolved against the base URL http://a/b/c/d;p?q.
RFC_EXAMPLES = {
    "g:h": "g:h",
    "g": "http://a/b/c/g",
    "./g": "http://a/b/c/g",
    "g/": "http://a/b/c/g/",
    "/g": "http://a/g",
    "//g": "http://g",
    "?y": "http://a/b/c/d;p?y",
    "#s": "http://a/b/c/d;p?q#s",
    "g;x?y#s": "http://a/b/c/g;x?y#s",
    "": "http://a/b/c/d;p?q",
    ".": "http://a/b/c/",
    "..": "http://a/b/",
    "../..": "http://a/",
    "../../../../g": "http://a/g",
    "/./g": "http://a/g",
    "/../g": "http://a/g",
    "..g": "http://a/b/c/..g",
    "./g/.": "http://a/b/c/g/",
    "g;x=1/../y": "http://a/b/c/y",
    "g?y/../x": "http://a/b/c/g?y/../x",
    "g#s/../x": "http://a/b/c/g#s/../x",
    "http:g": "http:g",
}


def test_span_must_be_positive_and_not_start_before_year_one(spark):
    base_feed = {
        "feed_id": 1,
        "site_base": "",
        "list_type": "perf",
        "as_of_date": date(2026, 12, 1),
    }
    feeds_df = table(
        spark, "feeds", [base_feed | {"span_years": span} for span in (0, 2026, 2027)]
    )
    assert_rows(
        validate_feeds(feeds_df).select("rejection"),
        [("span_below_one",), (None,), ("span_too_long",)],
    )
    assert build_edition_calendar(feeds_df).count() == 2 * 2026


def absolute(page_url: str, link: str) -> str:
    """Resolve a link like urljoin, but preserve the scheme's case and remove dot segments that follow a host."""
    origin, path = re.fullmatch(r"((?:\w+:)?//[^/]*)?(.*)", link).groups()
    if origin is None:
        return urljoin(page_url, link)
    return ("https:" if origin.startswith("//") else "") + origin + urljoin("/", path)


def expected_workbook(
    list_type: str, base_url: str, year: str, month: str, html: str | None
) -> tuple[str, str | None, str]:
    page_url = f"{base_url}/lists/{list_type}/{year}/{month}/"
    name = (
        f"PERF_{year}{month}.xlsx"
        if list_type == "perf"
        else f"eco_top_{year}{month}.xlsx"
    )
    if link_match := re.search(LINK_PATTERNS[list_type], html or "", re.IGNORECASE):
        return name, link_match[1], absolute(page_url, link_match[1])
    return (
        name,
        None,
        (
            f"{page_url}download/{name}"
            if list_type == "perf"
            else f"{base_url}/files/eco/{name}"
        ),
    )


def test_url_resolution_follows_rfc_3986(spark):
    expected = {**RFC_EXAMPLES, "g//h": "http://a/b/c/g//h", None: None}
    links_df = spark.createDataFrame(
        [("http://a/b/c/d;p?q", link) for link in expected], "base string, link string"
    )
    assert (
        dict(links_df.select("link", resolve_url("base", "link")).collect()) == expected
    )


def test_calendar_ends_at_as_of_month(spark):
    feed_options = [
        (None, date(2026, 6, 25)),
        (2, date(2025, 12, 1)),
        (1, date(2025, 5, 31)),
        (0, date(2025, 12, 1)),
    ]
    feeds = [
        {
            "feed_id": feed_id,
            "site_base": "",
            "list_type": "Perf",
            "span_years": span,
            "as_of_date": as_of_date,
        }
        for feed_id, (span, as_of_date) in enumerate(feed_options)
    ]
    editions = [202306, 202311, 202406, 202411, 202506, 202511, 202606]
    expected = [(0, key) for key in editions] + [(1, key) for key in editions[2:6]]
    assert_rows(
        build_edition_calendar(table(spark, "feeds", feeds)).select(
            "feed_id", "list_edition"
        ),
        expected,
    )


def test_download_links(spark, data_dir):
    expected = set()
    for fetch in read_table_rows(data_dir, "list_pages"):
        url_match = re.fullmatch(
            r"(.*)/lists/(perf|eco)/(\d{4})/(\d\d)/", fetch["page_url"]
        )
        if url_match and fetch["http_status"] in range(200, 300):
            base_url, list_type, year, month = url_match.groups()
            expected.add(
                (
                    fetch["fetch_id"],
                    list_type,
                    int(year + month),
                    *expected_workbook(list_type, base_url, year, month, fetch["html"])[
                        1:
                    ],
                )
            )
    assert_rows(queries.extract_download_links(spark, data_dir), expected)


def test_download_plan(spark, data_dir, workspace):
    existing_files = {
        (file["feed_id"], file["file_name"])
        for file in read_table_rows(data_dir, "raw_files")
    }
    fetches = sorted(
        read_table_rows(data_dir, "list_pages"),
        key=lambda fetch: (fetch["fetched_at"], fetch["fetch_id"]),
    )
    latest_fetches = {(fetch["feed_id"], fetch["page_url"]): fetch for fetch in fetches}

    def plan_download(feed: dict, list_type: str, year: str, month: str) -> tuple:
        fetch = latest_fetches.get(
            (feed["feed_id"], f"{feed['site_base']}/lists/{list_type}/{year}/{month}/"),
            {},
        )
        is_success = fetch.get("http_status") in range(200, 300)
        name, _, url = expected_workbook(
            list_type,
            feed["site_base"],
            year,
            month,
            fetch["html"] if is_success else None,
        )
        if (feed["feed_id"], name) in existing_files and not feed["forced"]:
            return name, "skip", None
        if fetch.get("http_status") is None:
            return name, "unreachable", None
        return (
            (name, "fetch", url)
            if is_success or list_type == "eco"
            else (name, "page_missing", None)
        )

    expected_plan, expected_rejections = [], []
    for feed in read_table_rows(data_dir, "feeds"):
        list_type, span, as_of_date = (
            (feed["list_type"] or "").lower(),
            feed["span_years"],
            feed["as_of_date"],
        )
        if list_type not in LINK_PATTERNS or (span is not None and span < 1):
            expected_rejections.append(
                (
                    feed["feed_id"],
                    (
                        "span_below_one"
                        if list_type in LINK_PATTERNS
                        else "unknown_list_type"
                    ),
                )
            )
            continue
        editions = [
            f"{as_of_date.year - offset}{month}"
            for offset in range(span or 4)
            for month in ("06", "11")
        ]
        expected_plan += [
            (
                feed["feed_id"],
                int(key),
                *plan_download(feed, list_type, key[:4], key[4:]),
            )
            for key in editions
            if key <= f"{as_of_date:%Y%m}"
        ]

    assert_rows(
        queries.plan_downloads(spark, data_dir, workspace.folder), expected_plan
    )
    release = workspace["downloads"].current()
    assert_rows(
        release.read("rejected_feeds").select("feed_id", "rejection"),
        expected_rejections,
    )
    assert_rows(
        release.read("files_to_fetch"),
        [(*row[:3], row[4]) for row in expected_plan if row[3] == "fetch"],
    )

"""Generate small input tables with data as dirty as the schemas allow. All values are synthetic test data."""

import csv
from datetime import date
from pathlib import Path
from random import Random

from snaplens.functions.default_rules import DEFAULT_RULES
from tests.builders import (
    append_part_file,
    day,
    delimited_bytes,
    edition,
    raw_file,
    workbook,
)

NUMBERS = [
    "1",
    "2",
    "2.0",
    "3",
    "9",
    "10",
    "7.5",
    "0.25",
    "1e2",
    "+4",
    ".5",
    "6.",
    "0",
    "-3",
    "1,204.5",
    "1d",
    "inf",
    "1e999",
    "tbd",
]
CPUS = [
    "AMD Korvin",
    "amd Sarnet",
    "AMD Zen-4",
    "x (AMD)",
    "EPYC 7763",
    "AMD64",
    "éAMD",
    "Xeon Orrel",
    "Grace",
    "ARMv8.2",
    "Zorvex 9",
]
VALUES = {
    "list_rank": NUMBERS,
    "system_id": [*map(str, range(45)), "7.0", "8.0", "9.0.0", "nan", "MI250"],
    "system_name": [
        *[f"Node {number}" for number in range(150)],
        "Cluster A",
        "nan",
        "Instinct",
        "星",
    ],
    "site": [
        "Alba Lab",
        "Alba Lob",
        "Alba  Lab",
        "Alb Lab",
        "Abla Lab",
        "a",
        "b",
        "ab",
        "ba",
        "🚀 Cloud",
        "🛰 Cloud",
        "Cloud",
    ],
    "site_id": ["70001"] * 6 + ["70001.0", "2", "2.0", "3", "4", "5"],
    "country": [
        "Unknown",
        "*",
        "ardessa",
        "Ébrin",
        *[f"Land {letter}" for letter in "ABCDEFGHIJKL"],
    ],
    "market_segment": ["Academic", '"', '""', "\\", 'a\\"b', "N/A", "#note", "null"],
    "manufacturer": [
        "Asus",
        "Cray Inc.",
        "IBM/Lenovo",
        "Hewlett-Packard",
        "hp\xa0enterprise",
        "Unknown",
        *[f"Maker {n}" for n in range(25)],
    ],
    "year_built": [
        "2019",
        "2021",
        "2022",
        "2024",
        "2024",
        "2024.0",
        "2025",
        "2.026e3",
        "2031",
        "2024.5",
        "3e10",
        "tbd",
        "-5",
    ],
    "computer": [
        "Rack, liquid",
        'The "big"\none',
        "two\r\nlines",
        "lone\rreturn",
        "air MI210 nodes",
        "H100 pod",
        "water  cooled",
    ],
    "processor": [*CPUS, "MI300A"],
    "processor_generation": CPUS[:4] * 2 + CPUS,
    "processor_technology": CPUS,
    "accelerator": [
        *[
            f"NVIDIA {model}"
            for model in (
                "GB200",
                "H100/H200",
                "H100",
                "A100",
                "GV100",
                "V100",
                "GP100",
                "P100",
                "A40",
                "L4",
            )
        ],
        *[
            "Instinct MI355X",
            "mi300a",
            "AMD MI210",
            "Instinct MI100",
            "AMD Radeon",
            "Tesla V100",
            "Lumex card",
            "Quorix",
        ],
        *[
            "Intel GPU Max 1550",
            "Intel GPU Max 1100",
            "Intel Ponte Vecchio",
            "Intel Max 1550",
            "12,288",
            "1_0",
            "1__0",
            "-INF",
            "1d",
        ],
    ],
    "accelerator_cores": NUMBERS,
    "interconnect_family": [
        "Infiniband",
        "infiniband",
        "Gigabit-Ethernet",
        "ETHERNET",
        "10G Ethernet",
        "Unknown",
        "Torus",
        "Mesh",
    ],
    "total_cores": NUMBERS,
    "rmax": NUMBERS,
    "power_kw": NUMBERS,
}

# Columns missing from an edition are still populated, so tests catch code that confuses missing columns with nulls.
EDITIONS = [
    edition(
        "PERF_199911.csv",
        [
            "system_id",
            "system_name",
            "computer",
            "processor_technology",
            "processor_generation",
        ],
        1,
        "archive",
    ),
    edition(
        "_no suffix",
        ["system_id", "system_name", "site_id", "list_rank", "year_built"],
        2,
        "archive",
    ),
    edition("révisé 100%: a=b [2020].v2.csv", ["system_id", "manufacturer"], 3, "Perf"),
    edition("PERF_202106.csv", ["accelerator", "processor_technology"], 500),
    edition("PERF_202111.csv", ["country", "interconnect_family"], 5),
    edition("PERF_202206.csv", [], 6),
    edition("PERF_202211.csv", [], 7),
    edition("PERF_202306.csv", [], 400),
    edition("eco_202306.csv", [], 401, "eco"),
    edition("Eco_202306.csv", [], 402, "eco"),
    edition("PERF_202311.csv", [], 8),
    edition("PERF_202406.csv", [], 600),
    edition("Eco_202411.csv", ["system_id"], 700, "eco"),
    edition("PERF_202411.csv", [], 701),
]
EMPTY_EDITIONS = ("PERF_202206.csv", "Eco_202306.csv")
REISSUES = [
    edition("PERF_202112.csv", [], 900),
    edition("PERF_202306.csv", ["system_id"], 901),
    edition("PERF_202306.csv", ["country"], 901),
    edition("PERF_202106.csv", [], 500),
    edition("PERF_202206.csv", [], 902),
    edition("PERF_202406.csv", [], 903),
]
EXTRA_RULES = [
    ("accelerator_vendor", "accelerator", "^lumex", "Lumex"),
    ("accelerator_vendor", "computer", "h100 pod$", "NVIDIA"),
    ("cpu_vendor", "manufacturer", "maker 1$", "Maker One"),
    ("cpu_vendor", "cpu_text", "(unclosed", "Broken"),
    ("user_kind", "no_such_column", ".", "Nowhere"),
    ("user_kind", "computer", r"water\s+cooled", "wet"),
    ("user_kind", "site", "cloud", "wet"),
    ("user_kind", "market_segment", "x*", "any"),
    ("user_dead", "row_id", "1", "never"),
]
HEADERS = [
    {
        "Rank": "list_rank",
        "System ID": "system_id",
        "Name": "system_name",
        "Country": "country",
        "Year": "year_built",
    }
    | {
        "Accelerator/Co-Processor Cores": "accelerator_cores",
        "Accelerator/Co-Processor": "accelerator",
    }
    | {
        "Processor Generation": "processor_generation",
        "Interconnect Family": "interconnect_family",
        "R_Max": "rmax",
    },
    {
        "Previous Rank": "total_cores",
        "Rank": "list_rank",
        "First Appearance Year": "power_kw",
        "BUILD_YEAR": "year_built",
    }
    | {
        "Site ID": "site_id",
        "Site": "site",
        " Processor ": "processor",
        "processor  generation": "processor_generation",
    }
    | {
        "Computer": "computer",
        'Größe, "misc"': "market_segment",
        "Manufacturer": "manufacturer",
    },
    {
        "Year": "year_built",
        "Processor Generation": "processor_generation",
        "Vendor": "processor",
    },
    {
        "System": "system_name",
        "Year of first appearance": "year_built",
        "Generation of Processor": "processor_generation",
    },
    {"Name": "system_name", "Processor Technology": "processor_technology"},
    {"Year": "year_built"},
]
LINKS = [
    *[
        f'href="{link}"'
        for link in (
            "./download/a.xlsx",
            "../../download/./b c.xlsx",
            "//mirror.example/x/../download/%41.xlsx",
        )
    ],
    *[
        f'href="{link}"'
        for link in (
            "/files/eco/e.xlsx",
            "../../../../../../files/eco/f.xlsx",
            "?to=/download/g.xlsx",
        )
    ],
    *[
        'HREF="HTTP://B.EXAMPLE/DOWNLOAD/FILES/ECO/H.XLSX"',
        "href='/x/download/i.xlsx'",
        'href="/download/j.xlsx?v=1"',
        "none",
    ],
]


def _random_cell(rng: Random, column: str) -> str | None:
    value = rng.choice(VALUES[column])
    return rng.choices(
        [value, None, "", " \t", f" {value}\xa0", value.upper()], [40, 4, 1, 1, 2, 1]
    )[0]


def _random_listing(rng: Random) -> dict:
    cells = {column: _random_cell(rng, column) for column in VALUES}
    # Keep system attributes and site names mostly stable so their history can be tracked across editions.
    if rng.random() < 0.7:
        system_rng = Random(cells["system_id"] or "")
        cells |= {
            column: _random_cell(system_rng, column)
            for column in VALUES
            if column not in ("system_id", "list_rank", "rmax")
        }
    if cells["site_id"] in ("3", "4", "5"):
        cells["site"] = f"Site {cells['site_id']}{rng.choice('ab')}"
    return cells


def _random_raw_files(rng: Random) -> list[dict]:
    files = []
    for file_id in rng.sample(range(1000), 70):
        header = rng.choice(HEADERS[:3] * 2 + HEADERS)
        rows = [
            list(header),
            *[
                [_random_cell(rng, column) for column in header.values()]
                for _ in range(rng.choice([0, 5, 14]))
            ],
        ]
        extension = rng.choice(["csv", "CSV", "tsv", "xlsx", "xlsx"])
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        content = (
            workbook(rows)
            if extension == "xlsx"
            else delimited_bytes(
                rows, "\t" if extension == "tsv" else ",", quoting=quoting
            )
        )
        if extension != "xlsx":
            content = (
                rng.choice([b"", b"\xef\xbb\xbf"])
                + content
                + rng.choice([b"", b"\n\r\n2024\n", b",\t" * 30])
            )
        # Deliberately corrupt some files: truncated, invalid UTF-8 or empty.
        content = rng.choices(
            [content, content[:-40] if extension == "xlsx" else content + b"\xff", b""],
            [16, 1, 1],
        )[0]
        stem = rng.choice(
            [
                *[
                    f"PERF_20{year}{month}"
                    for year in range(22, 27)
                    for month in ("06", "11")
                ],
                "list 2021",
                "../a/b%é",
            ]
        )
        name = rng.choices(
            [
                f"{stem}.{extension}",
                f".{stem}.{extension}",
                f"{stem}.{extension}.bak",
                f"{stem}.xls",
                extension,
            ],
            [20, 1, 1, 1, 1],
        )[0]
        files.append(
            raw_file(file_id, name, content, rng.randrange(3), feed_id=rng.randrange(6))
        )
    return files + [
        {
            **file,
            "file_id": 1000 + file["file_id"],
            "modified_at": day(1),
            "file_bytes": b"Year",
        }
        for file in files[:9]
    ]


def _random_fetches(rng: Random, feeds: list[dict]) -> list[dict]:
    fetches = []
    for fetch_id in range(160):
        feed = rng.choice(feeds)
        year = rng.randrange(2023, 2027)
        month = rng.choice(["06/", "11/", "11/x", "6/"])
        url_path = f"/lists/{(feed['list_type'] or '').lower()}/{year}/{month}"
        html = rng.choice([None, *[" ".join(rng.sample(LINKS, 2))] * 8])
        status = rng.choice([200, 200, 200, 299, 300, 404, None])
        page = {
            "page_url": feed["site_base"] + url_path,
            "fetched_at": day(rng.randrange(2)),
            "http_status": status,
            "html": html,
        }
        fetches.append({"fetch_id": fetch_id, "feed_id": feed["feed_id"], **page})
    return fetches + fetches[:20]


def write_dirty_tables(output_dir: Path, seed: int = 1) -> str:
    """Write all input tables to `output_dir`. Large tables are unsorted and split across multiple part files."""
    rng = Random(seed)
    source_names = [
        file["source_csv"]
        for file in EDITIONS
        if file["source_csv"] not in EMPTY_EDITIONS
    ] + ["unknown.csv"]
    listings = [
        {
            "row_id": row_id,
            "source_csv": rng.choice(source_names),
            "received_at": day(rng.uniform(399, 403)),
            **_random_listing(rng),
        }
        for row_id in rng.sample(range(-50, 5000), 900)
    ]
    for part in range(3):
        append_part_file(output_dir, "listings", listings[part::3])

    default_rules = [
        (*rule_set, *rule)
        for rule_set, rules in DEFAULT_RULES.items()
        for rule in rules
    ]
    rules = [
        dict(
            zip(
                ("rule_set", "target_column", "rule_regex", "rule_label"),
                rule,
                strict=True,
            ),
            rule_id=index,
            rule_order=index // 2,
        )
        for index, rule in enumerate(default_rules + EXTRA_RULES)
    ]
    feed_options = [
        ("perf", None),
        ("ECO", 3),
        ("Perf", 1),
        ("eco", 4),
        (" perf", 4),
        (None, 4),
        ("perf", 0),
        ("PERF", 2),
    ]
    feeds = [
        {
            "feed_id": feed_id,
            "site_base": f"https://feed{feed_id}.example",
            "list_type": list_type,
            "span_years": span,
        }
        | {
            "as_of_date": date(2026, rng.choice([5, 6, 11]), 1),
            "forced": [None, False, True][feed_id % 3],
        }
        for feed_id, (list_type, span) in zip(
            [0, 1, 2, 3, 4, 6, 7, 8], feed_options, strict=True
        )
    ]
    files = _random_raw_files(rng)
    stems = sorted(
        {(file["feed_id"], file["file_name"].rpartition(".")[0]) for file in files}
    )
    output_mtimes = {
        (feed_id, path): day(stage + 2 - (rng.random() < 0.1) * 3 * (feed_id > 0))
        for feed_id, stem in stems
        for stage, path in enumerate(
            [f"csv/{stem}.csv", f"cohort/{stem}_amd.csv", "year_tables", "report"]
        )
        if feed_id < 2 or rng.random() < 0.8
    }
    tables = {
        "editions": EDITIONS[::-1],
        "edition_reissues": [
            {"reissue_id": reissue_id, **file}
            for reissue_id, file in enumerate(REISSUES)
        ],
        "reissued_listings": [
            {
                "row_id": row_id,
                "reissue_id": rng.choice([0, 1, 2, 3, 4, 99]),
                **_random_listing(rng),
            }
            for row_id in range(6000, 6300)
        ],
        "label_rules": rules[::-1],
        "cohort_filters": [
            {**rule, "filter_id": rule["rule_id"], "cohort_name": rule["rule_set"]}
            for rule in rules[-9:]
        ],
        "feeds": feeds,
        "list_pages": _random_fetches(rng, feeds),
        "raw_files": files,
        "working_files": [
            {"feed_id": key[0], "output_path": key[1], "modified_at": mtime}
            for key, mtime in output_mtimes.items()
        ],
    }
    for name, rows in tables.items():
        append_part_file(output_dir, name, rows)
    return str(output_dir)

"""Site portfolios, vendor switches and system replacements. Sites are identified by their cleaned site_id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplens.functions import labels
from snaplens.functions.detection import has_amd_generation
from snaplens.functions.keys import clean_id
from snaplens.functions.numbers import number, parse_positive_number
from snaplens.functions.rules import RulePack
from snaplens.operators.churn import align_consecutive_editions
from snaplens.operators.counting import count_by
from snaplens.operators.labelling import label_rows
from snaplens.operators.ordered import forward_fill, number_rows
from snaplens.panel import Panel


def summarize_site_portfolios(panel: Panel, rules: RulePack) -> DataFrame:
    """Summarize each site per edition: system, AMD CPU and manufacturer counts, total and median Rmax, fastest system.

    The median is computed from a ranking of the site's systems, so it is exact even for a site too large for one task.
    """
    manufacturer = labels.manufacturer_group(rules)
    enriched = panel.with_columns(
        site_key=clean_id("site_id"),
        is_amd=has_amd_generation(),
        speed=parse_positive_number("rmax"),
    )
    systems = enriched.systems(
        "site_key", "is_amd", "speed", *sorted(manufacturer.reads)
    ).rows.where("site_key IS NOT NULL")
    site_keys = [*panel.edition, "site_key"]
    labelled = label_rows(systems, manufacturer, vocabulary=panel.rows).selectExpr(
        *site_keys,
        "server_key",
        "row_id",
        "is_amd",
        "speed",
        "speed IS NOT NULL AS is_measured",
        manufacturer.name,
    )
    ranked = number_rows(
        labelled, [*site_keys, "is_measured"], [F.desc("speed"), "row_id"]
    )
    summary = ranked.groupBy(*site_keys).agg(
        F.expr("count(*) AS server_count"),
        F.expr("count_if(is_amd) AS amd_count"),
        F.expr("count(DISTINCT manufacturer_group) AS maker_count"),
        F.expr("sum(speed) AS total_rmax"),
        F.expr(
            "avg(if(2 * place - group_size IN (0, 1, 2), speed, NULL)) AS median_rmax"
        ),
        F.expr("max(if(is_measured AND place = 1, server_key, NULL)) AS flagship_key"),
    )
    return panel.by_edition(
        summary, "site_key AS site_id", *summary.drop(*site_keys).columns
    ).drop("list_edition")


def count_vendor_switches(panel: Panel, rules: RulePack) -> DataFrame:
    """Count sites by their top CPU vendor in each of two consecutive editions, breaking ties by ascending vendor name."""
    vendor = labels.cpu_vendor(rules)
    systems = panel.with_columns(site_key=clean_id("site_id")).systems(
        "site_key", *sorted(vendor.reads)
    )
    labelled = label_rows(
        systems.rows.where("site_key IS NOT NULL"), vendor, vocabulary=panel.rows
    )
    vendor_counts = count_by(
        panel.with_rows(labelled), "last_seq", "site_key", "cpu_vendor"
    )
    vendor_panel = panel.with_rows(
        vendor_counts.selectExpr("*", "(-server_count, cpu_vendor) AS standing")
    )
    switches = (
        align_consecutive_editions(
            vendor_panel, "cpu_vendor", key=["site_key"], order="standing"
        )
        .where("in_previous AND in_current")
        .selectExpr(
            *panel.edition,
            "previous_cpu_vendor AS from_vendor",
            "current_cpu_vendor AS to_vendor",
        )
        .groupBy(*panel.edition, "from_vendor", "to_vendor")
        .agg(F.expr("count(*) AS site_count"))
    )
    return panel.by_pair(switches, "from_vendor", "to_vendor", "site_count")


def find_replacements(panel: Panel) -> DataFrame:
    """Match each removed system to the slowest newly added system at its site that is at least as fast.

    This is an as-of join. A site's removed and added systems are sorted together by descending Rmax, and each removed
    system takes the nearest preceding added system, which avoids a cross join between the two sets.
    """
    enriched = panel.with_columns(site=clean_id("site_id"), speed=number("rmax"))
    changes = (
        align_consecutive_editions(enriched, "row_id", "site", "speed")
        .where("in_previous <> in_current")
        .selectExpr(
            *panel.edition,
            "server_key",
            "in_previous AS is_leaver",
            *[
                f"coalesce(previous_{column}, current_{column}) AS {column}"
                for column in ("row_id", "site", "speed")
            ],
        )
    )
    # If site or speed is null, added systems are filtered out and removed systems are grouped separately to stay unmatched.
    asof_input = changes.selectExpr(
        *panel.edition,
        "server_key",
        "is_leaver",
        "row_id",
        "speed",
        "site IS NOT NULL AND speed IS NOT NULL AS is_comparable",
        "coalesce(site, '') AS site",
        "if(is_leaver, NULL, (server_key, speed)) AS offer",
    ).where("is_leaver OR is_comparable")
    order = [F.desc("speed"), "is_leaver", F.desc("row_id")]
    matched = forward_fill(
        asof_input, [*panel.edition, "is_comparable", "site"], order, "offer"
    ).where("is_leaver")
    return panel.by_pair(
        matched,
        "server_key",
        "speed AS leaver_rmax",
        "offer.server_key AS replacement_key",
        "offer.speed AS replacement_rmax",
    )

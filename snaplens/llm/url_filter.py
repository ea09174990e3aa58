"""Allow or block pages using URL rules and host scores from the link graph.

Trust propagates from trusted hosts along outlinks as personalised PageRank (Gyongyi, Garcia-Molina and Pedersen, 2004).
Distrust propagates backwards from blocked hosts to the hosts that link to them (Krishnan and Raj, 2006). A host is thus
neither rewarded for linking to trusted hosts nor penalised for links from blocked ones. Everything runs in Spark SQL.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplens.operators.lookup import LookupTable
from snaplens.sources.scratch import Scratch, as_table

# Keywords that flag a gambling, drug, adult, advertising or spam site when they appear as a whole word in the hostname.
ABUSE_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

# Maximum number of labels in a domain name.
_MAX_LABELS = 127
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_LINK_PATTERN = r"""(?i)<a\s(?![^<>]*\bnofollow\b)[^<>]*?\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class UrlRule(NamedTuple):
    """An allow or block rule matching URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class PropagationSettings:
    """Settings for score propagation and the blocking threshold.

    A host propagates the fraction `damping` of the score it receives. Seed weights are multiplied by the host's degree,
    so scores are comparable across crawls and a link farm cannot dilute its distrust by growing. Propagation stops when
    no host receives more than `tolerance`, or after `rounds` iterations, whichever comes first.
    A host is blocked if `distrust > trust_weight * trust + margin`.
    """

    damping: float = 0.85
    rounds: float = math.inf
    tolerance: float = 1e-5
    trust_weight: float = 1.0
    margin: float = 1e-3


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    seeds: DataFrame | None = None,
    settings: PropagationSettings = PropagationSettings(),
) -> DataFrame:
    """Classify (page_id, url, html) rows. Return page_id, host, path, rule, verdict and the host's trust and distrust.

    The longest matching rule applies, and block rules win ties. If no rule matches, the host's scores set the verdict.
    `seeds` provides the initial `trust` and `distrust` per host and defaults to the output of `build_default_seeds`.

    A null url, or one without ://, gets an empty host and path and is allowed. Null html has no links. Duplicate rows
    are preserved but add no link weight. Other columns are ignored, and empty input gives empty output.
    """
    parsed_df = pages.select("page_id", *parse_host_and_path("url"), "html")
    with Scratch() as scratch:
        hosts = as_table(parsed_df.where("host <> ''").select("host").distinct())
        edges = extract_host_links(parsed_df).union(_build_parent_domain_edges(hosts))
        scores = scratch.keep(
            propagate_trust_scores(
                edges,
                build_default_seeds(hosts, rules) if seeds is None else seeds,
                settings,
            )
        )

    is_distrusted = (
        F.col("distrust") > settings.trust_weight * F.col("trust") + settings.margin
    )
    graph_verdict = F.when(is_distrusted, "block").otherwise("allow")
    scored_df = (
        LookupTable.of(scores)
        .attach(parsed_df.drop("html"), ["host"], "left")
        .fillna(0, ["trust", "distrust"])
    )
    return scored_df.withColumn("fit", _match_longest_rule(rules)).select(
        "page_id",
        "host",
        "path",
        "fit.rule",
        F.coalesce("fit.verdict", graph_verdict).alias("verdict"),
        "trust",
        "distrust",
    )


def parse_host_and_path(url_col: str) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host (from the first :// up to /, ? or #) and the path (up to ? or #)."""
    host, path = (
        F.regexp_extract(
            F.coalesce(F.col(url_col), F.lit("")), _HOST_AND_PATH_PATTERN, group
        )
        for group in (1, 2)
    )
    return _lower(host).alias("host"), path.alias("path")


def _lower(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    """Return a (rule, verdict) struct for the longest rule matching a row's host and path, or null if none matches."""
    case_expr = F.when(
        F.lit(False), F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    for verdict, host, path in sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block")
    ):
        is_match = F.concat(F.lit("."), "host").endswith(f".{host}") & F.col(
            "path"
        ).startswith(path)
        case_expr = case_expr.when(
            is_match,
            F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")),
        )
    return case_expr


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract (source, target) host pairs from the hyperlinks in (host, html) rows, skipping nofollow links."""
    targets = F.explode(
        F.array_distinct(F.regexp_extract_all("html", F.lit(_LINK_PATTERN)))
    )
    links = pages.where("host <> '' AND contains(html, '//')").select(
        "host", targets.alias("target")
    )
    return links.select(
        F.col("host").alias("source"), _lower(F.col("target")).alias("target")
    )


def _build_parent_domain_edges(hosts: DataFrame) -> DataFrame:
    """Build an edge from each subdomain to its parent domain so that it inherits the parent's distrust.

    A host with more than `_MAX_LABELS` labels links to its longest ancestor within that limit.
    """
    domain_labels_df = hosts.where("NOT host RLIKE '^[0-9.:]+$'").select(
        F.split("host", r"\.").alias("labels")
    )
    max_depth = f"least(size(labels), {_MAX_LABELS})"
    return (
        domain_labels_df.where("size(labels) >= 3")
        .selectExpr(
            "labels",
            f"explode(array_union(sequence(3, {max_depth}), array(size(labels)))) AS depth",
        )
        .selectExpr(
            "array_join(slice(labels, -depth, depth), '.') AS source",
            f"array_join(slice(labels, -least(depth - 1, {_MAX_LABELS}), depth), '.') AS target",
        )
    )


def build_default_seeds(
    hosts: DataFrame, rules: Sequence[UrlRule], abuse_words: Sequence[str] = ABUSE_WORDS
) -> DataFrame:
    """Seed distrust for hosts with an abuse keyword or host-wide block rule, and trust for others allowed by a rule."""
    has_abuse_word = F.arrays_overlap(
        F.split("host", "[^a-z]+"), F.lit(list(abuse_words)).cast("array<string>")
    )
    verdict = F.when(has_abuse_word, "block").otherwise(
        _match_longest_rule(rules)["verdict"]
    )
    verdicts_df = (
        hosts.withColumn("path", F.lit("/"))
        .withColumn("verdict", verdict)
        .where("verdict IS NOT NULL")
    )
    return verdicts_df.selectExpr(
        "host",
        "double(verdict = 'allow') AS trust",
        "double(verdict = 'block') AS distrust",
    )


def propagate_trust_scores(
    edges: DataFrame,
    seeds: DataFrame,
    settings: PropagationSettings = PropagationSettings(),
) -> DataFrame:
    """Compute `trust` and `distrust` for every host reachable from the seeds over (source, target) edges.

    Edges are deduplicated and self-loops dropped. Both scores propagate in the same iterations, distrust over reversed
    edges. Each iteration sends only the previous iteration's deltas and pre-aggregates them by host before the shuffle.
    """
    with Scratch() as scratch:
        propagation_edges = as_table(
            edges.where("source <> target")
            .select("source", "target")
            .distinct()
            .selectExpr(
                "stack(2, true, source, target, false, target, source) AS (is_trust, host, receiver)"
            )
        )
        degrees = as_table(
            propagation_edges.groupBy("is_trust", "host").agg(
                F.count("*").alias("degree")
            )
        )
        weights = seeds.selectExpr(
            "host", "explode(map(true, trust, false, distrust)) AS (is_trust, weight)"
        )
        active_seeds = (
            weights.where("weight > 0")
            .join(degrees, ["is_trust", "host"], "left")
            .fillna(1, ["degree"])
        )
        initial_score = (F.expr("max(weight * degree)") * (1 - settings.damping)).alias(
            "score"
        )
        deltas = [as_table(active_seeds.groupBy("is_trust", "host").agg(initial_score))]

        while (
            len(deltas) <= settings.rounds
            and not deltas[-1].where(F.col("score") > settings.tolerance).isEmpty()
        ):
            senders = LookupTable.of(deltas[-1].join(degrees, ["is_trust", "host"]))
            messages = senders.attach(
                propagation_edges, ["is_trust", "host"], load=F.col("degree")
            )
            incoming_score = (
                F.sum(F.col("score") / F.col("degree")) * settings.damping
            ).alias("score")
            deltas.append(
                as_table(
                    messages.groupBy("is_trust", F.col("receiver").alias("host")).agg(
                        incoming_score
                    )
                )
            )
            scratch.drop(senders.table)

        totals = [
            F.expr("sum(if(is_trust, score, 0)) AS trust"),
            F.expr("sum(if(is_trust, 0, score)) AS distrust"),
        ]
        return scratch.keep(
            reduce(DataFrame.union, deltas).groupBy("host").agg(*totals)
        )

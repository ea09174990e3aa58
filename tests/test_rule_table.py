"""Table-based rule matching is equivalent to evaluating each rule separately. All rules and systems are synthetic."""

from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from snaplens import RulePack, YearWindow
from snaplens.functions import rules as rule_packs
from snaplens.functions.literals import required_texts
from snaplens.operators import lookup, rule_audit, rule_table, trends
from snaplens.operators.rule_table import RuleTable
from tests.builders import amd, intel, make_panel, table
from tests.comparing import assert_rows, physical_plan


def label_rules(spark, rules):
    columns = ("rule_set", "rule_order", "target_column", "rule_regex", "rule_label")
    rows = [
        dict(zip(columns, rule, strict=True), rule_id=rule_id)
        for rule_id, rule in enumerate(rules)
    ]
    return table(spark, "label_rules", rows)


@pytest.mark.parametrize(
    ("pattern", "texts"),
    [
        (r"\b(AMD|epyc|zen-\d)\b", ["amd", "epyc", "zen-"]),
        (r"intel\s+(data center|xeon max)", ["data center", "xeon max"]),
        (r"colou?r(ful)?", ["colo"]),
        (r"v1\.0|", ["", "v1.0"]),
        (r"(?x) a m d", [""]),
        (r"(?!intel)\w+", [""]),
    ],
)
def test_extracts_required_literals(pattern, texts):
    assert required_texts(pattern) == texts


def test_rule_index_finds_all_matches_for_random_patterns(spark):
    rng = Random(2)
    regex_tokens = [
        *"kis?*+|().^$ ",
        "ski",
        "kiss",
        "(ski|is)",
        "[^]k]",
        r"\b",
        r"\s",
        "{0}",
        "(?:",
        "(?=",
        r"\Q",
        "ſ",
    ]
    patterns = [
        "".join(rng.choices(regex_tokens, k=rng.randint(1, 5))) for _ in range(250)
    ]
    rules_df = label_rules(
        spark, [("set", 0, "site", pattern, "") for pattern in patterns]
    )
    text_tokens = ["ski", "SKI", "ſ\u212aı", "KİSS", "k", "is", " ", "\n", "\xa0", "😀"]
    cells = {"".join(rng.choices(text_tokens, k=rng.randint(0, 4))) for _ in range(150)}
    df = spark.createDataFrame([(None,), *zip(cells)], "site string")
    per_rule_matches = [
        F.when(rule.matches(), rule.rule_id)
        for rule in RulePack.from_table(rules_df).usable("set")
    ]
    expected_df = df.select("site", F.array_compact(F.array(*per_rule_matches)))
    assert_rows(
        RuleTable.of(rules_df).with_hits(df).select("site", "hits.rule_id"), expected_df
    )


def test_first_matching_rule_in_set_takes_precedence_across_columns(spark, monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    listings = [
        amd(1, site="Polar Lab"),
        amd(1, site="Bank"),
        amd(2, site=" Bank"),
        intel(3, site="LAB"),
        intel(4),
    ]
    panel = make_panel(spark, {"a": listings, "b": []})
    rules = [
        ("kind", 2, "processor_generation", r"\bamd\b", "red"),
        ("kind", 1, "site", "lab$", "science"),
        ("kind", 3, "site", "^bank", "red"),
        ("odd", 1, "site", "(", "invalid"),
        ("odd", 1, "no_such_column", ".", "aimless"),
        ("odd", 1, "site", "", "filled"),
    ]
    rules = RuleTable.of(label_rules(spark, rules))
    counts = {"red": 1, "science": 2, "invalid": 0, "aimless": 0, "filled": 3}
    expected = [
        (name, label, count * (name == "a"))
        for name in "ab"
        for label, count in counts.items()
    ]
    assert_rows(
        rule_audit.label_counts(panel, rules).select(
            "source_csv", "rule_label", "server_count"
        ),
        expected,
    )
    expected_coverage = [
        (0, 3, 2, 1),
        (1, 2, 2, 2),
        (2, 2, 0, 1),
        (3, 0, 0, 0),
        (4, 0, 0, 0),
        (5, 4, 4, 3),
    ]
    assert_rows(
        rule_audit.compute_rule_coverage(panel, rules).drop("rule_set", "rule_label"),
        expected_coverage,
    )


def test_large_rule_table_avoids_driver_collect_and_prunes_candidates(
    spark, monkeypatch
):
    def collect_at_most_one_row(df):
        assert len(rows := original_collect(df)) <= 1
        return rows

    panel = make_panel(
        spark,
        {
            "a": [
                amd(number, computer=f"Rack Model {7 * number:05d}")
                for number in range(3_000)
            ]
        },
    )
    rules_df = label_rules(
        spark,
        [
            (f"s{n % 2}", n, "computer", rf"\bmodel {n:05d}\b", str(n))
            for n in range(20_000)
        ],
    )
    original_collect = DataFrame.collect
    with monkeypatch.context() as patch:
        patch.setattr(DataFrame, "collect", collect_at_most_one_row)
        counts_df = rule_audit.label_counts(panel, rules := RuleTable.of(rules_df))
        filters = RuleTable.of_filters(
            rules_df.selectExpr("*", "rule_id AS filter_id", "rule_set AS cohort_name")
        )
        cohorts_df = trends.custom_cohort_counts(panel, filters, YearWindow(2026))
    assert_rows(
        counts_df.select("rule_label", "server_count"),
        [(str(n), int(n % 7 == 0)) for n in range(20_000)],
    )
    assert_rows(cohorts_df, [("s0", "a", 0, 2024, 1429), ("s1", "a", 0, 2024, 1429)])
    assert rules.candidates(panel.rows).count() == 2 * 1429


def test_rule_pack_raises_when_rule_limit_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr(rule_packs, "MAX_PACK_RULES", 1)
    with pytest.raises(ValueError, match="RuleTable"):
        RulePack.from_table(label_rules(spark, [("set", 0, "site", "a", "")] * 2))


def test_rows_are_not_shuffled_when_column_matches_exceed_broadcast_threshold(
    spark, monkeypatch
):
    sites = [None, " ", "\xa0LAB\n", *[f"lab {number}" for number in range(2_000)]]
    rows = [
        (site, "Veloria" if number % 2 else None) for number, site in enumerate(sites)
    ]
    df = spark.createDataFrame(rows, "site string, country string")
    patterns = [
        ("site", "^lab$|lab 1|ab 12"),
        ("site", ""),
        ("site", "("),
        ("country", "vel"),
    ]
    rules = RuleTable.of(
        label_rules(
            spark, [("set", -order, *rule, None) for order, rule in enumerate(patterns)]
        )
    )
    expected = rules.with_hits(df).collect()

    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 20_000)
    unshuffled_df = rules.with_hits(df)
    (join_node,) = [
        line for line in physical_plan(unshuffled_df).splitlines() if "Join" in line
    ]
    assert "BroadcastHashJoin [country" in join_node
    assert_rows(unshuffled_df, expected)

    monkeypatch.setattr(rule_table, "RULES_PER_ROW", 1)
    assert_rows(rules.with_hits(df), expected)

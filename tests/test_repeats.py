"""Keep-first deduplication shuffles only the listings of duplicated systems. All systems are synthetic."""

import pytest

from snaplens import panel as panels
from snaplens.operators import repeats, rule_audit
from snaplens.operators.rule_table import RuleTable
from tests.builders import amd, make_panel, table
from tests.comparing import assert_rows


@pytest.mark.parametrize(
    ("words", "most_shuffled"), [(repeats.FILTER_WORDS, 110), (1, 1_050)]
)
def test_label_counts_use_first_listing_regardless_of_filter_saturation(
    spark, monkeypatch, words, most_shuffled
):
    def first_rows_spy(df, keys):
        shuffled_counts.append(df.count())
        return original_first_rows(df, keys)

    shuffled_counts = []
    original_first_rows = panels.first_rows
    monkeypatch.setattr(panels, "first_rows", first_rows_spy)
    monkeypatch.setattr(repeats, "FILTER_WORDS", words)
    listings = [
        *[amd(n, site="bank") for n in range(50)],
        *[amd(n, site="lab") for n in range(999)],
    ]
    panel = make_panel(spark, {"a": listings, "b": [amd(1, site="lab")]})
    base_rule = {"rule_set": "kind", "rule_order": 1, "target_column": "site"}
    rules = [
        {**base_rule, "rule_id": n, "rule_regex": label, "rule_label": label}
        for n, label in enumerate(["bank", "lab"])
    ]
    counts_df = rule_audit.label_counts(
        panel, RuleTable.of(table(spark, "label_rules", rules))
    )
    expected = [("a", "bank", 50), ("a", "lab", 949), ("b", "bank", 0), ("b", "lab", 1)]
    assert_rows(counts_df.select("source_csv", "rule_label", "server_count"), expected)
    assert 100 <= sum(shuffled_counts) <= most_shuffled

"""Test the physical plan properties that queries need to run at scale."""

import re
from functools import partial

import pytest

from snaplens.operators.cohort import cohort, select_summary_columns_first
from snaplens.queries import changes, feeds, labelling, markets, series
from snaplens.queries.inputs import load_panel
from snaplens.session import run_concurrently
from snaplens.sources.scratch import as_table, local_copy, materialize
from tests.comparing import physical_plan
from tests.plan_guard import inspected_actions, plan_faults


def columns_read(df) -> set[str]:
    schemas = re.findall(r"ReadSchema: struct<(.*)>", physical_plan(df, "formatted"))
    return {
        field.partition(":")[0] for schema in schemas for field in schema.split(",")
    }


def test_transitions_shuffle_systems_once_after_partial_aggregation(spark, sample_dir):
    plan = physical_plan(changes.edition_transitions(spark, sample_dir))
    assert len(re.findall(r"Exchange hashpartitioning\(.*server_key", plan)) == 1
    assert re.search(
        r"Exchange hashpartitioning\(.*server_key.*\n.*HashAggregate.*partial_", plan
    )


@pytest.mark.parametrize("renumber", [False, True])
def test_cohort_data_columns_are_shuffled_once(spark, sample_dir, renumber):
    plan = physical_plan(
        select_summary_columns_first(
            cohort(load_panel(spark, sample_dir), renumber=renumber)
        ),
        "formatted",
    )
    assert (
        sum(
            "power_kw" in columns
            for columns in re.findall(r"\) Exchange\nInput .*", plan)
        )
        == 1
    )


def test_name_columns_are_pruned_when_all_editions_have_ids(spark, sample_dir):
    assert columns_read(changes.rank_movement(spark, sample_dir)) == {
        "row_id",
        "source_csv",
        "system_id",
        "list_rank",
        "rmax",
    }


def test_latest_edition_filter_is_pushed_down(spark, rough_dir):
    for query in (series.top_countries, markets.latest_leaderboards):
        assert re.search(
            r"PushedFilters: .*EqualTo\(source_csv,PERF_202411.csv\)",
            physical_plan(query(spark, rough_dir), "formatted"),
        )


def test_missing_editions_does_not_read_file_contents(spark, sample_dir):
    assert "file_bytes" not in columns_read(feeds.missing_editions(spark, sample_dir))


def test_leaderboards_apply_group_limit_before_shuffle(spark, sample_dir):
    plan = physical_plan(markets.top_systems_per_edition(spark, sample_dir))
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit .*Partial", plan)


def test_labelling_does_not_shuffle_listings(spark, sample_dir):
    plan = physical_plan(labelling.label_cpu_maker_interconnect(spark, sample_dir))
    assert "SortMergeJoin" not in plan
    assert all(
        "HashAggregate" in child
        for child in re.findall(r"Exchange hashpartitioning.*\n(.*)", plan)
    )


@pytest.mark.parametrize("store", [as_table, materialize, local_copy])
def test_plan_guard_inspects_materialized_results(spark, store):
    pairs_df = spark.range(3).crossJoin(spark.range(3).toDF("other"))
    numbered_df = spark.range(3).selectExpr("row_number() OVER (ORDER BY -id) AS place")
    with inspected_actions(), plan_faults() as violations:
        run_concurrently(spark, [partial(store, pairs_df), partial(store, numbered_df)])
    assert violations.keys() == {"cross join", "window in one task"}

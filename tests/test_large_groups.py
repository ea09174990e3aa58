"""Test the code paths for large groups, graphs and catalogs by lowering the operators' size thresholds."""

from itertools import accumulate, groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from snaplens.cli import discover_queries
from snaplens.models.matching import match_systems
from snaplens.operators import graph, lookup, ordered
from snaplens.queries.inputs import load_panel
from snaplens.queries.sql import get_sql_statements
from snaplens.sources import scratch
from tests.comparing import assert_matches_sql, assert_rows


@pytest.fixture(autouse=True)
def low_thresholds(spark, monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookup, "ROWS_PER_PART", 20)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def groups():
    """Return sorted groups of (group, score, id, value) rows with a hot key, many tied scores and long null runs."""
    rng = Random(3)
    rows = [
        (
            rng.choice([0, 0, 1, rng.randrange(2, 60)]),
            rng.randrange(3),
            row_id,
            row_id if rng.random() < 0.05 else None,
        )
        for row_id in range(400)
    ]
    rows.sort(key=lambda row: (row[0], -row[1], row[2]))
    return [list(group) for _, group in groupby(rows, key=lambda row: row[0])]


@pytest.fixture
def frame(spark, groups):
    rows = sorted((row for group in groups for row in group), key=lambda row: row[2])
    return spark.createDataFrame(rows, "team int, score int, id int, value int")


def test_row_numbering_spans_partitions(frame, groups):
    numbered_df = ordered.number_rows(frame, ["team"], [F.desc("score"), "id"])
    assert_rows(
        numbered_df,
        [
            (*row, row_num, len(group))
            for group in groups
            for row_num, row in enumerate(group, start=1)
        ],
    )
    assert (
        numbered_df.where("team = 0").select(F.spark_partition_id()).distinct().count()
        > 1
    )


def test_running_sum_spans_partitions(frame, groups):
    sums_df = ordered.running_sum(
        frame, ["team"], [F.desc("score"), "id"], "id", "total"
    )
    expected_totals = [
        zip(group, accumulate(row[2] for row in group), strict=True) for group in groups
    ]
    assert_rows(
        sums_df, [(*row, total) for pairs in expected_totals for row, total in pairs]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_spreads_hot_key_across_partitions(spark, frame, how):
    names_df = spark.createDataFrame(
        [(0, "a"), (0, "b"), (7, "c"), (None, "d")], "team int, name string"
    )
    skewed_df = frame.withColumn("team", F.nullif("team", F.lit(1)))
    joined_df = lookup.LookupTable.of(names_df).attach(skewed_df, ["team"], how)
    assert_rows(joined_df, skewed_df.join(names_df, ["team"], how))
    assert (
        joined_df.where("team = 0 OR team IS NULL")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 2
    )


def test_lookup_join_spreads_identical_rows_across_partitions(spark):
    skewed_df = spark.range(0, 800, numPartitions=16).select(
        F.expr("id div 1000 AS team")
    )
    joined_df = lookup.LookupTable.of(spark.range(2).toDF("team")).attach(
        skewed_df, ["team"]
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 800 and max(partition_sizes) <= 300


def test_report_matches_sql_when_counts_are_too_large_for_one_task(
    spark, rough_dir, workspace
):
    discover_queries()["run_analysis_phases"](
        spark, rough_dir, workspace.folder, anchor_year=2026
    )
    for name in (
        "country_trend",
        "interconnect_trend",
        "build_year_trends",
        "cpu_vendor_trend",
    ):
        assert_matches_sql(
            workspace["report"].current().read(name),
            rough_dir,
            get_sql_statements()[name],
        )


def test_forward_fill_spans_partitions(frame, groups):
    expected = []
    for group in groups:
        filled_values = accumulate(
            (row[3] for row in group),
            lambda last, value: last if value is None else value,
        )
        expected += [
            (*row[:3], value) for row, value in zip(group, filled_values, strict=True)
        ]
    assert_rows(
        ordered.forward_fill(frame, ["team"], [F.desc("score"), "id"], "value"),
        expected,
    )


@pytest.mark.parametrize("count", [2, 2_000])
def test_top_n_per_group(frame, groups, count):
    top_df = ordered.top_n_per_group(frame, ["team"], [F.desc("score"), "id"], count)
    assert_rows(
        top_df,
        [
            (*row, rank)
            for group in groups
            for rank, row in enumerate(group[:count], start=1)
        ],
    )


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = [(f"c{i}", f"c{i + 1}") for i in range(300)]
    star = [("hub", f"s{i}") for i in range(100)]
    cycle = [("x", "y"), ("y", ""), ("", "x"), ("y", "x")]
    components_df = graph.connected_components(
        spark.createDataFrame(
            [*chain, *star, *cycle, ("loop", "loop")], "a string, b string"
        )
    )
    members_df = (
        components_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .drop("component")
    )
    assert_rows(
        members_df,
        [
            (sorted({node for edge in edges for node in edge}),)
            for edges in (chain, star, cycle)
        ],
    )


@pytest.mark.parametrize(
    "name",
    [
        "efficiency_ranking",
        "performance_concentration",
        "site_portfolios",
        "site_replacements",
        "source_catalog",
        "merge_site_aliases",
    ],
)
def test_queries_match_sql_with_large_groups(spark, rough_dir, name):
    assert_matches_sql(
        discover_queries()[name](spark, rough_dir),
        rough_dir,
        get_sql_statements()[name],
    )


@pytest.mark.parametrize(
    "name", ["country_trend", "transitions_within_list", "refresh_changed_editions"]
)
def test_queries_match_sql_when_catalog_exceeds_local_row_limit(
    spark, rough_dir, monkeypatch, name
):
    monkeypatch.setattr(scratch, "LOCAL_ROWS", 2)
    assert_matches_sql(
        discover_queries()[name](spark, rough_dir),
        rough_dir,
        get_sql_statements()[name],
    )


def test_duplicate_listings_each_match_same_system_once(spark, sample_dir):
    panel = load_panel(spark, sample_dir)
    no_id_df = panel.rows.where("NOT has_system_id")
    first_id = no_id_df.agg(F.min("row_id")).first()[0]
    copies_df = no_id_df.where(F.col("row_id") == first_id).withColumn(
        "row_id", F.expr("explode(sequence(-100L, -1L))")
    )
    predictions = match_systems(
        panel.with_rows(panel.rows.unionByName(copies_df))
    ).predictions.collect()
    matches = {row.row_id: row.matched_system_id for row in predictions}
    assert len(predictions) == len(matches) == no_id_df.count() + 100
    assert matches[first_id] is not None
    assert {matches[copy_id] for copy_id in range(-100, 0)} == {matches[first_id]}

"""Tests for sketch error bounds and model performance on held-out data."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from snaplens import Panel
from snaplens.functions import labels
from snaplens.functions.numbers import parse_positive_number
from snaplens.models.exit_risk import predict_exits
from snaplens.models.matching import match_systems
from snaplens.models.power import estimate_power
from snaplens.models.profiles import PROFILE_COLUMNS, cluster_profiles
from snaplens.models.vendor_suggestion import suggest_vendors
from snaplens.operators import sketches
from snaplens.operators.cohort import filter_cohort_listings
from snaplens.queries import changes, estimates
from snaplens.queries.inputs import SPEED_LIST, load_panel, load_rules
from snaplens.sources.tables import read_table
from tests.builders import amd, edition, intel, make_panel, table
from tests.comparing import assert_rows, expected_year_transitions


def group_by_key(rows):
    groups = defaultdict(list)
    for *key, value in rows:
        groups[tuple(key)].append(value)
    return groups


def report(workspace, model_name):
    return workspace[model_name].current().read("report")


def test_distinct_systems(spark, data_dir):
    listings = (
        load_panel(spark, data_dir)
        .rows.where("system_id IS NOT NULL")
        .fillna("Unknown", ["country"])
        .collect()
    )
    scoped_ids = [
        (*scope, row.system_id.removesuffix(".0"))
        for row in listings
        for scope in [("country", row.country), ("world", "*")]
    ]
    ids_by_scope = group_by_key(scoped_ids)
    result = estimates.approx_distinct_systems(spark, data_dir).collect()
    assert_rows(
        [row[:3] for row in result],
        [(*key, len(ids)) for key, ids in ids_by_scope.items()],
    )
    for row in result:
        assert row.distinct_systems == pytest.approx(
            len(set(ids_by_scope[row[:2]])), rel=0.05, abs=2
        )


def test_quantiles(spark, data_dir):
    vendor = labels.cpu_vendor(load_rules(spark, data_dir))
    systems = (
        load_panel(spark, data_dir).systems("source_csv", "rmax", *vendor.reads).rows
    )
    rmax_by_group = group_by_key(
        sorted(
            systems.select(
                "source_csv", vendor.value, parse_positive_number("rmax").alias("speed")
            )
            .dropna()
            .collect()
        )
    )
    result = estimates.approx_rmax_quantiles(spark, data_dir).collect()
    assert_rows(
        [row[:4] for row in result],
        [
            (*key, p, len(values))
            for key, values in rmax_by_group.items()
            for p in (10, 50, 90, 99)
        ],
    )
    for row in result:
        values, tolerance = rmax_by_group[row[:2]], 0.01 * row.server_count + 1
        assert row.rmax_value in values
        target_rank = row.percentile * row.server_count / 100
        assert (
            bisect_left(values, row.rmax_value) + 1 - tolerance
            <= target_rank
            <= bisect_right(values, row.rmax_value) + tolerance
        )


def test_edition_overlap(spark, data_dir):
    keys = group_by_key(
        sorted(
            load_panel(spark, data_dir)
            .rows.select("edition_seq", "source_csv", "server_key")
            .collect()
        )
    )
    key_sets = {name: set(server_keys) for (_, name), server_keys in keys.items()}
    expected = [
        (a, b, len(key_sets[a] & key_sets[b]) / len(key_sets[a] | key_sets[b]))
        for a, b in combinations(key_sets, 2)
    ]
    assert_rows(estimates.approx_edition_overlap(spark, data_dir), expected)


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark):
    rows = spark.range(400_000).selectExpr(
        "id AS row_id",
        "string(id % 2) AS source_csv",
        "string(id div 2 + id % 2 * 100000) AS system_id",
    )
    listings = table(spark, "listings", []).unionByName(rows, allowMissingColumns=True)
    panel = Panel.of(table(spark, "editions", [edition("0"), edition("1")]), listings)
    assert sketches.estimate_edition_overlap(panel).first().jaccard == pytest.approx(
        1 / 3, abs=0.02
    )
    assert sketches.distinct_systems(
        sketches.system_sketches(panel)
    ).first().distinct_systems == pytest.approx(300_000, rel=0.03)


def test_exit_prediction(spark, sample_dir, workspace):
    predictions = estimates.predict_list_exit(
        spark, sample_dir, workspace.folder
    ).collect()
    panel = load_panel(spark, sample_dir, SPEED_LIST)
    keys_by_lag = group_by_key(
        panel.rows.selectExpr("last_seq - edition_seq", "server_key")
        .distinct()
        .collect()
    )
    assert_rows(
        [(row.server_key, row.exited) for row in predictions],
        [(key, key not in keys_by_lag[0,]) for key in keys_by_lag[1,]],
    )

    probabilities = group_by_key(
        (row.exited, row.exit_probability) for row in predictions
    )
    auc = (
        np.sign(np.subtract.outer(probabilities[True,], probabilities[False,])).mean()
        + 1
    ) / 2
    assert auc >= 0.62
    assert report(workspace, "exit_model").first().area_under_roc == pytest.approx(
        auc, abs=0.005
    )

    masked_predictions = predict_exits(
        panel.where("edition_seq < last_seq")
    ).predictions.select("server_key", "exit_probability")
    assert dict(masked_predictions.collect()) == pytest.approx(
        {row.server_key: row.exit_probability for row in predictions}
    )


def test_power_estimates(spark, sample_dir, workspace):
    rows = estimates.estimate_missing_power(
        spark, sample_dir, workspace.folder
    ).collect()
    assert all(
        0 < row.estimated_kw < math.inf
        and (row.power_kw is None) == (row.data_split == "missing")
        for row in rows
    )
    train, test = (
        np.log([row[2:] for row in rows if row.data_split == split])
        for split in ("train", "test")
    )
    rmse, baseline_rmse = (
        np.sqrt(np.mean((test[:, 0] - predicted) ** 2))
        for predicted in (test[:, 1], train[:, 0].mean())
    )
    assert rmse <= 0.6 * baseline_rmse
    assert_rows(report(workspace, "power_model"), [(len(test), rmse, baseline_rmse)])

    masked_panel = load_panel(spark, sample_dir).with_columns(
        power_kw=F.expr("if(server_key RLIKE '[01]$', '1', power_kw)")
    )
    masked_predictions = estimate_power(masked_panel).predictions.select(
        "server_key", "estimated_kw"
    )
    assert dict(masked_predictions.collect()) == pytest.approx(
        {row.server_key: row.estimated_kw for row in rows}
    )


def test_vendor_suggestions(spark, sample_dir, workspace):
    rows = estimates.suggest_cpu_vendor(spark, sample_dir, workspace.folder).collect()
    train_vendors = {row.rule_vendor for row in rows if row.data_split == "train"}
    assert all(
        row.suggested_vendor in train_vendors and 0 <= row.confidence <= 1
        for row in rows
    )
    is_correct = [
        row.suggested_vendor == row.rule_vendor
        for row in rows
        if row.data_split == "test"
    ]
    assert np.mean(is_correct) >= 0.8
    assert_rows(
        report(workspace, "vendor_model"), [(len(is_correct), np.mean(is_correct))]
    )


def test_profile_clusters(spark, sample_dir, workspace):
    result = estimates.cluster_system_profiles(
        spark, sample_dir, workspace.folder
    ).toPandas()
    systems = load_panel(spark, sample_dir).systems("source_csv", *PROFILE_COLUMNS).rows
    features = (
        systems.withColumns(
            {column: parse_positive_number(column) for column in PROFILE_COLUMNS}
        )
        .dropna()
        .toPandas()
    )
    joined = features.merge(result, on=["source_csv", "server_key"], validate="1:1")
    assert len(joined) == len(features) == len(result)

    log_features = np.log(joined[list(PROFILE_COLUMNS)].to_numpy())
    cluster_ids = joined.cluster_id.to_numpy()
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(cluster_ids) == set(range(8))
    centroids = np.array(
        [points[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(8)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == cluster_ids) >= 0.9
    assert ((points - centroids[cluster_ids]) ** 2).sum() <= 0.25 * (points**2).sum()
    cluster_sizes = report(workspace, "profile_clusters").select(
        "cluster_id", "server_count"
    )
    assert_rows(cluster_sizes, enumerate(np.bincount(cluster_ids).tolist()))


def test_matching_recovers_masked_system_ids(spark, sample_dir):
    panel = load_panel(spark, sample_dir, SPEED_LIST)
    masked_edition = panel.editions.where("edition_seq = 7").first().source_csv
    present_columns = F.when(
        F.col("source_csv") == masked_edition,
        F.array_remove("present_columns", "system_id"),
    ).otherwise(F.col("present_columns"))
    editions = read_table(spark, sample_dir, "editions").withColumn(
        "present_columns", present_columns
    )
    matches = match_systems(
        Panel.of(editions, read_table(spark, sample_dir, "listings"))
    ).predictions
    ground_truth = panel.rows.where("edition_seq = 7 AND system_id IS NOT NULL").select(
        "row_id", F.col("server_key").alias("true_id")
    )
    rows = matches.join(ground_truth, "row_id").collect()
    assert len(rows) == ground_truth.count()
    correct_count = sum(row.matched_system_id == row.true_id for row in rows)
    assert correct_count >= 0.9 * sum(row.matched_system_id is not None for row in rows)
    assert correct_count >= 0.85 * len(rows)


def test_matching_removes_false_churn(spark, sample_dir, workspace):
    matches = estimates.match_systems_without_ids(spark, sample_dir, workspace.folder)
    assert_rows(
        matches.select("row_id"),
        load_panel(spark, sample_dir).rows.where("NOT has_system_id").select("row_id"),
    )
    metrics = report(workspace, "match_model").first()
    assert metrics.precision >= 0.9
    assert metrics.recall >= 0.9

    resolved_keys = dict(matches.select("row_id", "resolved_key").collect())
    panel = load_panel(spark, sample_dir)
    build_years = defaultdict(dict)
    for row in filter_cohort_listings(panel).rows.orderBy("row_id").collect():
        build_years[row.source_csv].setdefault(
            resolved_keys.get(row.row_id, row.server_key), row.build_year
        )
    expected = [
        (previous, current, *counts)
        for _, previous, current in panel.pairs().collect()
        for counts in expected_year_transitions(
            build_years[previous], build_years[current]
        )
    ]
    actual = estimates.transitions_after_matching(spark, sample_dir).collect()
    assert_rows(actual, expected)

    def count_added_without_ids(transitions):
        return sum(
            row.added
            for row in transitions
            if row.current_source_csv == "eco_top_202311.csv"
        )

    assert (
        count_added_without_ids(actual)
        < count_added_without_ids(
            changes.edition_transitions(spark, sample_dir).collect()
        )
        / 5
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [
            amd(2, total_cores="8", rmax="5", power_kw="3", processor_technology="AMD"),
            intel(3),
        ],
    ],
)
def test_models_handle_empty_or_minimal_training_data(spark, rules, rows):
    panel = make_panel(spark, dict.fromkeys("abc", rows))
    row_multiplier = min(len(rows), 1)
    assert_rows(
        estimate_power(panel).predictions, [("2", "train", 3.0, 3.0)] * row_multiplier
    )
    assert_rows(
        cluster_profiles(panel).predictions.select("cluster_id"),
        [(0,)] * 3 * row_multiplier,
    )
    assert_rows(
        suggest_vendors(panel, rules).predictions.select(
            "suggested_vendor", "confidence"
        ),
        [("AMD", 1.0)] * 2 * row_multiplier,
    )
    assert_rows(
        predict_exits(panel).predictions.select("exited", "exit_probability"),
        [(False, 0.25)] * 2 * row_multiplier,
    )
    assert_rows(match_systems(panel).predictions, [])


def test_models_retain_rows_with_malformed_values(spark, rough_dir):
    assert all(
        0 <= row.exit_probability <= 1
        for row in estimates.predict_list_exit(spark, rough_dir).collect()
    )
    assert all(
        0 < row.estimated_kw < math.inf
        for row in estimates.estimate_missing_power(spark, rough_dir).collect()
    )
    predictions = estimates.suggest_cpu_vendor(spark, rough_dir).dropna(
        subset=["suggested_vendor", "confidence"]
    )
    assert_rows(
        predictions.select("server_key"),
        load_panel(spark, rough_dir).latest().systems().rows.select("server_key"),
    )

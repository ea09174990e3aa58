"""Test that matching listings to systems minimizes shuffling. All systems are synthetic."""

import re
from operator import itemgetter

import pytest

from snaplens.models import matching
from snaplens.queries import estimates
from snaplens.sources.scratch import as_table
from tests.builders import append_part_file, amd, edition, make_panel
from tests.comparing import assert_rows, physical_plan


def system(system_id, name, **overrides):
    return amd(system_id, system_name=name, site=f"{name} lab", **overrides)


@pytest.mark.parametrize("crowded_share", [0.001, 1.0])
def test_pairs_and_features_reuse_one_listings_shuffle(
    spark, monkeypatch, crowded_share
):
    monkeypatch.setattr(matching, "_CROWDED_SHARE", crowded_share)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    listings = {
        "a": [
            system(1, "ash", rmax="5"),
            system(2, "elm", rmax="6"),
            system(3, "twin"),
            system(4, "twin"),
        ],
        "b": [
            system(0, "ash", rmax="5"),
            system(0, "ash", rmax="5"),
            system(0, "elm", rmax="7"),
            system(0, "twin"),
        ],
        "c": [system(2, "elm")],
    }
    panel = make_panel(session, listings, edition("b", lacks=["system_id"]))
    pairs_df = matching._build_pair_features(
        panel, as_table(matching._hash_match_fields(panel))
    )
    get_fields = itemgetter(
        "system_id", "candidate_id", "newer_seq", "rmax_agrees", "rmax_differs"
    )
    no_id_pairs = [
        (None, "1", 2, True, False),
        (None, "2", 2, False, True),
        (None, "2", 3, False, False),
    ]
    assert_rows(
        map(get_fields, pairs_df.collect()),
        [*no_id_pairs, *[("2", "2", 3, False, False)] * 2],
    )
    assert re.search(r"ReusedExchange .*manufacturer", physical_plan(pairs_df))


def test_transitions_after_matching_shuffles_signatures_once(
    spark, tmp_path, monkeypatch
):
    def spy_as_table(df):
        plans.append(physical_plan(df))
        return as_table(df)

    plans = []
    monkeypatch.setattr(matching, "as_table", spy_as_table)
    append_part_file(
        tmp_path, "editions", [edition("a", lacks=["system_id"]), *map(edition, "bcd")]
    )
    append_part_file(
        tmp_path,
        "listings",
        [system(1, "ash", row_id=i, source_csv=name) for i, name in enumerate("abcd")],
    )
    transitions_df = estimates.transitions_after_matching(spark, str(tmp_path))
    assert_rows(
        transitions_df, [(*pair, 2024, 1, 1, 0, 0, 0) for pair in ("ab", "bc", "cd")]
    )
    (sort_child,) = re.findall(r"Sort \[signature.*\n(.*)", "\n".join(plans))
    assert "Exchange" not in sort_child


def test_shuffle_partitions_scale_with_listing_count(spark, monkeypatch):
    monkeypatch.setattr(matching, "LISTINGS_PER_TASK", 2)
    session = spark.newSession()
    num_systems = int(spark.conf.get("spark.sql.shuffle.partitions")) + 9
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    panel = make_panel(
        session,
        dict.fromkeys("ab", [system(i, f"ash {i}") for i in range(num_systems)]),
    )
    plan = physical_plan(
        matching._build_pair_features(
            panel, as_table(matching._hash_match_fields(panel))
        )
    )
    assert set(
        re.findall(r"Exchange hashpartitioning\((?:route|.*row_id)#\w+, (\d+)\)", plan)
    ) == {str(num_systems)}


def test_unchanged_system_candidates_are_not_duplicated_per_signature(spark):
    panel = make_panel(spark, dict.fromkeys("abc", [system(1, "ash")]))
    candidates_df = matching._generate_candidate_pairs(
        panel, as_table(matching._hash_match_fields(panel)), tasks=2
    )
    assert_rows(
        candidates_df.select("row_id", "other_row_id"), [(0, 1), (1, 0), (1, 2), (2, 1)]
    )


def test_identical_listings_pair_across_edition_with_ambiguous_name(spark):
    ash = system(1, "ash", rmax="5")
    panel = make_panel(
        spark, {"a": [ash], "b": [ash, system(2, "ash", rmax="6")], "c": [ash]}
    )
    pairs_df = matching._build_pair_features(
        panel, as_table(matching._hash_match_fields(panel))
    )
    expected = [("1", "1", 2, True)] * 2 + [("1", "1", 3, True)] * 4
    assert_rows(
        pairs_df.select("system_id", "candidate_id", "newer_seq", "rmax_agrees"),
        expected,
    )

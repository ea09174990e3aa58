"""Merge files delivered after the initial load and incrementally refresh the tables that depend on them."""

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplens.operators.churn import CHURN_COUNT_COLUMNS, year_transitions
from snaplens.operators.ordered import top_n_per_group
from snaplens.operators.years import YearWindow
from snaplens.panel import Panel
from snaplens.plans.cohort_phase import build_cohort, read_cohort
from snaplens.plans.edition_store import (
    require_complete_release,
    read_stored_panel,
    sync_editions,
)
from snaplens.plans.workspace import Workspace
from snaplens.session import run_concurrently
from snaplens.sources.releases import Release
from snaplens.sources.scratch import local_copy, materialize
from snaplens.sources.tables import CELL_COLUMNS

_FILE_COLUMNS = ("source_csv", "list_name", "modified_at", "present_columns")


def select_latest_reissues(editions: DataFrame, reissues: DataFrame) -> DataFrame:
    """Return each file's latest reissue if it is new or strictly newer than the loaded file; `action` says which."""
    latest = top_n_per_group(
        reissues, ["source_csv"], [F.desc("modified_at"), F.desc("reissue_id")], 1
    )
    upserts = (
        latest.join(
            editions.selectExpr("source_csv", "modified_at AS loaded_at"),
            "source_csv",
            "left",
        )
        .where("loaded_at IS NULL OR modified_at > loaded_at")
        .selectExpr(
            "reissue_id",
            *_FILE_COLUMNS,
            "if(loaded_at IS NULL, 'added', 'replaced') AS action",
        )
    )
    return local_copy(upserts) or materialize(upserts)


def apply_reissues(
    panel: Panel, reissues: DataFrame, reissued_listings: DataFrame
) -> Panel:
    """Upsert the files from `select_latest_reissues`. A reissue fully replaces its file, even if it has no rows."""
    upserts = select_latest_reissues(panel.editions, reissues)
    unchanged = panel.restricted_to(
        panel.editions.join(upserts, "source_csv", "left_anti")
    )
    files = unchanged.editions.select(*_FILE_COLUMNS).union(
        upserts.select(*_FILE_COLUMNS)
    )
    merged = Panel.of(
        files,
        reissued_listings.join(
            upserts.select("reissue_id", "source_csv"), "reissue_id"
        ),
    )
    return merged.with_rows(
        merged.rows.unionByName(merged.place(unchanged.rows), allowMissingColumns=True)
    )


def load_editions(panel: Panel, workspace: Workspace, force: bool = False) -> Release:
    """Store the listings and the cohort by edition, writing only what changed. Return the listings release."""

    def select_listings(changed: Panel) -> DataFrame:
        return changed.rows.select("source_csv", "row_id", *CELL_COLUMNS)

    steps = [
        lambda: sync_editions(panel, workspace["listings"], select_listings, force),
        lambda: build_cohort(panel, workspace, force=force),
    ]
    return run_concurrently(workspace.spark, steps)[0]


def merge_reissues(
    reissues: DataFrame,
    reissued_listings: DataFrame,
    workspace: Workspace,
    force: bool = False,
) -> Release:
    """Merge reissues into the data stored by `load_editions`. The merge is idempotent; `force` rewrites everything."""
    stored_panel = read_stored_panel(
        require_complete_release(workspace["listings"], "set of listings")
    )
    return load_editions(
        apply_reissues(stored_panel, reissues, reissued_listings), workspace, force
    )


def _versioned_pairs(members: Panel) -> DataFrame:
    """Return consecutive edition pairs with each side's stored version. A pair is stale if either is rewritten."""
    version = "(stored_in, modified_at)"
    previous = members.editions.selectExpr(
        *members.scope, "edition_seq + 1 AS edition_seq", f"{version} AS previous_copy"
    )
    return members.editions.join(previous, members.edition).selectExpr(
        *members.edition,
        "previous_source_csv",
        "source_csv AS current_source_csv",
        "previous_copy",
        f"{version} AS current_copy",
    )


def _recompute_stale_transitions(
    members: Panel, pairs: DataFrame, previous: Release, window: YearWindow
) -> DataFrame:
    pair_keys = [*members.scope, "previous_source_csv", "current_source_csv"]
    stale = pairs.join(
        previous.read("pairs"),
        [*pair_keys, "previous_copy", "current_copy"],
        "left_anti",
    )
    stale = local_copy(stale) or materialize(stale)
    affected_editions = stale.selectExpr(
        *members.scope, "explode(array(edition_seq - 1, edition_seq)) AS edition_seq"
    )
    affected_members = members.restricted_to(
        members.editions.join(affected_editions, members.edition, "left_semi")
    )

    stored = previous.read("transitions").drop("row_state")
    counts = f"({', '.join(CHURN_COUNT_COLUMNS)})"
    recomputed = (
        year_transitions(affected_members, window)
        .join(stale, pair_keys, "left_semi")
        .join(
            stored.selectExpr(*pair_keys, "build_year", f"{counts} AS before"),
            [*pair_keys, "build_year"],
            "left",
        )
        .selectExpr(
            *stored.columns,
            f"CASE WHEN before IS NULL THEN 'new' WHEN before = {counts} THEN 'same' ELSE 'changed' END AS row_state",
        )
    )
    unchanged = stored.join(pairs, pair_keys, "left_semi").join(
        stale, pair_keys, "left_anti"
    )
    return recomputed.unionByName(unchanged.selectExpr("*", "'same' AS row_state"))


def refresh_transitions(workspace: Workspace, window: YearWindow) -> Release:
    """Refresh `transitions` from the stored cohort, recomputing only new or stale edition pairs.

    row_state shows how each row compares with the previous release. Pairs split by a backfilled edition are removed.
    """
    cohort = require_complete_release(workspace["cohort"], "cohort")
    target = workspace["transitions"]
    metadata = {"cohort": cohort.token, "window": asdict(window)}
    if current := target.built_from(**metadata):
        return current

    members = read_cohort(cohort)
    pairs = _versioned_pairs(members)
    previous = target.current()
    if (
        previous
        and previous.facts["window"] == metadata["window"]
        and previous.is_intact()
    ):
        transitions = _recompute_stale_transitions(members, pairs, previous, window)
    else:
        transitions = year_transitions(members, window).selectExpr(
            "*", "'new' AS row_state"
        )
    with target.publish(**metadata) as release:
        release.write_all({"transitions": transitions, "pairs": pairs})
    return release

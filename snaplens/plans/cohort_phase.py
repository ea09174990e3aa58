"""Cohort phase: store each edition's AMD processor systems, along with a manifest of system counts."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplens.errors import MissingInputError
from snaplens.functions.detection import AMD_WORD_PATTERN
from snaplens.operators.cohort import cohort, manifest, select_summary_columns_first
from snaplens.operators.comparison import compare_cohorts
from snaplens.operators.counting import count_by, fill_editions
from snaplens.operators.years import YearWindow
from snaplens.panel import Panel
from snaplens.plans.edition_store import (
    audit,
    require_complete_release,
    read_stored_panel,
    sync_editions,
)
from snaplens.plans.workspace import Workspace
from snaplens.sources.releases import Release


def read_cohort(release: Release) -> Panel:
    """Read the cohort from a release published by `build_cohort`."""
    return replace(read_stored_panel(release), unique=True)


def build_cohort(
    panel: Panel,
    workspace: Workspace,
    pattern: str = AMD_WORD_PATTERN,
    force: bool = False,
    renumber: bool = False,
) -> Release:
    """Publish the `cohort` of new, changed and damaged editions, and a CSV manifest. A new pattern rebuilds them all.

    Set `renumber` for editions read directly from raw files. An unscoped panel must have at least one edition; a feed
    panel may be empty, since all of its files may have been rejected.
    """
    if not panel.scope and panel.editions.isEmpty():
        raise MissingInputError("There is no edition to build a cohort from")

    def select_cohort_rows(changed_panel: Panel) -> DataFrame:
        return select_summary_columns_first(cohort(changed_panel, pattern, renumber))

    def write_manifest(release: Release) -> None:
        edition_counts = release.read("editions").withColumnRenamed(
            "recorded_count", "server_count"
        )
        release.write(
            "manifest", manifest(edition_counts, panel.scope), file_format="csv"
        )

    return sync_editions(
        panel,
        workspace["cohort"],
        select_cohort_rows,
        force,
        write_manifest,
        pattern=pattern,
        renumber=renumber,
    )


def recover_cohort(panel: Panel, workspace: Workspace, window: YearWindow) -> Release:
    """Audit the stored cohort, rebuild editions with missing rows, and publish a `report` to cohort_recovery.

    The report has each edition's recorded_count, found_count and state from `audit`, plus restored_count (rows read
    back) and recent_count (those within the window). Intact editions are neither read from the panel nor rewritten.
    """
    previous = workspace["cohort"].require("cohort")
    rebuilt = read_cohort(
        build_cohort(
            panel,
            workspace,
            previous.facts["pattern"],
            renumber=previous.facts["renumber"],
        )
    )
    counts = count_by(
        rebuilt.with_columns(recent_count=F.when(window.holds(), 1).otherwise(0)),
        sums=["recent_count"],
    )
    join_keys = [*rebuilt.scope, "source_csv"]
    restored = fill_editions(rebuilt, counts).selectExpr(
        *join_keys, "server_count AS restored_count", "recent_count"
    )
    audit_results = audit(previous).select(
        *join_keys, "recorded_count", "found_count", "state"
    )
    with workspace["cohort_recovery"].publish(audited=previous.token) as release:
        release.write("report", audit_results.join(restored, join_keys, "full"))
    return release


def apply_rule_change(panel: Panel, workspace: Workspace, pattern: str) -> Release:
    """Rebuild the stored cohort with a new pattern and publish the per-edition diff (`effect`) to rule_change."""
    old_cohort = read_cohort(require_complete_release(workspace["cohort"], "cohort"))
    new_cohort = read_cohort(build_cohort(panel, workspace, pattern, force=True))
    diff = fill_editions(
        new_cohort, compare_cohorts(new_cohort.holding(old_cohort.rows), new_cohort)
    )
    columns = [
        *new_cohort.scope,
        "source_csv",
        "list_edition",
        "old_count",
        "new_count",
        "gained",
        "row_swapped",
    ]
    with workspace["rule_change"].publish(pattern=pattern) as release:
        release.write("effect", diff.select(*columns))
    workspace["cohort"].discard_own_unused()
    return release

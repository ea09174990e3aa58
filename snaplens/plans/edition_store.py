"""Incremental storage of rows by edition, so later runs write only the editions that changed.

A release has two tables. `rows` is partitioned by edition and contains the editions written by that run. `editions` is
the load log: the full catalog, with each file's timestamp, columns and the release that stores its rows (stored_in).
An edition's rows in any other release are superseded, so an edition can also be replaced by an empty one.
The log also stores each edition's row count (recorded_count), which is used to audit the store.
"""

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplens.errors import DamagedStoreError, format_file_list
from snaplens.operators.editions import POSITION_COLUMNS
from snaplens.panel import Panel
from snaplens.sources.releases import Release, Releases
from snaplens.sources.scratch import local_copy, materialize


def partition_column(panel: Panel) -> str:
    """Return the partition column for stored rows. With many series, per-file partitions would create small files."""
    return "list_edition" if panel.scope else "source_csv"


def read_stored_panel(release: Release) -> Panel:
    """Read the current rows of all editions from a release written by `sync_editions`."""
    scope = tuple(release.facts["scope"])
    load_log = release.read("editions")
    local_log = None if scope else local_copy(load_log)
    rows = release.read("rows", part_column="stored_in")
    if len(release.parts("rows")) > 1:
        storage_keys = [*scope, "stored_in", "source_csv"]
        if local_log:
            # Within each part this simplifies to a partition filter, so superseded files are pruned.
            current_partitions = [
                f"{part}/{name}"
                for part, name in local_log.select(*storage_keys).collect()
            ]
            rows = rows.where(F.concat_ws("/", *storage_keys).isin(current_partitions))
        else:
            rows = rows.join(load_log, storage_keys, "left_semi")
    return Panel(local_log or load_log, rows, scope, local_log is not None).holding(
        rows.drop("stored_in")
    )


def _with_stored_row_count(
    load_log: DataFrame, rows: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Add each edition's stored row count to the log as found_count. For a single list, only file footers are read."""
    storage_keys = [*scope, "stored_in", "source_csv"]
    row_counts = rows.groupBy(*storage_keys).agg(F.count("*").alias("found_count"))
    return load_log.join(row_counts, storage_keys, "left").selectExpr(
        *load_log.columns, "coalesce(found_count, 0) AS found_count"
    )


def audit(release: Release) -> DataFrame:
    """Return the load log with each edition's readable row count (found_count) and `state`.

    The state is 'sound' if the count matches recorded_count, otherwise 'lost' if it is zero, otherwise 'incomplete'.
    """
    rows = release.read("rows", part_column="stored_in", salvage=True)
    state_sql = "CASE found_count WHEN recorded_count THEN 'sound' WHEN 0 THEN 'lost' ELSE 'incomplete' END"
    return _with_stored_row_count(
        release.read("editions"), rows, release.facts["scope"]
    ).withColumn("state", F.expr(state_sql))


def require_complete_release(store: Releases, dataset_name: str) -> Release:
    """Return the store's current release, raising if there is none or if any logged data is missing."""
    release = store.require(dataset_name)
    if not release.is_intact(*release.tables.keys() - {"rows"}):
        raise DamagedStoreError(
            f"The stored {dataset_name} has lost its records; build it again"
        )
    if damaged := format_file_list(
        audit(release)
        .where("state <> 'sound'")
        .select(*release.facts["scope"], "source_csv")
    ):
        raise DamagedStoreError(
            f"The stored {dataset_name} has lost rows; build it again to recover these editions: {damaged}"
        )
    return release


def sync_editions(
    panel: Panel,
    target: Releases,
    transform: Callable[[Panel], DataFrame],
    force: bool = False,
    before_publish: Callable[[Release], None] | None = None,
    **settings: Any,
) -> Release:
    """Incrementally sync `transform(panel)` to the store, processing only new, changed or damaged editions.

    All editions are rewritten if `force` is set or `settings` differ from the previous run. The `before_publish`
    callback may add tables to the release. If nothing changed, the current release is returned.
    """
    metadata = {"scope": panel.scope, **settings}
    previous = None if force else target.current()
    catalog = panel.editions.drop("stored_in", "recorded_count")
    retained_parts = []
    load_log = catalog.selectExpr(
        "*", "int(NULL) AS stored_in", "bigint(NULL) AS recorded_count"
    )
    if previous and previous.has_facts(**metadata) and previous.is_intact("editions"):
        # Exclude positions from change detection: they shift as editions are added, without making any rows stale.
        version_columns = catalog.drop(*POSITION_COLUMNS).columns
        intact_editions = (
            audit(previous)
            .where("state = 'sound'")
            .select(*version_columns, "stored_in", "recorded_count")
        )
        load_log = catalog.join(intact_editions, version_columns, "left")
        load_log = local_copy(load_log) if panel.in_memory else materialize(load_log)
        part_stats = (
            load_log.groupBy("stored_in")
            .agg(F.count("*").alias("editions"), F.sum("recorded_count"))
            .collect()
        )
        is_up_to_date = (
            all(part.stored_in for part in part_stats) and previous.is_intact()
        )
        if (
            is_up_to_date
            and sum(part.editions for part in part_stats)
            == previous.read("editions").count()
        ):
            return previous
        retained_parts = sorted(
            part_number for part_number, _, row_count in part_stats if row_count
        )
        panel = panel.restricted_to(load_log.where("stored_in IS NULL"))

    with target.publish(**metadata) as release:
        release.write(
            "rows", transform(panel), [partition_column(panel)], keep=retained_parts
        )
        written_rows = release.read("rows", part_column="stored_in").where(
            f"stored_in = {release.number}"
        )
        load_log = _with_stored_row_count(
            load_log.fillna(release.number, ["stored_in"]), written_rows, panel.scope
        )
        load_log = load_log.withColumn(
            "recorded_count", F.coalesce("recorded_count", "found_count")
        ).drop("found_count")
        release.write("editions", load_log.coalesce(1) if panel.in_memory else load_log)
        if before_publish:
            before_publish(release)
    return release

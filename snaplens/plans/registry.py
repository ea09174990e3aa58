"""Maintain one current record per system from editions that may arrive out of order.

Each value is stored with a sequence column (`*_place`) holding the date and name of its edition. A late-arriving older
edition therefore never overwrites newer values, and no edition is ever read twice.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplens.operators.ordered import key_hash
from snaplens.panel import Panel
from snaplens.plans.workspace import Workspace
from snaplens.sources.releases import Release

REGISTRY_COLUMNS = ("system_name", "site", "country", "processor_generation", "rmax")

_SEQUENCE_COLUMNS = (
    "first_place",
    "last_place",
    *[f"{column}_place" for column in REGISTRY_COLUMNS],
)


def _to_registry_records(batch: Panel) -> DataFrame:
    """Return one registry record per system and edition."""
    sequence_key = "(list_edition, source_csv)"
    systems = batch.by_edition(
        batch.systems(*REGISTRY_COLUMNS).rows, "server_key", *REGISTRY_COLUMNS
    )
    return systems.selectExpr(
        "server_key",
        "1L AS edition_count",
        f"{sequence_key} AS first_place",
        f"{sequence_key} AS last_place",
        *REGISTRY_COLUMNS,
        *[
            f"if({column} IS NULL, NULL, {sequence_key}) AS {column}_place"
            for column in REGISTRY_COLUMNS
        ],
    )


def _merge_records(records: DataFrame) -> DataFrame:
    merged = records.groupBy(key_hash(["server_key"]), "server_key").agg(
        F.expr("sum(edition_count) AS edition_count"),
        F.expr("min(first_place) AS first_place"),
        *[F.expr(f"max({column}) AS {column}") for column in _SEQUENCE_COLUMNS[1:]],
        *[
            F.expr(f"max_by({column}, {column}_place) AS {column}")
            for column in REGISTRY_COLUMNS
        ],
    )
    return merged.drop("_key_hash")


def upsert_registry(
    batch: Panel, workspace: Workspace, rebuild: bool = False
) -> Release:
    """Upsert the systems from a batch of editions into the registry.

    Previously merged editions are skipped. Merged values cannot be retracted, so after a file has been corrected,
    pass all editions with `rebuild`.
    """
    previous = None if rebuild else workspace["registry"].current()
    editions = batch.editions.select("source_csv")
    records = _to_registry_records(batch)
    if previous:
        processed = previous.read("editions")
        pending = batch.restricted_to(
            batch.editions.join(processed, "source_csv", "left_anti")
        )
        if pending.editions.isEmpty():
            return previous
        editions = editions.union(processed).distinct()
        records = _to_registry_records(pending).unionByName(previous.read("records"))
    with workspace["registry"].publish() as release:
        release.write_all({"records": _merge_records(records), "editions": editions})
    return release


def read_registry(release: Release) -> DataFrame:
    """Return each system's first and last edition, edition count, and latest non-null value per registry column."""
    return release.read("records").selectExpr(
        "server_key",
        "first_place.source_csv AS first_csv",
        "last_place.source_csv AS last_csv",
        "int(edition_count) AS edition_count",
        *REGISTRY_COLUMNS,
    )

"""Entity resolution for systems and sites whose ids or spellings change. Treats the whole panel as one list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplens.functions.keys import clean_id
from snaplens.functions.text import trim_whitespace
from snaplens.operators.churn import align_consecutive_editions
from snaplens.operators.graph import connected_components
from snaplens.operators.lookup import LookupTable
from snaplens.panel import Panel
from snaplens.sources.scratch import materialize


def _link_system_ids(panel: Panel) -> DataFrame:
    """Return the `connected_components` of system ids that share a (name, site_id) match key.

    A key with multiple ids in one edition is treated as a generic name and excluded from matching. Every remaining
    key has at most one id per edition.
    """
    ids_by_edition = (
        panel.rows.select(
            *panel.edition,
            trim_whitespace("system_name").alias("name"),
            clean_id("site_id").alias("site_id"),
            clean_id("system_id").alias("id"),
        )
        .where("name <> '' AND site_id IS NOT NULL AND id IS NOT NULL")
        .groupBy("name", "site_id", *panel.edition)
        .agg(F.expr("min(id) AS id"), F.expr("min(id) <> max(id) AS is_shared"))
    )
    match_keys = ids_by_edition.groupBy("name", "site_id").agg(
        F.expr("collect_set(id) AS ids"), F.expr("any(is_shared) AS is_stock")
    )
    return connected_components(
        match_keys.where("NOT is_stock").selectExpr(
            "array_min(ids) AS a", "explode(ids) AS b"
        )
    )


def _ids(panel: Panel) -> DataFrame:
    return panel.rows.where("system_id IS NOT NULL").withColumn(
        "node", clean_id("system_id")
    )


def resolve_system_identities(panel: Panel) -> DataFrame:
    """Map each system id to the smallest id in its connected component, along with the component size."""
    components = _link_system_ids(panel)
    component_stats = LookupTable.of(
        components.groupBy("component").agg(
            F.expr("min(node) AS smallest"), F.expr("count(*) AS size")
        )
    )
    return (
        _ids(panel)
        .select("node")
        .distinct()
        .join(
            component_stats.attach(components, ["component"], load=F.col("size")),
            "node",
            "left",
        )
        .selectExpr(
            "node AS system_id",
            "coalesce(smallest, node) AS identity_id",
            "coalesce(size, 1) AS id_count",
        )
    )


def identity_churn(panel: Panel, series: Panel) -> DataFrame:
    """Count ids and identities added and dropped between consecutive editions of `series`.

    Identities are resolved across all of `panel`.
    """
    ids = align_consecutive_editions(series.with_rows(_ids(series)), key=["node"]).join(
        _link_system_ids(panel), "node", "left"
    )
    identities = ids.groupBy(*series.edition, F.coalesce("component", "node")).agg(
        F.expr("count(*) AS ids"),
        F.expr("count_if(NOT in_previous) AS added_ids"),
        F.expr("count_if(NOT in_current) AS dropped_ids"),
    )
    totals = identities.groupBy(*series.edition).agg(
        F.expr("sum(added_ids) AS added_ids"),
        F.expr("sum(dropped_ids) AS dropped_ids"),
        F.expr("count_if(added_ids = ids) AS added_identities"),
        F.expr("count_if(dropped_ids = ids) AS dropped_identities"),
    )
    return (
        series.pairs()
        .join(totals, series.edition, "left")
        .fillna(0)
        .drop("edition_seq")
    )


def _clean_site_names(panel: Panel) -> DataFrame:
    return panel.rows.withColumn("site", trim_whitespace("site")).where("site <> ''")


def resolve_site_aliases(panel: Panel) -> DataFrame:
    """Group site names connected by shared site ids, using each group's most frequent name as the canonical name."""
    site_id_counts = materialize(
        _clean_site_names(panel)
        .groupBy("site", clean_id("site_id").alias("id"))
        .count()
    )
    shared_ids = (
        site_id_counts.groupBy("id")
        .agg(F.expr("min(site) AS a"), F.expr("count(*) AS names"))
        .where("names > 1")
    )
    edges = LookupTable.of(shared_ids).attach(
        site_id_counts, ["id"], load=F.col("names")
    )
    components = connected_components(edges.selectExpr("a", "site AS b"))
    names = materialize(
        site_id_counts.groupBy("site")
        .agg(F.expr("sum(count) AS listing_count"))
        .join(components.withColumnRenamed("node", "site"), "site", "left")
        .withColumn("component", F.coalesce("component", "site"))
    )
    canonical_names = names.groupBy("component").agg(
        F.expr("min((-listing_count, site)).site AS canonical_site"),
        F.expr("count(*) AS alias_count"),
    )
    resolved = LookupTable.of(canonical_names).attach(
        names, ["component"], load=F.col("alias_count")
    )
    return resolved.select("site", "listing_count", "canonical_site", "alias_count")


def similar_site_names(panel: Panel) -> DataFrame:
    """Return all pairs of site names at edit distance one, with their listing counts.

    Candidates come from hashing every single-character deletion of each name. Insertions match the hash of the full
    shorter name, and substitutions match the hash of a deletion at the same position. Only true matches share a join
    key, even when many names have a long common prefix or suffix.
    """
    names = materialize(
        _clean_site_names(panel)
        .groupBy("site")
        .agg(F.expr("count(*) AS listings"))
        .withColumn("id", F.monotonically_increasing_id())
    )
    deletion_hashes = names.selectExpr(
        "*", "explode(sequence(1, length(site))) AS place"
    ).selectExpr("id", "place", "xxhash64(overlay(site, '', place, 1)) AS hash")
    substitutions = deletion_hashes.join(
        deletion_hashes.withColumnRenamed("id", "other"), ["hash", "place"]
    ).where("id < other")
    insertions = deletion_hashes.join(
        names.selectExpr("id AS other", "xxhash64(site) AS hash"), "hash"
    )
    candidates = (
        substitutions.select("id", "other")
        .union(insertions.select("id", "other"))
        .distinct()
    )
    return (
        candidates.join(names.selectExpr("id", "(site, listings) AS one"), "id")
        .join(names.selectExpr("id AS other", "(site, listings) AS two"), "other")
        .where("levenshtein(one.site, two.site, 1) = 1")
        .selectExpr("least(one, two) AS a", "greatest(one, two) AS b")
        .selectExpr(
            "a.site AS name_a",
            "b.site AS name_b",
            "a.listings AS listings_a",
            "b.listings AS listings_b",
        )
    )

"""Record linkage: infer system ids for listings in editions that have none.

A *record* is a distinct combination of field values within an edition. Blocking avoids an all-pairs comparison: when a
blocking key identifies exactly one system in an edition, that system becomes a candidate for the records that the key
uniquely identifies in the nearest other editions. Editions with ids provide labels for the candidate pairs, from which
a logistic regression learns the agreement weight of each field.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaplens.functions.keys import clean_id
from snaplens.models.common import ModelResult, fit_logistic_regression
from snaplens.operators.lookup import LookupTable
from snaplens.panel import Panel
from snaplens.sources.scratch import as_table

_TEXT_FIELDS = (
    "system_name",
    "site",
    "country",
    "manufacturer",
    "computer",
    "processor",
    "accelerator",
)
_NUMERIC_FIELDS = ("total_cores", "rmax")
MATCH_FIELDS = (*_TEXT_FIELDS, *_NUMERIC_FIELDS, "site_id", "build_year")

# Each key tolerates a different change: an upgrade, a new site id, a relocation, a rename. The last uses all
# match fields, to distinguish systems that collide on every other key.
BLOCKING_KEYS = (
    ("system_name", "site_id"),
    ("system_name", "site"),
    ("system_name", "processor", "total_cores"),
    ("site", "processor", "total_cores"),
    MATCH_FIELDS,
)
MATCH_THRESHOLD = 0.5
# A signature (blocking key hash) above this frequency is a hot key and is pre-aggregated before repartitioning.
_CROWDED_SHARE = 0.001
# Target listings per shuffle partition, so that the data each task sorts and groups does not grow with the input.
LISTINGS_PER_TASK = 100_000
_BLOCKING_GROUPS_PER_TASK = 256

# Whether a pair is known to agree on a field. `shared` is a bitmask of the blocking keys that generated the pair.
_IS_SHARED = {
    field: f"(shared & {sum(1 << index for index, fields in enumerate(BLOCKING_KEYS) if field in fields)}) <> 0"
    for field in MATCH_FIELDS
}

# A field that is null on either side neither agrees nor differs.
_COMPARISON_FEATURES = {
    f"{field}_{suffix}": f"({field} {operator} if({_IS_SHARED[field]}, {field}, other_{field})) IS TRUE"
    for field in MATCH_FIELDS
    for suffix, operator in (("agrees", "="), ("differs", "<>"))
}


def match_systems(panel: Panel) -> ModelResult:
    """Return the best-matching system id, its probability and the resolved key per listing in editions without ids.

    resolved_key is the id if the probability reaches `MATCH_THRESHOLD`, else the listing's own key. The latest
    edition with ids is held out from training, and the report gives precision and recall on that edition.
    """
    listings = as_table(_hash_match_fields(panel))
    holdout_seq = (
        panel.having("system_id").editions.agg(F.max("edition_seq")).first()[0] or 0
    )
    # Unscored pairs are used for training, which needs only their features and label.
    is_scored = f"system_id IS NULL OR newer_seq = {holdout_seq}"
    id_exprs = [
        f"if({is_scored}, {column}, NULL) AS {column}"
        for column in ("record", "candidate_id")
    ]
    pairs = as_table(
        _build_pair_features(panel, listings).selectExpr(
            *id_exprs, "system_id = candidate_id AS is_right", *_COMPARISON_FEATURES
        )
    )
    probability = fit_logistic_regression(
        pairs.where("record IS NULL"), list(_COMPARISON_FEATURES), outcome="is_right"
    )

    scoring_df = listings.where(
        f"system_id IS NULL OR edition_seq = {holdout_seq}"
    ).withColumn("record", _record(panel))
    matched_df = _with_best_match(
        scoring_df, pairs.where("record IS NOT NULL"), probability
    )
    predictions = panel.by_edition(
        matched_df.where("system_id IS NULL"),
        "row_id",
        "server_key",
        "matched_system_id",
        "match_probability",
        "coalesce(matched_system_id, server_key) AS resolved_key",
    )
    return ModelResult(
        predictions.drop("list_edition"),
        _evaluate_matches(panel, matched_df, listings, holdout_seq),
    )


def with_resolved_keys(panel: Panel, matches: DataFrame) -> Panel:
    """Replace the key of each matched listing with its system id from `match_systems`."""
    join_keys = [*panel.scope, "source_csv", "row_id"]
    joined_df = panel.rows.join(
        matches.select(*join_keys, "matched_system_id"), join_keys, "left"
    )
    rekeyed_df = joined_df.withColumn(
        "server_key", F.coalesce("matched_system_id", "server_key")
    )
    return replace(panel, rows=rekeyed_df.drop("matched_system_id"), unique=False)


def _hash_match_fields(panel: Panel) -> DataFrame:
    """Hash the match fields of eligible listings, preserving nulls. Only listings without an id keep server_key."""
    cleaned_df = panel.rows.where(
        "NOT has_system_id OR system_id IS NOT NULL"
    ).withColumns(
        {
            **{field: F.lower(F.trim(field)) for field in _TEXT_FIELDS},
            **{field: F.trim(field) for field in _NUMERIC_FIELDS},
            "site_id": clean_id("site_id"),
            "system_id": F.when(F.col("has_system_id"), clean_id("system_id")),
            "server_key": F.when(~F.col("has_system_id"), F.col("server_key")),
        }
    )
    # xxhash64 skips nulls, so a null value yields the hash of the field name alone.
    hash_exprs = [
        f"nullif(xxhash64('{field}', {field}), xxhash64('{field}')) AS {field}"
        for field in MATCH_FIELDS
    ]
    return cleaned_df.selectExpr(
        *panel.edition, "row_id", "server_key", "system_id", *hash_exprs
    )


def _record(panel: Panel) -> Column:
    """Return a listing's record id. It is computed on demand rather than stored, since hashes do not compress."""
    return F.xxhash64(*panel.edition, "system_id", *MATCH_FIELDS)


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _repartition_by_keys(df: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """Repartition by keys. Unless `tasks` exceeds the configured partition count, AQE can still coalesce partitions."""
    return (
        df.repartition(tasks, *keys)
        if tasks > _get_shuffle_partitions(df)
        else df.repartition(*keys)
    )


def _build_blocking_index(panel: Panel, listings: DataFrame, tasks: int) -> DataFrame:
    """Build a row per signature and edition: its key `number`, first row_id and that row's all-field hash, `whole`.

    `system` is null unless exactly one system has the signature. Rows are partitioned by `route`. Signatures containing
    the same system name are co-located unless the name is a hot key, so a listing's repeated values compress well.
    """
    signatures = [
        f"xxhash64({index}, {', '.join(fields)})"
        for index, fields in enumerate(BLOCKING_KEYS)
    ]
    system_hash = F.when(F.isnull("system_id"), _record(panel)).otherwise(
        F.xxhash64("system_id")
    )
    exploded_df = (
        listings.withColumns(
            {"system": system_hash, "is_identified": F.isnotnull("system_id")}
        )
        .selectExpr("*", f"{signatures[BLOCKING_KEYS.index(MATCH_FIELDS)]} AS whole")
        .selectExpr(
            "*", f"posexplode(array({', '.join(signatures)})) AS (number, signature)"
        )
    )
    frequent_items = exploded_df.freqItems(
        ["signature", "system_name"], _CROWDED_SHARE
    ).first()

    def is_hot_key(column: str) -> Column:
        values = ", ".join(
            f"{value}L"
            for value in frequent_items[f"{column}_freqItems"]
            if value is not None
        )
        return F.expr(f"{column} IN ({values})" if values else "false")

    def aggregate_signatures(df: DataFrame) -> DataFrame:
        return df.groupBy("signature", "number", "route", *panel.edition).agg(
            F.expr("min(row_id) AS row_id"),
            F.expr("min_by(whole, row_id) AS whole"),
            F.expr("any(is_identified) AS is_identified"),
            F.expr(
                "if(every(system IS NOT NULL) AND min(system) = max(system), min(system), NULL) AS system"
            ),
        )

    includes_name = F.col("number").isin(
        [index for index, fields in enumerate(BLOCKING_KEYS) if "system_name" in fields]
    )
    name_hash = F.when(includes_name & ~is_hot_key("system_name"), F.col("system_name"))
    routed_df = exploded_df.withColumn(
        "route",
        F.pmod(
            F.coalesce(name_hash, "signature"), F.lit(tasks * _BLOCKING_GROUPS_PER_TASK)
        ),
    )
    preaggregated_df = aggregate_signatures(routed_df.where(is_hot_key("signature")))
    combined_df = preaggregated_df.union(
        routed_df.where(~is_hot_key("signature")).select(*preaggregated_df.columns)
    )
    return aggregate_signatures(
        _repartition_by_keys(combined_df, tasks, "route", *panel.scope)
    )


def _generate_candidate_pairs(
    panel: Panel, listings: DataFrame, tasks: int
) -> DataFrame:
    """For each signature, pair a listing with the nearest earlier and later listings that have a system id.

    Only editions in which exactly one system has the signature are used. other_seq and other_row_id identify the
    candidate. A partial signature skips a pair that agrees on all fields if it occurs in no intervening edition with
    ids. The all-field signature then cannot occur there either, so it already generates that pair.
    """
    edition_window = Window.partitionBy("signature", "route", *panel.scope).orderBy(
        "edition_seq"
    )
    is_unique = "system IS NOT NULL AND row_id IS NOT NULL"
    candidate_fields = (
        "edition_seq AS other_seq, row_id AS other_row_id, whole AS other_whole"
    )
    is_redundant = "signature <> whole AND whole = other_whole AND array_contains(neighbours, other_seq)"

    def get_lag_and_lead(condition: str, value: str) -> Column:
        offset_exprs = [
            F.expr(f"{function}(if({condition}, {value}, NULL)) IGNORE NULLS")
            for function in ("lag", "lead")
        ]
        return F.array(*[expr.over(edition_window) for expr in offset_exprs])

    window_columns = {
        "candidates": get_lag_and_lead(
            f"is_identified AND {is_unique}", f"struct({candidate_fields})"
        ),
        "neighbours": get_lag_and_lead("is_identified", "edition_seq"),
    }
    return (
        _build_blocking_index(panel, listings, tasks)
        .withColumns(window_columns)
        .where(is_unique)
        .selectExpr("*", "inline_outer(candidates)")
        .where(f"other_row_id IS NOT NULL AND ({is_redundant}) IS NOT TRUE")
        .selectExpr(
            *panel.edition,
            "row_id",
            "other_seq",
            "other_row_id",
            "shiftleft(1, number) AS shared",
        )
    )


def _build_pair_features(panel: Panel, listings: DataFrame) -> DataFrame:
    """Return deduplicated candidate pairs with both ids, the newer edition_seq and the `_COMPARISON_FEATURES`.

    Both joins use the same projection and partitioning of the listings, so they share one shuffle. Candidate fields
    known to equal the listing's are set to null to reduce the size of the next shuffle.
    """
    tasks = max(
        _get_shuffle_partitions(listings), -(-listings.count() // LISTINGS_PER_TASK)
    )
    listing_keys = [*panel.edition, "row_id"]
    candidate_keys = [*panel.scope, "other_seq", "other_row_id"]
    partitioned_df = _repartition_by_keys(
        listings.select(*listing_keys, "system_id", *MATCH_FIELDS), tasks, *listing_keys
    )
    join_conditions = [
        F.expr(f"pair.{left_key} = other.{right_key}")
        for left_key, right_key in zip(candidate_keys, listing_keys, strict=True)
    ]
    return (
        _generate_candidate_pairs(panel, listings, tasks)
        .transform(_repartition_by_keys, tasks, *candidate_keys)
        .groupBy(*listing_keys, "other_seq", "other_row_id")
        .agg(F.expr("bit_or(shared) AS shared"))
        .alias("pair")
        .join(partitioned_df.alias("other"), join_conditions)
        .selectExpr(
            *[f"pair.{column}" for column in (*listing_keys, "other_seq", "shared")],
            "system_id AS candidate_id",
            *[
                f"if({_IS_SHARED[field]}, NULL, {field}) AS other_{field}"
                for field in MATCH_FIELDS
            ],
        )
        .transform(_repartition_by_keys, tasks, *listing_keys)
        .join(partitioned_df, listing_keys)
        .withColumn("record", _record(panel))
        .selectExpr(
            "record",
            "system_id",
            "candidate_id",
            "greatest(edition_seq, other_seq) AS newer_seq",
            *[f"{expr} AS {name}" for name, expr in _COMPARISON_FEATURES.items()],
        )
    )


def _with_best_match(
    listings: DataFrame, pairs: DataFrame, probability: Column
) -> DataFrame:
    best_matches = (
        pairs.withColumn("probability", probability)
        .groupBy("record")
        .agg(F.expr("max((probability, candidate_id)) AS best"))
        .selectExpr(
            "record",
            "best.probability AS match_probability",
            f"if(best.probability >= {MATCH_THRESHOLD}, best.candidate_id, NULL) AS matched_system_id",
        )
    )
    return LookupTable.of(best_matches).attach(listings, ["record"], "left")


def _evaluate_matches(
    panel: Panel, matched_df: DataFrame, listings: DataFrame, holdout_seq: int
) -> DataFrame:
    """Compute precision over the holdout edition's matches, and recall over its ids seen in earlier editions."""
    system_keys = [*panel.scope, "system_id"]
    known_ids = (
        listings.where(f"edition_seq < {holdout_seq}")
        .selectExpr(*system_keys, "true AS is_known")
        .distinct()
    )
    holdout_counts = (
        matched_df.where(f"edition_seq = {holdout_seq}")
        .groupBy(*system_keys)
        .agg(
            F.expr("count(*) AS listed"),
            F.expr("count(matched_system_id) AS made"),
            F.expr("count_if(matched_system_id = system_id) AS correct"),
        )
    )
    return holdout_counts.join(known_ids, system_keys, "left").selectExpr(
        "coalesce(sum(listed), 0) AS test_rows",
        "try_divide(sum(correct), sum(made)) AS precision",
        "try_divide(sum(correct), sum(listed) FILTER (WHERE is_known)) AS recall",
    )

"""Predict which systems will drop off the list in the next edition."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplens.functions.numbers import parse_positive_number
from snaplens.models.common import ModelResult, fit_logistic_regression
from snaplens.operators.churn import align_consecutive_editions
from snaplens.panel import Panel
from snaplens.sources.scratch import as_table, local_copy

# Features are relative to the system's edition, and binned so that many systems share a feature vector.
_FEATURE_EXPRESSIONS = {
    "age": "round(2 * (previous_age - mean_age)) / 2",
    "speed": "round(4 * (previous_speed - mean_speed)) / 4",
    "depth": "round(10 * previous_rank / systems) / 10",
}
# Features are clipped to these bounds, so that a single outlier cannot distort the model.
_FEATURE_LIMITS = {"age": 10, "speed": 6, "depth": 1.5}
_AUC_BINS = 10_000


def _build_labelled_examples(panel: Panel) -> DataFrame:
    """Build features per system and edition (except the latest), labelled by absence from the next edition."""
    list_date = (
        "if(list_edition > 0, list_edition div 100 + list_edition % 100 / 12, NULL)"
    )
    feature_panel = panel.with_columns(
        age=F.expr(
            f"if(abs({list_date} - build_year) < 50, {list_date} - build_year, NULL)"
        ),
        speed=F.log(parse_positive_number("rmax")),
        rank=parse_positive_number("list_rank"),
    )
    aligned_df = align_consecutive_editions(
        feature_panel, "age", "speed", "rank", key=["last_seq", "server_key"]
    ).where("in_previous")
    columns = (
        "previous_age",
        "previous_speed",
        "previous_rank",
        "NOT in_current AS exited",
    )
    labelled_df = as_table(
        aligned_df.selectExpr(*panel.edition, "last_seq", "server_key", *columns)
    )
    edition_stats = labelled_df.groupBy(*panel.edition).agg(
        F.expr("count(*) AS systems"),
        F.expr("avg(previous_age) AS mean_age"),
        F.expr("avg(previous_speed) AS mean_speed"),
    )
    return labelled_df.join(
        local_copy(edition_stats) or edition_stats, panel.edition
    ).withColumns({name: F.expr(expr) for name, expr in _FEATURE_EXPRESSIONS.items()})


def _compute_roc_auc(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC, the fraction of correctly ranked (exited, retained) pairs, from a probability histogram."""
    histogram = predictions.groupBy(
        F.expr(f"floor(exit_probability * {_AUC_BINS}) AS step")
    ).agg(F.expr("count_if(exited) AS exits"), F.expr("count_if(NOT exited) AS stays"))
    concordant_pairs = """aggregate(
        sort_array(collect_list((step, exits, stays))),
        struct(0D AS pairs, 0D AS stays),
        (below, here) -> (below.pairs + here.exits * (below.stays + here.stays / 2), below.stays + here.stays)).pairs"""
    return histogram.selectExpr(
        "coalesce(sum(exits), 0) AS test_exits",
        "coalesce(sum(stays), 0) AS test_stays",
        f"try_divide({concordant_pairs}, double(sum(exits)) * sum(stays)) AS area_under_roc",
    )


def predict_exits(panel: Panel) -> ModelResult:
    """Score the second-latest edition's systems with a model trained on the exits between all earlier editions.

    The latest edition only supplies ground-truth labels. Series with fewer than three editions have no training data.
    """
    examples = _build_labelled_examples(panel)
    # The absolute value lets each feature have one slope above the average and another below it.
    terms = []
    for name, limit in _FEATURE_LIMITS.items():
        clipped = f"least(greatest(coalesce({name}, 0), -{limit}), {limit})"
        terms += [clipped, f"abs({clipped})", f"{name} IS NULL"]
    probability = fit_logistic_regression(
        examples.where("edition_seq < last_seq"), terms, "exited"
    )
    scored_df = examples.where("edition_seq = last_seq AND last_seq >= 3").withColumn(
        "exit_probability", probability
    )
    predictions = scored_df.join(panel.pairs(), panel.edition).selectExpr(
        *panel.scope,
        "server_key",
        "previous_source_csv AS source_csv",
        "exited",
        "exit_probability",
    )
    return ModelResult(predictions, _compute_roc_auc(scored_df))

"""Shared model utilities."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplens.sources.scratch import materialize


class ModelResult(NamedTuple):
    """A model's row-level predictions and a small evaluation report."""

    predictions: DataFrame
    report: DataFrame


def features(expressions: Sequence[str]) -> Column:
    """Assemble SQL expressions into a Spark ML `features` vector."""
    return array_to_vector(
        F.expr(f"array({', '.join(f'double({expr})' for expr in expressions)})")
    ).alias("features")


def data_split(target: str, unlabelled_split: str) -> Column:
    """Assign a fifth of the system keys to 'test' and the rest to 'train'. Null targets get `unlabelled_split`."""
    return F.expr(f"""CASE
        WHEN {target} IS NULL THEN '{unlabelled_split}'
        WHEN right(server_key, 1) IN ('0', '1') THEN 'test'
        ELSE 'train' END""")


def linear_model_to_sql(
    expressions: Sequence[str], coefficients: Sequence[float], intercept: float
) -> str:
    """Convert a fitted linear model to a SQL expression, so that scoring stays within Spark codegen."""
    terms = [
        f"double({expr}) * {float(weight)!r}D"
        for expr, weight in zip(expressions, coefficients, strict=True)
    ]
    return " + ".join([*terms, f"{float(intercept)!r}D"])


def fit_logistic_regression(
    examples: DataFrame, expressions: Sequence[str], outcome: str
) -> Column:
    """Fit a logistic regression of a boolean column on SQL expressions, and return the probability as a column.

    Identical examples are first aggregated into one weighted row to keep optimiser iterations cheap.
    If the training data has fewer than two classes, return the smoothed positive rate instead.
    """
    feature_names = [f"x{index}" for index in range(len(expressions))]
    labelled_df = examples.selectExpr(f"double({outcome})", *expressions).toDF(
        "label", *feature_names
    )
    train_df = materialize(
        labelled_df.groupBy("label", *feature_names)
        .count()
        .select("label", "count", features(feature_names))
    )
    class_counts = dict(train_df.groupBy("label").sum("count").collect())
    if len(class_counts) < 2:
        return F.lit((class_counts.get(1.0, 0) + 1) / (sum(class_counts.values()) + 2))
    model = LogisticRegression(
        weightCol="count", regParam=1e-3, maxIter=30, tol=1e-4
    ).fit(train_df)
    return F.expr(
        f"1 / (1 + exp(-({linear_model_to_sql(expressions, model.coefficients, model.intercept)})))"
    )

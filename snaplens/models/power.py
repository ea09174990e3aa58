"""Estimate the power draw of systems that do not report it."""

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplens.functions.numbers import is_numeric_only, parse_positive_number
from snaplens.functions.text import is_blank, normal_form
from snaplens.models.common import ModelResult, data_split, features
from snaplens.panel import Panel
from snaplens.sources.scratch import materialize

_AGE_SQL = "if(abs(list_edition div 100 - build_year) < 50, list_edition div 100 - build_year, NULL)"
_NUMERIC_FEATURES = (
    "ln(rmax)",
    "ln(total_cores)",
    "is_accelerated",
    f"coalesce({_AGE_SQL}, 0)",
    f"{_AGE_SQL} IS NULL",
)
_HARDWARE_FEATURES = ("processor_generation", "accelerator")
_HARDWARE_HASH_BUCKETS = 128
# Predictions are clipped to within this many natural-log units of the training label range.
_MARGIN = 5
_MAX_LOG_VALUE = 709


def _with_features(systems: DataFrame) -> DataFrame:
    prepared_df = systems.withColumns(
        {
            "numeric": features(_NUMERIC_FEATURES),
            **{column: normal_form(column) for column in _HARDWARE_FEATURES},
        }
    )
    hasher = FeatureHasher(
        inputCols=list(_HARDWARE_FEATURES),
        outputCol="hardware",
        numFeatures=_HARDWARE_HASH_BUCKETS,
    )
    assembler = VectorAssembler(inputCols=["numeric", "hardware"], outputCol="features")
    return assembler.transform(hasher.transform(prepared_df))


def estimate_power(panel: Panel) -> ModelResult:
    """Estimate power for the latest edition's systems using ridge regression of log power on size and hardware.

    The report compares test RMSE against a baseline that always predicts the training mean.
    """
    parsed_panel = panel.latest().with_columns(
        is_accelerated=~(is_blank("accelerator") | is_numeric_only("accelerator")),
        **{
            column: parse_positive_number(column)
            for column in ("rmax", "total_cores", "power_kw")
        },
    )
    systems = materialize(
        parsed_panel.systems(
            "rmax",
            "total_cores",
            "power_kw",
            "is_accelerated",
            "list_edition",
            "build_year",
            *_HARDWARE_FEATURES,
        )
        .rows.where("rmax IS NOT NULL AND total_cores IS NOT NULL")
        .withColumns(
            {
                "data_split": data_split("power_kw", "missing"),
                "label": F.log("power_kw"),
            }
        )
    )
    is_train = F.expr("data_split = 'train'")
    min_label, mean_label, max_label = (
        systems.where(is_train)
        .selectExpr("min(label)", "coalesce(avg(label), 0)", "max(label)")
        .first()
    )
    if min_label == max_label:
        predictions = systems.withColumn("prediction", F.lit(mean_label))
    else:
        examples = _with_features(systems)
        model = LinearRegression(solver="normal", regParam=0.01).fit(
            examples.where(is_train)
        )
        clipped = F.least(
            F.greatest("prediction", F.lit(min_label - _MARGIN)),
            F.lit(min(max_label + _MARGIN, _MAX_LOG_VALUE)),
        )
        predictions = model.transform(examples).withColumn("prediction", clipped)

    report = predictions.where("data_split = 'test'").selectExpr(
        "count(*) AS test_rows",
        "sqrt(avg(pow(prediction - label, 2))) AS rmse_log",
        f"sqrt(avg(pow({mean_label!r}D - label, 2))) AS baseline_rmse_log",
    )
    columns = (
        "server_key",
        "data_split",
        "power_kw",
        "exp(prediction) AS estimated_kw",
    )
    return ModelResult(predictions.selectExpr(*panel.scope, *columns), report)

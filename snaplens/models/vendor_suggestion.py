"""Suggest a CPU vendor for systems that match no labelling rule."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplens.functions.rules import RulePack
from snaplens.models.common import ModelResult, data_split
from snaplens.panel import Panel
from snaplens.sources.scratch import materialize

TEXT_COLUMNS = ("processor", "computer", "manufacturer")
_WORD_HASH_BUCKETS = 1 << 14


def _with_features(systems: DataFrame) -> DataFrame:
    """Tokenise the text columns, prefix each token with its column name, and hash them into binary features."""
    tokens_sql = " || ".join(
        rf"transform(regexp_extract_all(lower(coalesce({column}, '')), r'(?U)\w+', 0), word -> '{column}:' || word)"
        for column in TEXT_COLUMNS
    )
    hashing_tf = HashingTF(
        inputCol="words",
        outputCol="features",
        numFeatures=_WORD_HASH_BUCKETS,
        binary=True,
    )
    return hashing_tf.transform(systems.withColumn("words", F.expr(tokens_sql)))


def suggest_vendors(panel: Panel, rules: RulePack) -> ModelResult:
    """Train naive Bayes on the latest edition's text columns and rule-based CPU vendors, then score all its systems."""
    input_columns = sorted(rules.targets("cpu_vendor").union(TEXT_COLUMNS))
    labelled_df = (
        panel.latest()
        .systems(*input_columns)
        .rows.withColumn("rule_vendor", rules.label("cpu_vendor"))
    )
    systems = materialize(
        labelled_df.withColumn("data_split", data_split("rule_vendor", "unlabelled"))
    )
    train_df = systems.where("data_split = 'train'")
    # Safe to collect: the number of vendors is bounded by the number of rules.
    vendors = sorted(
        row.rule_vendor for row in train_df.select("rule_vendor").distinct().collect()
    )
    if vendors:
        weighted_df = train_df.groupBy("rule_vendor", *TEXT_COLUMNS).count()
        label = F.array_position(F.lit(vendors), F.col("rule_vendor")) - 1
        model = NaiveBayes(weightCol="count", smoothing=0.01).fit(
            _with_features(weighted_df).withColumn("label", label)
        )
        predictions = model.transform(_with_features(systems)).withColumns(
            {
                "suggested_vendor": F.get(F.lit(vendors), F.expr("int(prediction)")),
                "confidence": F.array_max(vector_to_array(F.col("probability"))),
            }
        )
    else:
        predictions = systems.selectExpr(
            "*", "string(NULL) AS suggested_vendor", "double(NULL) AS confidence"
        )

    report = predictions.where("data_split = 'test'").selectExpr(
        "count(*) AS test_rows",
        "avg(int(suggested_vendor <=> rule_vendor)) AS accuracy",
    )
    columns = (
        "server_key",
        "data_split",
        "rule_vendor",
        "suggested_vendor",
        "confidence",
    )
    return ModelResult(predictions.select(*panel.scope, *columns), report)

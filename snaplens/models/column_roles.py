"""Classify raw file columns by their values to detect columns that header matching maps incorrectly or misses.

The listings provide the frequency of each *feature* per cell column: the full text, the text with digits masked, its
words, or its character pattern. A feature scores the columns in proportion to those frequencies, and a cell's score is
the weighted mean of its feature scores. Each file column gets the candidate with the highest geometric mean cell score.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplens.functions.headers import ROLES
from snaplens.functions.text import trim_whitespace
from snaplens.models.common import ModelResult
from snaplens.operators.layouts import bind_roles
from snaplens.operators.lookup import LookupTable
from snaplens.panel import Panel
from snaplens.sources.raw_files import get_file_headers, file_rows
from snaplens.sources.scratch import Scratch, as_table
from snaplens.sources.tables import CELL_COLUMNS

# Accuracy is measured on columns with at least this many non-blank cells. Serial number roles are excluded because
# their values are indistinguishable.
SCORED_CELLS = 5
UNSCORED_ROLES = ("list_rank", "system_id", "site_id")

# (weight, SQL expression) per feature type. Every text has the last feature, so no column is ever ruled out.
_FEATURES = (
    (4, "array(text)"),
    (2, "array(masked)"),
    (2, r"array_distinct(regexp_extract_all(masked, r'(?U)\w+', 0))"),
    (1, r"array(regexp_replace(masked, r'\p{L}+', 'a'))"),
    (0.2, "array('')"),
)
# Log scores are summed as fixed-point integers at this scale so that results do not depend on row order.
_SCALE = 1_000_000


def _texts(cells: DataFrame, *group_cols: str) -> DataFrame:
    """Count the non-blank `cells` by `group_cols` and trimmed, lowercased `text`."""
    nonblank_df = cells.withColumn("text", F.lower(trim_whitespace("cell"))).where(
        "text <> ''"
    )
    return nonblank_df.groupBy(*group_cols, "text").agg(F.count("*").alias("cells"))


def _with_features(texts: DataFrame) -> DataFrame:
    """Explode each text into one row per hashed `feature`, splitting each type's `weight` evenly across its values."""
    feature_structs = ", ".join(
        f"struct({weight}D AS weight, {values_sql} AS features)"
        for weight, values_sql in _FEATURES
    )
    return (
        texts.withColumn("masked", F.translate("text", "012345678", "999999999"))
        .selectExpr(
            *texts.columns, f"posexplode(array({feature_structs})) AS (kind, of_kind)"
        )
        .select(*texts.columns, "kind", "of_kind.*")
        .selectExpr(
            *texts.columns,
            "kind",
            "try_divide(weight, size(features)) AS weight",
            "explode(features)",
        )
        .selectExpr(*texts.columns, "xxhash64(kind, col) AS feature", "weight")
    )


def fit_column_classifier(panel: Panel) -> LookupTable:
    """Build a lookup of each listing feature's score for each of `CELL_COLUMNS`, null where it never occurs."""
    text_counts = as_table(
        _texts(
            panel.rows.unpivot([], list(CELL_COLUMNS), "column_name", "cell"),
            "column_name",
        )
    )
    column_totals = text_counts.groupBy("column_name").agg(F.sum("cells").alias("size"))
    feature_rates = _with_features(
        text_counts.join(F.broadcast(column_totals), "column_name").selectExpr(
            "*", "cells / size AS rate"
        )
    )
    score_exprs = [
        F.expr(f"sum(if(column_name = '{name}', rate, NULL)) / sum(rate) AS {name}")
        for name in CELL_COLUMNS
    ]
    return LookupTable.of(feature_rates.groupBy("feature").agg(*score_exprs))


def _classify_columns(text_counts: DataFrame, model: LookupTable) -> DataFrame:
    """Compute nonblank_cells, suggested_column and confidence per (file_id, column_no) from the output of `_texts`."""
    log_score_exprs = [
        F.expr(f"bigint({_SCALE} * ln(sum(weight * {name}) / sum(weight))) AS {name}")
        for name in CELL_COLUMNS
    ]
    features = model.attach(
        _with_features(text_counts.select("text").distinct()), ["feature"]
    )
    text_scores = LookupTable.of(features.groupBy("text").agg(*log_score_exprs))
    geometric_means = ", ".join(
        f"coalesce(exp(sum(cells * {name}) / sum(cells) / {_SCALE}), 0)"
        for name in CELL_COLUMNS
    )
    best_score = F.nullif(F.array_max("means"), F.lit(0.0))
    return (
        text_scores.attach(text_counts, ["text"], "left")
        .groupBy("file_id", "column_no")
        .agg(
            F.sum("cells").alias("nonblank_cells"),
            F.expr(f"array({geometric_means}) AS means"),
        )
        .withColumn(
            "suggested_column",
            F.get(F.lit(list(CELL_COLUMNS)), F.array_position("means", best_score) - 1),
        )
        .withColumn(
            "confidence",
            F.try_divide(
                best_score,
                F.expr("aggregate(means, 0D, (total, mean) -> total + mean)"),
            ),
        )
        .drop("means")
    )


def suggest_roles(panel: Panel, blocks: DataFrame) -> ModelResult:
    """Return the header-derived role and the value-based suggestion for every column of the decoded files.

    bound_role is null unless the header maps to exactly one role. The suggestion and its confidence are null if the
    column or the listings have no non-blank cells. The report gives the fraction of scored columns where the two agree.
    """
    roles_sql = ", ".join(
        f"if({role}_at = column_no, '{role}', NULL)"
        for role in ROLES
        if role != "key_name"
    )
    with Scratch() as scratch:
        blocks = as_table(blocks.select("file_id", "header", "first_row_no", "rows"))
        cells = file_rows(blocks).selectExpr(
            "file_id", "posexplode(cells) AS (column_no, cell)"
        )
        predictions = _classify_columns(
            as_table(_texts(cells, "file_id", "column_no")),
            fit_column_classifier(panel),
        )
        suggestions = scratch.keep(
            bind_roles(get_file_headers(blocks))
            .selectExpr("*", "posexplode(header) AS (column_no, name)")
            .selectExpr(
                "file_id",
                "column_no",
                "name AS header",
                f"array_compact(array({roles_sql})) AS roles",
            )
            .selectExpr(
                "* EXCEPT (roles)", "if(size(roles) = 1, roles[0], NULL) AS bound_role"
            )
            .join(predictions, ["file_id", "column_no"], "left")
            .fillna(0, ["nonblank_cells"])
        )
    scored_df = suggestions.where(
        f"nonblank_cells >= {SCORED_CELLS} AND bound_role NOT IN {UNSCORED_ROLES}"
    )
    accuracy = "avg(int(suggested_column <=> bound_role)) AS accuracy"
    return ModelResult(
        suggestions, scored_df.selectExpr("count(*) AS scored_columns", accuracy)
    )

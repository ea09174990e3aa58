"""Add label columns to DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplens.functions.labels import Label

# Size limits for the cache of precomputed labels that `label_rows` broadcasts.
MEMO_ROWS = 20_000
MAX_CACHED_TEXT_LENGTH = 400


def get_input_columns(*dimensions: Label | str) -> list[str]:
    """Return the sorted, distinct input columns for a mix of labels and column names."""
    return sorted(
        {
            column
            for item in dimensions
            for column in ([item] if isinstance(item, str) else item.reads)
        }
    )


def with_labels(rows: DataFrame, *labels: Label) -> DataFrame:
    """Add label columns in order, so each label can reference earlier ones."""
    for label in labels:
        rows = rows.withColumn(label.name, label.value)
    return rows


def label_rows(
    rows: DataFrame, *labels: Label, vocabulary: DataFrame | None = None
) -> DataFrame:
    """Add labels like `with_labels`, optimized for large tables dominated by a few input values.

    Labels for the most frequent values are precomputed and broadcast, so the regular expressions run per row only on
    a cache miss. Pass `vocabulary` to count frequencies on a table that is cheaper to scan; this never changes the
    result.
    """
    input_columns = get_input_columns(*labels)
    if not input_columns:
        return with_labels(rows, *labels)
    label_cache = _build_label_cache(
        rows if vocabulary is None else vocabulary, input_columns, labels
    )
    join_condition = " AND ".join(
        f"{column} <=> _texts.{column}" for column in input_columns
    )
    labelled = rows.join(F.broadcast(label_cache), F.expr(join_condition), "left")
    for label in labels:
        value = F.when(F.isnull("_labels"), label.value).otherwise(
            F.expr(f"_labels.{label.name}")
        )
        labelled = labelled.withColumn(label.name, value)
    return labelled.drop("_texts", "_labels")


def _build_label_cache(
    rows: DataFrame, cells: Sequence[str], labels: Sequence[Label]
) -> DataFrame:
    """Return the most frequent short input values and their labels as the structs `_texts` and `_labels`."""
    frequent_values = (
        rows.groupBy(*cells)
        .count()
        .where(F.length(F.concat_ws("", *cells)) <= MAX_CACHED_TEXT_LENGTH)
        .orderBy(F.desc("count"))
        .limit(MEMO_ROWS)
        .withColumn("_texts", F.struct(*cells))
    )
    label_names = [label.name for label in labels]
    return with_labels(frequent_values, *labels).select(
        "_texts", F.struct(*label_names).alias("_labels")
    )

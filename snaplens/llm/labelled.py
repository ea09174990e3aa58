"""Helpers for the labelled examples used to train classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplens.llm.batches import whole_text


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of doc_id's decimal string, modulo `num_folds`, equals `fold`. False for null ids."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold,
        F.lit(False),
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` labelled ids by id hash and return the `text` and `target` of their documents.

    Null labels and labels with no matching document are ignored, and multiple labels for an id are averaged. `example`
    is a hash of the text, which callers use to deduplicate the sample and sort it deterministically.
    """
    targets = (
        labels.where(F.col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg(F.avg(F.col(label_col).cast("boolean").cast("int")).alias("target"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(targets), "doc_id")
    return texts.select(whole_text("text").alias("text"), "target").withColumn(
        "example", F.xxhash64("text")
    )


def with_prediction(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    """Add `score` and `predicted`, which is 1 if the score is at least `threshold` and 0 if it is below."""
    return docs.withColumn("score", score).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )

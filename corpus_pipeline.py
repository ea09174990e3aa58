"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. Both classifiers are
trained on the documents and labels in that directory. Every stage except the last preserves its input columns. Cheap
filters run first so that the expensive stages process fewer rows.

All stages return empty output for empty input, process text without truncation, and ignore extra columns regardless
of their names. Duplicate rows are handled identically until the third stage deduplicates them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplens.llm.jaccard_join import drop_near_duplicates
from snaplens.llm.pii import fit_tagger_to_patterns, redact_pii
from snaplens.llm.quality import drop_low_quality
from snaplens.llm.queries import checked_pieces, quality_model, toxicity_model
from snaplens.llm.tables import read_table, repartition_for_parallelism
from snaplens.llm.toxicity import drop_toxic
from snaplens.sources.scratch import Scratch, as_table

# Reduce Spark's 64 MB default: each task holds several batches' worth of off-heap memory, in both the JVM and Python.
_ARROW_BATCH = {"key": "spark.sql.execution.arrow.maxBytesPerBatch", "value": "6m"}


def _prepare_documents(docs: DataFrame) -> DataFrame:
    """Reduce the session's Arrow batch size and repartition the documents across all cores.

    Stages are evaluated lazily, so the setting must outlive this call. `run` restores the original value.
    """
    docs.sparkSession.conf.set(**_ARROW_BATCH)
    return repartition_for_parallelism(docs)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows with a predicted quality probability of at least 0.7. Null text is scored as an empty string."""
    return drop_low_quality(_prepare_documents(docs), quality_model(spark, sf_dir))


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with a predicted toxicity probability of at least 0.5. Null text is scored as an empty string."""
    return drop_toxic(_prepare_documents(docs), toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest doc_id, per near-duplicate cluster (Jaccard threshold 0.8, five-word shingles).

    Null and blank texts never match other documents. Rows with a null doc_id are always kept.
    """
    return drop_near_duplicates(_prepare_documents(docs), width=5, similarity=0.8)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with its entity type and recompute n_chars. Rows with null text are unchanged."""
    docs = _prepare_documents(docs)
    redacted = redact_pii(docs, fit_tagger_to_patterns(docs))
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of up to 4096 tokens and return the document chunks with their IDs.

    Null text is treated as an empty string and yields only the end-of-document token.
    """
    return checked_pieces(_prepare_documents(docs))


STAGES = [
    ("quality", filter_quality),
    ("toxicity", filter_toxicity),
    ("near_duplicates", remove_near_duplicates),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, keeping each output as Parquet until the next is materialised."""
    docs = read_table(spark, sf_dir, "documents")
    original_batch_bytes = spark.conf.get(_ARROW_BATCH["key"])
    try:
        with Scratch() as scratch:
            for _, stage in STAGES[:-1]:
                docs = as_table(stage(spark, docs, sf_dir))
                scratch.drop(*[table for table in scratch.folders if table is not docs])
            return scratch.keep(STAGES[-1][1](spark, docs, sf_dir))
    finally:
        spark.conf.set(_ARROW_BATCH["key"], original_batch_bytes)

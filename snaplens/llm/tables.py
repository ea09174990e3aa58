"""Input tables for the corpus queries, each stored as a file or directory at `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from snaplens.sources.tables import literal_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table: documents (doc_id, text, ...), labels (doc_id, quality, toxic), embeddings or pages."""
    return spark.read.parquet(f"{literal_path(data_dir)}/{name}.parquet")


def repartition_for_parallelism(docs: DataFrame) -> DataFrame:
    """Repartition file-backed documents to the default parallelism if their files yield too few partitions."""
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    if (
        0 < len(docs.inputFiles()) < parallelism
        and docs.rdd.getNumPartitions() < parallelism
    ):
        return docs.repartition(parallelism)
    return docs

"""Store intermediate results in the cluster's shared checkpoint directory, so they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from snaplens.sources.file_system import FileSystem
from snaplens.sources.tables import literal_path

# Maximum number of rows in a `local_copy` on the driver.
LOCAL_ROWS = 10_000
# When compacting a table, write one file per this many bytes of the scratch scope's input.
INPUT_BYTES_PER_FILE = 16 << 20

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_AQE_COALESCE_KEYS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)

_active_scratch: ContextVar["Scratch | None"] = ContextVar("scratch", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by spark.checkpoint.dir. Only a single-machine session gets a temporary one if it is unset."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="snaplens-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a new unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/snaplens/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame and truncate its lineage, so downstream steps can reuse it without recomputation."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def _repartition_for_write(df: DataFrame, input_bytes: int | None) -> DataFrame:
    """Avoid writing one small file per shuffle partition when AQE partition coalescing is disabled.

    Rows are repartitioned after they are computed, so upstream stages keep their parallelism.
    """
    spark = df.sparkSession
    if input_bytes is None or all(
        spark.conf.get(key).lower() == "true" for key in _AQE_COALESCE_KEYS
    ):
        return df
    file_count = max(
        spark.sparkContext.defaultParallelism, input_bytes // INPUT_BYTES_PER_FILE
    )
    return (
        df.repartition(file_count)
        if file_count < int(spark.conf.get("spark.sql.shuffle.partitions"))
        else df
    )


def store(
    df: DataFrame, options: dict[str, str], partition_by: Sequence[str] = ()
) -> tuple[DataFrame, str]:
    """Write a DataFrame to a new folder with the given Parquet options. Return the stored table and its folder."""
    spark = df.sparkSession
    scratch = _active_scratch.get()
    folder = new_scratch_path(spark, "table")
    output_df = _repartition_for_write(df, scratch.input_bytes) if scratch else df
    output_df.write.options(**options).partitionBy(*partition_by).parquet(folder)
    table = spark.read.schema(df.schema).parquet(literal_path(folder))
    if scratch:
        scratch.folders[table] = folder
    return table, folder


def as_table(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Like `materialize`, but as Parquet, for column pruning and accurate size statistics in join planning.

    The `partition_by` columns move to the end of the schema, and filters on them benefit from partition pruning.
    The table is deleted when the innermost active `Scratch` exits. Without one it is retained, because a lazily
    evaluated result may still depend on it.
    """
    return store(df, {}, partition_by)[0]


class Scratch:
    """A context manager that deletes the tables stored within its scope on exit.

    If given, `input_bytes` is used to size the tables' output files and is inherited by nested scopes.
    """

    def __init__(self, input_bytes: int | None = None) -> None:
        self.folders: dict[DataFrame, str] = {}
        self._outer = _active_scratch.get()
        self.input_bytes = (
            self._outer.input_bytes
            if input_bytes is None and self._outer
            else input_bytes
        )

    def __enter__(self) -> Self:
        _active_scratch.set(self)
        return self

    def __exit__(self, *_: object) -> None:
        _active_scratch.set(self._outer)
        self.drop(*self.folders)

    def drop(self, *tables: DataFrame) -> None:
        """Delete the given tables without waiting for this scope to exit."""
        for table in tables:
            folder = self.folders.pop(table)
            FileSystem(table.sparkSession, folder).remove_tree(folder)

    def keep(self, df: DataFrame) -> DataFrame:
        """Store a result that outlives this scope's intermediate tables. The enclosing scope, if any, owns it."""
        table = as_table(df)
        folder = self.folders.pop(table)
        if self._outer:
            self._outer.folders[table] = folder
        return table


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark clean up shuffle files after each action instead of waiting for garbage collection.

    For a chain of large steps that each store their result, this limits peak disk usage to that of the largest step.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def local_copy(df: DataFrame) -> DataFrame | None:
    """Collect a DataFrame into a local relation that Spark can broadcast. Return None if it exceeds `LOCAL_ROWS`."""
    head = df.limit(LOCAL_ROWS + 1).toArrow()
    return (
        df.sparkSession.createDataFrame(head, df.schema)
        if head.num_rows <= LOCAL_ROWS
        else None
    )

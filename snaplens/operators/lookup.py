"""Skew-aware joins between a large DataFrame and a lookup table."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from snaplens.sources.file_system import FileSystem
from snaplens.sources.scratch import LOCAL_ROWS, as_table, store

# Maximum uncompressed size, in bytes, of a table that is broadcast.
BROADCAST_BYTES = 8 << 20
# Target number of rows per salt bucket when a hot key is split across tasks.
ROWS_PER_PART = 50_000

_UNCOMPRESSED_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class LookupTable:
    """A materialized table with at most a few rows per key. `is_small` is set if its measured size allows a broadcast."""

    table: DataFrame
    is_small: bool

    @classmethod
    def of(cls, df: DataFrame, partition_by: Sequence[str] = ()) -> Self:
        """Materialize a DataFrame and measure its size. See `as_table` for `partition_by`."""
        table, path = store(df, _UNCOMPRESSED_WRITE_OPTIONS, partition_by)
        return cls(
            table, FileSystem(df.sparkSession, path).size(path) <= BROADCAST_BYTES
        )

    @classmethod
    def large(cls, df: DataFrame) -> Self:
        """Materialize a DataFrame that is about as large as the other join side, and so never worth broadcasting."""
        return cls(as_table(df), is_small=False)

    def select(self, *expressions: str) -> Self:
        """Return a copy of the lookup with columns selected or aliased by SQL expressions."""
        return replace(self, table=self.table.selectExpr(*expressions))

    def attach(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        load: Column | None = None,
        counted: DataFrame | None = None,
    ) -> DataFrame:
        """Join `rows` to the table (inner, left, left_semi or left_anti) without sending a hot key to one task.

        A small table is broadcast. Otherwise hot keys are salted, and the matching lookup rows are replicated once per
        salt value. Detecting hot keys costs a scan of `rows`, unless `load`, an expression on the lookup table, gives
        the row count per key. Pass `counted` to scan a cheaper DataFrame with the same keys instead.
        """
        keys = list(keys)
        if self.is_small:
            return rows.join(F.broadcast(self.table), keys, how)

        hashed_key = F.xxhash64(*keys).alias("_key")
        counted = rows if counted is None else counted
        key_counts = (
            counted.groupBy(hashed_key).count()
            if load is None
            else self.table.select(hashed_key, load.alias("count"))
        )
        # A key cut off by the limit holds less than 1/LOCAL_ROWS of the rows and is joined unsalted.
        hot_keys = (
            key_counts.where(f"count > {ROWS_PER_PART}")
            .orderBy(F.desc("count"))
            .limit(LOCAL_ROWS)
            .collect()
        )
        if not hot_keys:
            return rows.join(self.table, keys, how)

        bucket_counts = [
            (hash_value, -(-row_count // ROWS_PER_PART))
            for hash_value, row_count in dict(hot_keys).items()
        ]
        bucket_counts_df = F.broadcast(
            rows.sparkSession.createDataFrame(
                bucket_counts, "_key bigint, _parts bigint"
            )
        )

        def add_salt(df: DataFrame, salt: Column) -> DataFrame:
            return (
                df.select("*", hashed_key)
                .join(bucket_counts_df, "_key", "left")
                .withColumn("_salt", salt)
                .drop("_key", "_parts")
            )

        num_buckets = F.expr("coalesce(_parts, 1)")
        # Hashing the partition ID spreads even identical rows. The salt stays deterministic across task retries.
        atomic_columns = [
            f"`{field.name}`"
            for field in rows.schema
            if isinstance(field.dataType, AtomicType)
        ]
        row_hash = F.xxhash64(F.spark_partition_id(), *atomic_columns)
        replicated_lookup = add_salt(
            self.table, F.explode(F.sequence(F.lit(0), num_buckets - 1))
        )
        return (
            add_salt(rows, F.pmod(row_hash, num_buckets))
            .join(replicated_lookup, [*keys, "_salt"], how)
            .drop("_salt")
        )

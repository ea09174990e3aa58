"""Skew-resistant alternatives to ordered window functions, for groups of any size.

A plain window sends a whole group to one task, and one edition, site or feed can hold a large share of all rows.
`first_rows` and `top_n_per_group` therefore reduce each group before the shuffle, and the other functions
range-partition the rows across tasks. Group columns must not be null, and the sort order must have no ties.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from snaplens.sources.scratch import local_copy, materialize

SortOrder = Sequence[Column | str]


def all_fixed_width(df: DataFrame, columns: Sequence[str]) -> bool:
    """Return whether these columns support hash aggregation; strings and nested types need sort aggregation."""
    return all(
        isinstance(df.schema[column].dataType, NumericType | BooleanType)
        for column in columns
    )


def key_hash(keys: Sequence[str]) -> Column:
    """Return a hash to use as the leading sort key when a sort only needs to make equal keys adjacent.

    Spark compares the 8-byte prefix of the first sort key very cheaply, and a hash makes that prefix selective.
    """
    return F.xxhash64(*keys).alias("_key_hash")


def first_rows(df: DataFrame, keys: Sequence[str], order: str = "row_id") -> DataFrame:
    """Return the row with the lowest `order` per key. Each task shuffles only one row per key, even for hot keys."""
    value_columns = [column for column in df.columns if column not in keys]
    if all_fixed_width(df, value_columns):
        return df.groupBy(*keys).agg(
            *[
                F.expr(f"min_by(`{column}`, {order}) AS `{column}`")
                for column in value_columns
            ]
        )
    struct_fields = ", ".join(
        f"`{column}`" for column in dict.fromkeys([order, *value_columns])
    )
    return (
        df.groupBy(key_hash(keys), *keys)
        .agg(F.expr(f"min(struct({struct_fields})) AS _row"))
        .select(*keys, "_row.*")
    )


def top_n_per_group(
    df: DataFrame, group_keys: Sequence[str], order: SortOrder, n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with their 1-based row number in `place`."""
    # Spark pushes a row_number limit below the shuffle only up to this threshold.
    if n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = df.withColumn(
            "place",
            F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order)),
        )
        return ranked.where(f"place <= {n:d}")
    ranked = number_rows(df, group_keys, order).where(f"place <= {n:d}")
    return ranked.withColumn("place", F.expr("int(place)")).drop("group_size")


def _range_partition(
    df: DataFrame, group_keys: Sequence[str], order: SortOrder
) -> DataFrame:
    """Sort rows into even range partitions, adding the partition ID `_slice` and a per-partition counter `_serial`.

    The result is materialized so that a retried task cannot see different range boundaries.
    """
    partitioned = df.repartitionByRange(*group_keys, *order).sortWithinPartitions(
        *group_keys, *order
    )
    position_columns = {
        "_slice": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    return materialize(partitioned.withColumns(position_columns))


def _join_partition_aggregates(
    partitioned: DataFrame, aggregates: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    return partitioned.join(
        local_copy(aggregates) or aggregates, [*group_keys, "_slice"]
    )


def number_partitioned_rows(
    partitioned: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Like `number_rows` without a shuffle, for materialized rows ordered by `_slice`, then by a gapless `_serial`."""
    partition_stats = partitioned.groupBy(*group_keys, "_slice").agg(
        F.expr("count(*) AS _rows"), F.expr("max(_serial) AS _last")
    )
    group_window = Window.partitionBy(*group_keys)
    offset = F.sum("_rows").over(group_window.orderBy("_slice")) - F.col("_last")
    offsets = partition_stats.select(
        *group_keys,
        "_slice",
        offset.alias("place"),
        F.sum("_rows").over(group_window).alias("group_size"),
    )
    return (
        _join_partition_aggregates(partitioned, offsets, group_keys)
        .withColumn("place", F.expr("place + _serial"))
        .drop("_slice", "_serial")
    )


def number_rows(
    df: DataFrame, group_keys: Sequence[str], order: SortOrder
) -> DataFrame:
    """Add `place`, the 1-based row number within each group in the given order, and `group_size`. Both are bigint."""
    return number_partitioned_rows(
        _range_partition(df, group_keys, order), group_keys
    ).select(*df.columns, "place", "group_size")


def _prefix_scan(
    df: DataFrame,
    group_keys: Sequence[str],
    order: SortOrder,
    column: str,
    partition_agg: Column,
    agg_func: Callable[[str], Column],
) -> tuple[DataFrame, Column]:
    """Return the range-partitioned rows and an expression for the running aggregate within each partition.

    The rows include `_carried`, the aggregate of their group's preceding partitions.
    """
    partitioned = _range_partition(df, group_keys, order)
    preceding_window = (
        Window.partitionBy(*group_keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    aggregates = partitioned.groupBy(*group_keys, "_slice").agg(
        partition_agg.alias("_carried")
    )
    running_window = (
        Window.partitionBy(*group_keys, "_slice")
        .orderBy("_serial")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_aggregates = aggregates.withColumn(
        "_carried", agg_func("_carried").over(preceding_window)
    )
    return _join_partition_aggregates(
        partitioned, prefix_aggregates, group_keys
    ), agg_func(column).over(running_window)


def running_sum(
    df: DataFrame,
    group_keys: Sequence[str],
    order: SortOrder,
    column: str,
    output_column: str,
) -> DataFrame:
    """Add `output_column`, the inclusive cumulative sum of `column` per group. `column` must not contain nulls."""
    partitioned, partition_sum = _prefix_scan(
        df, group_keys, order, column, F.sum(column), F.sum
    )
    return partitioned.select(
        *df.columns,
        (partition_sum + F.coalesce("_carried", F.lit(0))).alias(output_column),
    )


def forward_fill(
    df: DataFrame, group_keys: Sequence[str], order: SortOrder, column: str
) -> DataFrame:
    """Replace each null in `column` with the last preceding non-null value in its group, if any."""
    last_non_null = F.expr(
        f"max_by({column}, _serial) FILTER (WHERE {column} IS NOT NULL)"
    )
    partitioned, partition_fill = _prefix_scan(
        df, group_keys, order, column, last_non_null, partial(F.last, ignorenulls=True)
    )
    return partitioned.withColumn(
        column, F.coalesce(partition_fill, "_carried")
    ).select(*df.columns)

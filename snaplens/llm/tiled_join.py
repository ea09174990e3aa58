"""Many-to-many joins with skewed keys on both sides.

Salting one side distributes a hot key's rows, but the cost depends on its output pairs. This join splits both sides of
the key into bands and joins each pair of bands, called a tile, independently (Okcan and Riedewald, 2011).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplens.operators.lookup import LookupTable

# Target rows per band. Each tile produces up to about BAND_ROWS squared pairs.
BAND_ROWS = 2_000
_TILES_PER_TASK = 16
_MAX_TASKS = 100_000


def tiled_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames of distinct rows, distributing each hot key's output pairs across tasks.

    Each row is replicated once per band on the other side, or about once per `BAND_ROWS` matches. Both inputs are
    scanned again to count rows per key, so materialise them first if they are expensive to compute.
    """
    join_keys = list(join_keys)
    all_keys = left.selectExpr(*join_keys, "1 AS _left").union(
        right.selectExpr(*join_keys, "0")
    )
    key_counts = all_keys.groupBy(join_keys).agg(
        F.count("*").alias("_rows"), F.sum("_left").alias("_left")
    )
    band_exprs = (
        f"ceil(_left / {BAND_ROWS}) AS _downs",
        f"ceil((_rows - _left) / {BAND_ROWS}) AS _acrosses",
    )
    hot_keys = LookupTable.of(
        key_counts.selectExpr(*join_keys, "_rows", *band_exprs).where(
            "_downs * _acrosses > 1"
        )
    )
    if hot_keys.table.isEmpty():
        return left.join(right, join_keys)

    # Derive the task count from the tile count, since shuffle size does not reflect the number of output pairs.
    num_tiles = hot_keys.table.agg(F.expr("sum(_downs * _acrosses)")).first()[0]
    min_tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = max(min_tasks, min(num_tiles // _TILES_PER_TASK, _MAX_TASKS))
    tile_keys = [*join_keys, "_downs", "_acrosses"]

    def assign_tiles(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        with_counts = (
            hot_keys.attach(df, join_keys, "left", load=F.col("_rows"))
            .drop("_rows")
            .fillna(1, [salt_col, replica_col])
        )
        salted = with_counts.withColumn(
            salt_col, F.pmod(F.xxhash64(*df.columns), salt_col)
        )
        return salted.withColumn(
            replica_col, F.expr(f"explode(sequence(0, {replica_col} - 1))")
        ).repartition(num_tasks, *tile_keys)

    joined = assign_tiles(left, "_downs", "_acrosses").join(
        assign_tiles(right, "_acrosses", "_downs"), tile_keys
    )
    return joined.drop("_downs", "_acrosses")

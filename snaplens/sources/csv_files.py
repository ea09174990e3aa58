"""Read and write portable, lossless CSV with a header, quoted cells and unmodified cell text.

Spark's CSV writer uses the same column count for every file in a job, but list files vary in width (column count).
Headers are therefore written as ordinary first records, with one job per *width* regardless of the number of files or
layouts. On all storage backends, a table is a `width=N/<key>=<value>/...` directory of `.csv` part files.

Each record retains its sort key until it reaches the writer. Spark does not propagate ordering through `explode` and
would otherwise re-sort by the partition columns alone, which reorders a file's records if that sort spills.

On a mounted file system, Hadoop may spawn a process for each file and directory it creates, and the driver commits and
lists them sequentially. To scale to thousands of tables there, tasks write, locate and read the files directly, using
the same layout and byte-identical content.
"""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplens.session import run_concurrently
from snaplens.sources import mounted_files
from snaplens.sources.file_system import FileSystem
from snaplens.sources.raw_files import explode_records
from snaplens.sources.scratch import local_copy, materialize, store
from snaplens.sources.splitting import FILE_ID
from snaplens.sources.tables import literal_path

# By default Spark escapes with backslashes, trims cells when writing, and ends a record at any line break.
_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "header": True,
    "lineSep": "\n",
}
CSV_WRITE_OPTIONS = {
    **_DIALECT,
    "quoteAll": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
CSV_READ_OPTIONS = {**_DIALECT, "multiLine": True}
# On a mounted file system, Hadoop writes checksum sidecar files and then fails to read any file a user has edited.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}

# Characters Spark percent-encodes in partition values, and the encoded size allowed within the 255-byte name limit.
_PATH_ESCAPE_PATTERN = r"""[\p{Cntrl}"#%'*/:=?\\{\[\]^]"""
_MAX_NAME_BYTES = 240
_BLOCKS_PER_TASK = 1_000
_FILES_PER_TASK = 5_000
# Each task starts monotonically_increasing_id at a multiple of this.
_ROWS_PER_TASK = 1 << 33

# Serialize a block to match `CSV_WRITE_OPTIONS`, prepending the header to the first block of each file.
_BLOCK_TO_CSV_SQL = r"""array_join(transform(
    if(first_row_no = 0, array_prepend(rows, header), rows),
    cells -> concat('"', array_join(
        if(contains(array_join(cells, ''), '"'), transform(cells, cell -> replace(cell, '"', '""')), cells), '","', ''
    ), '"\n')
), '')"""


def _escape_path_name(name: Column) -> Column:
    def escape_char(char: Column) -> Column:
        encoded = F.format_string("%%%02X", F.ascii(char))
        return F.when(char.rlike(_PATH_ESCAPE_PATTERN), encoded).otherwise(char)

    escaped = F.array_join(F.transform(F.split(name, ""), escape_char), "")
    return F.when(name.rlike(_PATH_ESCAPE_PATTERN), escaped).otherwise(name)


def safe_partition_value(column: str) -> Column:
    """Return a table's partition value: its name, or the name's SHA-256 hash if it is not a valid directory name."""
    is_valid_length = F.octet_length(
        F.regexp_replace(column, _PATH_ESCAPE_PATTERN, "%XX")
    ).between(1, _MAX_NAME_BYTES)
    return F.when(
        is_valid_length & ~F.col(column).contains("\0"), F.col(column)
    ).otherwise(F.sha2(column, 256))


def table_path(root: str, keys: Sequence[str]) -> Column:
    """Build a table's directory path under `root` from a row's `header` and keys. The last key is the table name."""
    values = [*map(F.col, keys[:-1]), _escape_path_name(safe_partition_value(keys[-1]))]
    template = "/".join(["%s", "width=%s", *[f"{key}=%s" for key in keys]])
    return F.format_string(template, F.lit(root), F.size("header"), *values)


def with_width(df: DataFrame) -> DataFrame:
    """Add a `width` column with the size of each row's header, or 0 if the header is null."""
    return df.withColumn("width", F.expr("coalesce(array_size(header), 0)"))


def materialize_by_width(blocks: DataFrame) -> DataFrame:
    """Materialize blocks partitioned by `width`, so each `write_whole_files` job scans only its own partition."""
    return store(with_width(blocks), {}, partition_by=["width"])[0]


def write_whole_files(blocks: DataFrame, root: str, keys: Sequence[str]) -> None:
    """Write each table as a single file from materialized blocks with `header` and `rows` columns.

    Every table needs a block with `first_row_no` 0, even if it is empty. Blocks are shuffled rather than rows. When
    writing with one job per width, blocks without a `width` column are first materialized, partitioned by width.
    """

    def to_sorted_records(df: DataFrame, num_partitions: int) -> DataFrame:
        return explode_records(
            df.repartition(num_partitions, *keys)
        ).sortWithinPartitions(*keys, "record_no")

    if mounted_root := FileSystem(blocks.sparkSession, root).mounted_path(root):
        _write_from_tasks(blocks, mounted_root, keys)
    else:
        materialized_df = (
            blocks if "width" in blocks.columns else materialize_by_width(blocks)
        )
        _write_by_width(materialized_df, materialized_df, root, keys, to_sorted_records)


def _num_partitions_for(files: DataFrame) -> int:
    return max(
        files.sparkSession.sparkContext.defaultParallelism,
        files.count() // _FILES_PER_TASK,
    )


def _write_from_tasks(blocks: DataFrame, root: str, keys: Sequence[str]) -> None:
    csv_bytes = F.expr(_BLOCK_TO_CSV_SQL).cast("binary")
    chunks_df = blocks.select(
        table_path(root, keys).alias("folder"), "first_row_no", csv_bytes.alias("text")
    )
    num_partitions = max(
        _num_partitions_for(blocks.where("first_row_no = 0")),
        chunks_df.rdd.getNumPartitions(),
    )
    sorted_df = chunks_df.repartition(num_partitions, "folder").sortWithinPartitions(
        "folder", "first_row_no"
    )
    sorted_df.mapInArrow(
        partial(mounted_files.write_batches, root=root), "files bigint"
    ).collect()


def apply_layouts(
    rows: DataFrame, columns: Sequence[str], layouts: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Join rows to their layouts, returning `row_id`, the layout, and the columns named in its `header` as `cells`."""
    column_indices = F.transform(
        "header", lambda column: F.array_position(F.lit(list(columns)), column) - 1
    )
    # Precompute the indices. For in-memory tables, Spark evaluates lambdas during planning, and concurrently planned
    # jobs would race on the shared lambda variable.
    indexed_df = layouts.withColumn("places", column_indices)
    indexed_df = local_copy(indexed_df) or materialize(indexed_df)
    joined_df = rows.select(*on, "row_id", F.array(*columns).alias("cells")).join(
        indexed_df, on
    )
    return joined_df.withColumn(
        "cells", F.expr("transform(places, place -> cells[place])")
    ).drop("places")


def write_row_files(
    heads: DataFrame,
    rows: DataFrame,
    root: str,
    keys: Sequence[str],
    order: Sequence[str],
    split: bool = False,
) -> None:
    """Write a CSV table for each row of `heads`, which holds the table's keys and `header`.

    `rows` must have the same columns plus `cells` and the `order` columns. By default, each table is a single file.
    With `split`, large tables are written in parallel as multiple part files. Each part starts with the header, and
    reading the parts in file name order preserves row order.
    """
    sort_keys = [*keys, F.isnotnull("cells"), *order]

    def prepare_single_file(df: DataFrame, num_partitions: int) -> DataFrame:
        sorted_df = df.repartition(num_partitions, *keys).sortWithinPartitions(
            *sort_keys
        )
        return sorted_df.withColumn("cells", F.coalesce("cells", "header"))

    def prepare_part_files(df: DataFrame, _: int) -> DataFrame:
        sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
        needs_header = f"cells IS NULL OR serial % {_ROWS_PER_TASK} = 0"
        return (
            sorted_df.withColumn("serial", F.monotonically_increasing_id())
            .selectExpr(
                *keys,
                "serial",
                f"posexplode(array_compact(array(if({needs_header}, header, NULL), cells)))",
            )
            .sortWithinPartitions(*keys, "serial", "pos")
            .withColumnRenamed("col", "cells")
        )

    combined_df = with_width(rows.unionByName(heads, allowMissingColumns=True))
    _write_by_width(
        with_width(heads),
        combined_df,
        root,
        keys,
        prepare_part_files if split else prepare_single_file,
    )


def _write_by_width(
    heads: DataFrame,
    df: DataFrame,
    root: str,
    keys: Sequence[str],
    prepare: Callable[[DataFrame, int], DataFrame],
) -> None:
    def write(width: int, count: int) -> None:
        # Set the partition count explicitly so AQE does not coalesce by size: the cost is mostly per file.
        num_partitions = max(
            df.sparkSession.sparkContext.defaultParallelism, count // _BLOCKS_PER_TASK
        )
        records_df = prepare(
            df.where(f"width = {width}").withColumn(
                keys[-1], safe_partition_value(keys[-1])
            ),
            num_partitions,
        )
        cell_exprs = [
            f"get(cells, {index}) AS cell_{index}" for index in range(max(width, 1))
        ]
        writer = records_df.selectExpr(*keys, *cell_exprs).write.partitionBy(*keys)
        writer.options(
            **CSV_WRITE_OPTIONS | _NO_CHECKSUM_OPTIONS | {"header": False}
        ).csv(f"{root}/width={width}")

    width_counts = sorted(
        heads.groupBy("width").count().collect(), key=lambda row: -row["count"]
    )
    run_concurrently(df.sparkSession, [partial(write, *row) for row in width_counts])


def _list_width_partitions(spark: SparkSession, root: str) -> list[int]:
    names = FileSystem(spark, root).list_names(root)
    return [
        int(name.removeprefix("width=")) for name in names if name.startswith("width=")
    ]


def stored_tables(spark: SparkSession, roots: Sequence[str]) -> DataFrame:
    """List the `file_id` of each file under `roots` with its table's `csv_path`, without opening any files."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    partition_path = F.regexp_extract("path", ".*(/width=.*)/", 1)
    file_dfs = [
        reader.load(literal_path(root)).select(
            F.expr(FILE_ID), F.concat(F.lit(root), partition_path)
        )
        for root in roots
        if _list_width_partitions(spark, root)
    ]
    return reduce(
        DataFrame.union,
        file_dfs,
        spark.sql("SELECT 0L AS file_id, '' AS csv_path WHERE false"),
    )


def _with_mounted_folders(tables: DataFrame, roots: Sequence[str]) -> DataFrame | None:
    """Repartition and deduplicate `csv_path` and add its local `folder`. Return None if any root is not mounted."""
    mounted_roots = {
        root: FileSystem(tables.sparkSession, root).mounted_path(root) for root in roots
    }
    if not all(mounted_roots.values()):
        return None
    path = F.col("csv_path")
    folder_exprs = [
        F.when(
            path.startswith(f"{root}/"),
            F.concat(F.lit(folder), F.substr(path, F.lit(len(root) + 1))),
        )
        for root, folder in mounted_roots.items()
    ]
    paths_df = (
        tables.select(path).repartition(_num_partitions_for(tables), path).distinct()
    )
    return paths_df.withColumn("folder", F.coalesce(*folder_exprs))


def find_existing_tables(tables: DataFrame, roots: Sequence[str]) -> DataFrame:
    """Return the `csv_path` of each given table that still exists under `roots`. May include other stored tables."""
    if (mounted_df := _with_mounted_folders(tables, roots)) is None:
        return stored_tables(tables.sparkSession, roots).select("csv_path")
    return mounted_df.mapInArrow(mounted_files.find_batches, "csv_path string")


def compute_table_stats(
    tables: DataFrame, roots: Sequence[str], keys: str
) -> DataFrame:
    """Read tables back and compute `row_count` and `filled_cells` per `csv_path`. Empty tables may be omitted.

    `tables` holds each table's `csv_path` and key columns. `keys` is the DDL schema of the key columns.
    """
    if (mounted_df := _with_mounted_folders(tables, roots)) is not None:
        schema = "csv_path string, row_count bigint, filled_cells bigint"
        return mounted_df.mapInArrow(mounted_files.measure_batches, schema)

    def compute_root_stats(root: str) -> DataFrame:
        df = read_tables(tables.sparkSession, root, keys)
        key_cols = df.drop("cells").columns
        aggs = F.expr("count(*) AS row_count"), F.expr(
            "sum(size(array_compact(cells))) AS filled_cells"
        )
        root_df = tables.where(F.col("csv_path").startswith(f"{root}/")).withColumn(
            key_cols[-1], safe_partition_value(key_cols[-1])
        )
        return (
            root_df.select("csv_path", *key_cols)
            .distinct()
            .join(df.groupBy(*key_cols).agg(*aggs), key_cols)
            .drop(*key_cols)
        )

    return reduce(DataFrame.union, map(compute_root_stats, roots))


def read_tables(spark: SparkSession, root: str, keys: str) -> DataFrame:
    """Read all rows under `root` as key columns and null-padded `cells`. `keys` is the key columns' DDL schema."""
    if not (widths := _list_width_partitions(spark, root)):
        return spark.createDataFrame([], f"{keys}, cells array<string>")
    cell_cols = [f"cell_{index}" for index in range(max(*widths, 1))]
    schema = ", ".join(
        [*[f"{column} string" for column in cell_cols], "width int", keys]
    )
    df = spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(literal_path(root))
    return df.withColumn("cells", F.array(*cell_cols)).drop("width", *cell_cols)

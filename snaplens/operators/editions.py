"""Order edition files chronologically and assign sequence numbers."""

from collections.abc import Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from snaplens.functions.file_names import edition_key
from snaplens.operators.ordered import number_rows
from snaplens.sources import scratch

# Sort by the date in the file name. Ties, such as two lists from the same month, are broken by file name.
EDITION_ORDER = ("list_edition", "source_csv")
POSITION_COLUMNS = ("edition_seq", "last_seq", "previous_source_csv")


def order_editions(
    files: DataFrame, scope: Sequence[str], try_in_memory: bool
) -> tuple[DataFrame, bool]:
    """Add list_edition and the `POSITION_COLUMNS` to a table with one row per series and source_csv.

    Also returns whether the result is held in memory, which happens if `try_in_memory` is set and the table has at
    most `scratch.LOCAL_ROWS` rows. Otherwise the files are numbered on the cluster.
    """
    dated = files.withColumn("list_edition", edition_key("source_csv"))
    if try_in_memory:
        head = (
            dated.orderBy(*scope, *EDITION_ORDER)
            .limit(scratch.LOCAL_ROWS + 1)
            .toArrow()
        )
        if head.num_rows <= scratch.LOCAL_ROWS:
            position_schema = StructType.fromDDL(
                "edition_seq int, last_seq int, previous_source_csv string"
            )
            schema = StructType([*dated.schema, *position_schema])
            return (
                files.sparkSession.createDataFrame(
                    _with_positions(head, scope), schema
                ),
                True,
            )

    numbered = (
        number_rows(
            dated.selectExpr("*", "true AS _series"),
            scope or ["_series"],
            EDITION_ORDER,
        )
        .selectExpr("*", "int(place) AS edition_seq", "int(group_size) AS last_seq")
        .drop("_series", "place", "group_size")
    )
    previous = numbered.selectExpr(
        *scope, "edition_seq + 1 AS edition_seq", "source_csv AS previous_source_csv"
    )
    return (
        scratch.as_table(numbered.join(previous, [*scope, "edition_seq"], "left")),
        False,
    )


def _with_positions(sorted_files: pa.Table, scope: Sequence[str]) -> pa.Table:
    edition_seqs = []
    last_seqs = []
    previous_names = []
    files = sorted_files.select([*scope, "source_csv"]).to_pylist()
    for _, series in groupby(
        files, key=lambda file: [file[column] for column in scope]
    ):
        names = [file["source_csv"] for file in series]
        edition_seqs += range(1, len(names) + 1)
        last_seqs += [len(names)] * len(names)
        previous_names += [None, *names[:-1]]
    return (
        sorted_files.append_column("edition_seq", pa.array(edition_seqs, pa.int32()))
        .append_column("last_seq", pa.array(last_seqs, pa.int32()))
        .append_column("previous_source_csv", pa.array(previous_names, pa.string()))
    )

"""The library's core data structure: rows from multiple editions, plus an ordered catalog of those editions."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplens.functions.keys import derived_columns
from snaplens.operators.editions import POSITION_COLUMNS, order_editions
from snaplens.operators.ordered import first_rows

# Flags distinguish a missing column from a null value. Each is true if the source file has any of the listed columns.
_LAYOUT_FLAGS = {
    "has_list_rank": ["list_rank"],
    "has_system_id": ["system_id"],
    "has_system_name": ["system_name"],
    "has_key_name": ["system_name", "computer"],
    "has_site_id": ["site_id"],
    "has_manufacturer": ["manufacturer"],
    "has_processor": ["processor"],
    "has_processor_generation": ["processor_generation"],
    "has_processor_technology": ["processor_technology"],
    "has_accelerator": ["accelerator"],
}


def layout_flags() -> list[str]:
    """Return SQL expressions for the `has_` flags of a catalog row."""
    return [
        " OR ".join(
            f"array_contains(present_columns, '{column}') IS TRUE" for column in columns
        )
        + f" AS {flag}"
        for flag, columns in _LAYOUT_FLAGS.items()
    ]


def _constant_flags(layouts: Sequence[Sequence[str]]) -> dict[str, Column]:
    """Return literals for the flags that are constant across all the given present_columns lists.

    This enables constant folding and column pruning: if every key is an id, Spark skips the long text key columns.
    """
    flag_values = {
        flag: {not set(columns).isdisjoint(layout) for layout in layouts}
        for flag, columns in _LAYOUT_FLAGS.items()
    }
    return {
        flag: F.lit(values.pop())
        for flag, values in flag_values.items()
        if len(values) == 1
    }


def with_keys(listings: DataFrame) -> DataFrame:
    """Add key_kind, server_key, build_year and cpu_text to listings that already have their `layout_flags`."""
    with_key_name = listings.selectExpr(
        "*", "if(has_system_name, system_name, computer) AS key_name"
    )
    return with_key_name.withColumns(derived_columns())


@dataclass(frozen=True)
class Panel:
    """A series of snapshots of a ranked list.

    `editions` has one row per list file, including empty files: source_csv, list_edition, present_columns,
    edition_seq (1-based position in the series), last_seq (position of the latest edition) and previous_source_csv.
    `rows` contains the listings of all editions, each with its edition_seq, last_seq, row_id and server_key.

    `scope` lists optional grouping columns that identify independent series, such as ("feed_id",). Operators process
    all series at once. `in_memory` indicates that the catalog passed a size check and is held locally.
    `unique` indicates that no edition has duplicate systems, so operators can skip the deduplication shuffle.
    """

    editions: DataFrame
    rows: DataFrame
    scope: tuple[str, ...] = ()
    in_memory: bool = False
    unique: bool = False

    @classmethod
    def of(
        cls, files: DataFrame, listings: DataFrame, scope: Sequence[str] = ()
    ) -> "Panel":
        """Build a panel by ordering the files and adding keys to their listings. Rows matching no file are dropped."""
        editions, in_memory = order_editions(files, scope, try_in_memory=not scope)
        return cls(editions, listings, tuple(scope), in_memory).holding(listings)

    def holding(self, rows: DataFrame) -> "Panel":
        """Return a panel with the same editions and the given listings, adding keys if server_key is missing."""
        enriched = self.place(rows)
        return self.with_rows(
            enriched if "server_key" in rows.columns else with_keys(enriched)
        )

    def place(self, rows: DataFrame) -> DataFrame:
        """Join rows to the catalog on source_csv to add list_edition, edition_seq, last_seq and `layout_flags`."""
        join_keys = [*self.scope, "source_csv"]
        metadata = self.editions.selectExpr(
            *join_keys, "list_edition", "edition_seq", "last_seq", *layout_flags()
        )
        stale_columns = (
            set(metadata.columns).intersection(rows.columns).difference(join_keys)
        )
        enriched = (rows.drop(*stale_columns) if stale_columns else rows).join(
            metadata, join_keys
        )
        if self.scope or not self.in_memory:
            return enriched
        catalog = dict(self.editions.select("source_csv", "present_columns").collect())
        return enriched.where(F.col("source_csv").isin(*catalog)).withColumns(
            _constant_flags(list(catalog.values()))
        )

    @property
    def edition(self) -> list[str]:
        """The key columns that identify an edition in both `editions` and `rows`."""
        return [*self.scope, "edition_seq"]

    def with_rows(self, rows: DataFrame) -> "Panel":
        """Return a panel with the same editions and the given rows, which must be derived from this panel's rows."""
        return replace(self, rows=rows)

    def where(self, condition: Column | str) -> "Panel":
        """Filter rows by a condition. All editions stay in the catalog, even if they become empty."""
        return self.with_rows(self.rows.where(condition))

    def with_columns(self, **columns: Column) -> "Panel":
        """Add or replace columns in `rows`."""
        return self.with_rows(self.rows.withColumns(columns))

    def only(self, condition: Column | str) -> "Panel":
        """Filter editions and their rows by a condition on the catalog, preserving edition_seq."""
        return self.restricted_to(self.editions.where(condition))

    def restricted_to(self, editions: DataFrame) -> "Panel":
        """Restrict the panel to the given subset of the catalog and its rows."""
        if self.in_memory and not self.scope:
            # A literal IN filter is pushed down to the scan, which skips the files and row groups of other editions.
            column = (
                "source_csv" if "source_csv" in self.rows.columns else "edition_seq"
            )
            rows = self.rows.where(
                F.col(column).isin(
                    [edition[0] for edition in editions.select(column).collect()]
                )
            )
        else:
            rows = self.rows.join(
                editions.select(*self.edition), self.edition, "left_semi"
            )
        return replace(self, editions=editions, rows=rows)

    def split_by(self, column: str) -> "Panel":
        """Split editions into independent series by a catalog column, such as list_name."""
        scope = (*self.scope, column)
        join_keys = [*self.scope, "source_csv"]
        editions, in_memory = order_editions(
            self.editions.drop(*POSITION_COLUMNS), scope, try_in_memory=self.in_memory
        )
        rows = self.rows.join(editions.select(*join_keys, column), join_keys)
        return Panel(editions, rows, scope, in_memory).holding(rows)

    def per_population(self, rows: DataFrame, names: Iterable[str]) -> "Panel":
        """Build a panel from rows with a `population` column, with one series per population over these editions."""
        editions = self.editions.withColumn(
            "population", F.explode(F.lit(list(names)).cast("array<string>"))
        )
        return replace(
            self, editions=editions, rows=rows, scope=("population", *self.scope)
        )

    def latest(self) -> "Panel":
        """Filter to the latest edition of each series, even if it has no rows."""
        return self.only("edition_seq = last_seq")

    def having(self, column: str) -> "Panel":
        """Filter to editions whose source file contains the given column."""
        return self.only(F.array_contains("present_columns", column))

    def systems(self, *columns: str) -> "Panel":
        """Deduplicate systems within each edition, keeping the first listing's keys and the given columns."""
        if self.unique:
            return self
        dedup_keys = [*self.edition, "server_key"]
        rows = self.rows.selectExpr(
            *dict.fromkeys([*dedup_keys, "last_seq", "row_id", *columns])
        )
        return replace(self, rows=first_rows(rows, dedup_keys), unique=True)

    def by_edition(self, df: DataFrame, *columns: str) -> DataFrame:
        """Join results to the catalog on `edition`; select source_csv, list_edition and the given SQL expressions."""
        names = self.editions.select(*self.edition, "source_csv", "list_edition")
        return df.join(names, self.edition).selectExpr(
            *self.scope, "source_csv", "list_edition", *columns
        )

    def pairs(self) -> DataFrame:
        """Return the `edition` keys, previous_source_csv and current_source_csv of each edition with a predecessor."""
        later_editions = self.editions.where("edition_seq > 1")
        return later_editions.selectExpr(
            *self.edition, "previous_source_csv", "source_csv AS current_source_csv"
        )

    def by_pair(self, df: DataFrame, *columns: str) -> DataFrame:
        """Join edition-over-edition results to `pairs`; select both file names and the given SQL expressions."""
        joined = df.join(self.pairs(), self.edition)
        return joined.selectExpr(
            *self.scope, "previous_source_csv", "current_source_csv", *columns
        )

    def with_names(self, df: DataFrame, **places: str) -> DataFrame:
        """Look up edition file names, or null if unmatched. `places` maps output columns to edition_seq columns."""
        for name_column, seq_column in places.items():
            names = self.editions.selectExpr(
                *self.scope,
                f"edition_seq AS {seq_column}",
                f"source_csv AS {name_column}",
            )
            df = df.join(names, [*self.scope, seq_column], "left")
        return df

"""Streaming queries over listings. Each takes a panel with static editions and a streaming DataFrame of rows."""

from collections import Counter
from collections.abc import Iterator
from dataclasses import asdict

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from snaplens.functions import labels
from snaplens.operators.cohort import filter_cohort_listings
from snaplens.operators.leaderboards import top_n_by_rank
from snaplens.operators.years import YearWindow
from snaplens.panel import Panel
from snaplens.sources.releases import Release, Releases
from snaplens.streaming import sink

# Rows are first deduplicated within this many salt buckets per key, to spread hot keys across tasks.
_NUM_KEY_BUCKETS = 1_024


def _catalog_version(panel: Panel) -> int | None:
    """Hash the editions' order and columns. Streaming state depends on both and is invalid if either changes."""
    edition_hash = F.xxhash64(*panel.edition, "source_csv", "present_columns")
    return panel.editions.agg(F.bit_xor(edition_hash)).first()[0]


def _year_count_deltas(
    listings: DataFrame, edition_cols: list[str], window: YearWindow, buckets: int
) -> DataFrame:
    """Return a stream of count deltas: positive for the build years that systems enter, negative for those they leave.

    The state store holds each system's first listing so far, as one table per edition and key bucket. Python is
    therefore called once per bucket in a micro-batch rather than once per system.
    """
    system_cols = [*edition_cols, "server_key"]
    sentinel_year = window.first - 1
    year = (
        F.when(window.holds(), F.col("build_year"))
        .otherwise(sentinel_year)
        .alias("build_year")
    )
    listings = listings.select(*system_cols, "row_id", year)
    delta_schema = listings.selectExpr(
        *edition_cols, "build_year", "row_id AS server_count"
    ).schema.toNullable()

    def deduplicate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Keep one row per key in each Arrow batch before the shuffle, to limit skew from hot keys.
        return (
            batch.sort_values("row_id").drop_duplicates(system_cols)
            for batch in batches
        )

    def update_state(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        stored = (
            [pa.ipc.deserialize_pandas(state.get[0], use_threads=False)]
            if state.exists
            else []
        )
        combined = pd.concat(
            [
                *stored,
                *[batch[["server_key", "row_id", "build_year"]] for batch in batches],
            ]
        )
        first_listings = combined.sort_values("row_id").drop_duplicates("server_key")
        state.update(
            (
                pa.ipc.serialize_pandas(
                    first_listings, nthreads=1, preserve_index=False
                ).to_pybytes(),
            )
        )
        deltas = Counter(first_listings.build_year)
        deltas.subtract(stored[0].build_year if stored else ())
        yield pd.DataFrame(
            [(*key[:-1], *year_delta) for year_delta in deltas.items()],
            columns=delta_schema.names,
        )

    bucket = F.pmod(F.xxhash64("server_key"), F.lit(buckets))
    grouped = (
        listings.mapInPandas(deduplicate, listings.schema)
        .withColumn("bucket", bucket)
        .groupBy(*edition_cols, "bucket")
    )
    return grouped.applyInPandasWithState(
        update_state, delta_schema, "firsts binary", "append", "NoTimeout"
    ).where(window.holds())


def start_cohort_counts_stream(
    panel: Panel,
    target: Releases,
    window: YearWindow,
    interval: str | None = None,
    buckets: int = 32,
) -> StreamingQuery:
    """Maintain `counts`, the number of cohort systems per edition and recent build year.

    Listings can arrive out of file order, so a late one can move its system to another year or out of the counts.
    Set `buckets` (per edition) before the first run, so that each bucket holds at most about 100,000 systems.
    """
    edition_cols = [*panel.scope, "source_csv", "list_edition"]

    def process_batch(
        batch: DataFrame, previous: Release | None, release: Release
    ) -> None:
        combined = batch.unionByName(previous.read("counts")) if previous else batch
        counts = combined.groupBy(*edition_cols, "build_year").agg(
            F.expr("sum(server_count) AS server_count")
        )
        release.write("counts", counts.where("server_count > 0"))

    deltas = _year_count_deltas(
        filter_cohort_listings(panel).rows, edition_cols, window, buckets
    )
    state_config = {
        "catalog": _catalog_version(panel),
        "window": asdict(window),
        "buckets": buckets,
    }
    return sink.start(deltas, target, process_batch, interval, **state_config)


def _churn_from_sizes(panel: Panel, set_sizes: DataFrame) -> DataFrame:
    """Compute churn from set sizes. Each cohort is the later side of its own pair and the earlier side of the next."""
    exploded = set_sizes.selectExpr("*", "explode(array(0, 1)) AS step")
    pair_sizes = exploded.groupBy(
        *panel.scope, F.expr("edition_seq + step AS edition_seq")
    ).agg(
        F.expr("sum(count) FILTER (WHERE step = 1 AND NOT is_union) AS earlier"),
        F.expr("sum(count) FILTER (WHERE step = 0 AND NOT is_union) AS later"),
        F.expr("sum(count) FILTER (WHERE step = 0 AND is_union) AS either"),
    )
    pairs = panel.pairs().join(pair_sizes, panel.edition, "left").fillna(0)
    return pairs.selectExpr(
        *panel.scope,
        "previous_source_csv",
        "current_source_csv",
        "earlier + later - either AS retained",
        "either - earlier AS added",
        "either - later AS dropped",
    )


def start_edition_churn_stream(
    panel: Panel, target: Releases, interval: str | None = None
) -> StreamingQuery:
    """Maintain `churn`, the cohort systems retained, added and dropped between consecutive editions.

    These counts can decrease as rows arrive, but they derive from the sizes of sets that only grow: each edition's
    cohort, and its union with the previous one. Spark's built-in deduplication and aggregation thus hold all the state.
    """
    stack_expr = "stack(3, edition_seq, false, edition_seq, true, edition_seq + 1, true) AS (edition_seq, is_union)"
    set_sizes = (
        filter_cohort_listings(panel)
        .rows.selectExpr(
            *panel.edition,
            "server_key",
            f"pmod(xxhash64(row_id), {_NUM_KEY_BUCKETS}) AS share",
        )
        .dropDuplicates()
        .selectExpr(*panel.scope, "server_key", stack_expr)
        .dropDuplicates()
        .groupBy(*panel.edition, "is_union")
        .count()
    )

    def process_batch(batch: DataFrame, _: Release | None, release: Release) -> None:
        release.write("set_sizes", batch)
        release.write("churn", _churn_from_sizes(panel, release.read("set_sizes")))

    return sink.start(
        set_sizes,
        target,
        process_batch,
        interval,
        output_mode="complete",
        catalog=_catalog_version(panel),
    )


def start_country_leaderboards_stream(
    panel: Panel, target: Releases, limit: int = 3, interval: str | None = None
) -> StreamingQuery:
    """Maintain `leaderboards`, the top-ranked AMD processor listings per edition and country.

    A listing that drops out of the top N can never re-enter it, so the leaderboards are the only state needed.
    """
    group_cols = [*panel.scope, "source_csv", "country"]
    listing_cols = ["row_id", "list_rank", "system_name"]
    listings = (
        filter_cohort_listings(panel)
        .with_columns(country=labels.country().value)
        .rows.select(*group_cols, *listing_cols)
    )

    def process_batch(
        batch: DataFrame, previous: Release | None, release: Release
    ) -> None:
        candidates = (
            batch.unionByName(previous.read("leaderboards").drop("place"))
            if previous
            else batch
        )
        release.write(
            "leaderboards",
            top_n_by_rank(candidates, group_cols, limit).select(
                *group_cols, "place", *listing_cols
            ),
        )

    return sink.start(
        listings,
        target,
        process_batch,
        interval,
        catalog=_catalog_version(panel),
        limit=limit,
    )


def start_arrival_monitor_stream(
    panel: Panel, target: Releases, interval: str | None = None
) -> StreamingQuery:
    """Maintain `arrivals`: the row count, count of rows over a day late, and maximum delay per edition and UTC day.

    There is one state row per edition and day, so no watermark is needed and no row is dropped.
    """
    with_delay = panel.rows.join(
        panel.editions.select(*panel.edition, "modified_at"), panel.edition
    ).selectExpr(
        "*", "timestampdiff(MICROSECOND, modified_at, received_at) AS delay_micros"
    )
    arrivals = with_delay.groupBy(
        *panel.scope, "source_csv", F.expr("date(received_at) AS arrival_day")
    ).agg(
        F.expr("count(*) AS row_count"),
        F.expr("count_if(received_at > modified_at + INTERVAL 24 HOURS) AS late_count"),
        F.expr(
            "max((delay_micros - pmod(delay_micros, 1000000)) div 1000000) AS max_delay_seconds"
        ),
    )

    def process_batch(batch: DataFrame, _: Release | None, release: Release) -> None:
        release.write("arrivals", batch)

    return sink.start(
        arrivals,
        target,
        process_batch,
        interval,
        output_mode="complete",
        catalog=_catalog_version(panel),
    )

"""A streaming sink that publishes one release per micro-batch, exactly once."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from snaplens.errors import StaleInputError
from snaplens.sources.releases import Release, Releases

# Receives the micro-batch, the previous release (None for the first batch) and the release to write to.
BatchHandler = Callable[[DataFrame, Release | None, Release], None]

# A table that gains a part with every batch is compacted into a single part once it has this many.
MAX_PARTS = 32


def start(
    stream: DataFrame,
    target: Releases,
    process_batch: BatchHandler,
    interval: str | None = None,
    output_mode: str = "append",
    **state_config: object,
) -> StreamingQuery:
    """Run `process_batch` on each micro-batch, triggered every `interval` (e.g. '1 minute') or else by `availableNow`.

    Spark replays the last batch after a restart. Each release records its batch ID, so a published batch is not applied
    twice, and an interrupted batch leaves no visible output. Releases also record the `state_config` that the streaming
    state depends on; resuming with different values raises `StaleInputError`.
    """
    latest = target.current()
    if changed := [
        name
        for name, value in state_config.items()
        if latest and latest.facts.get(name, value) != value
    ]:
        raise StaleInputError(
            f"{target.folder} was built with another {' and '.join(changed)}; use a new folder"
        )

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        previous = target.current()
        last_batch_id = previous.facts["batch_id"] if previous else -1
        if last_batch_id == batch_id:
            # Stateful operators must still process the replayed batch, or they would not commit their state for it.
            batch.write.format("noop").mode("append").save()
        elif last_batch_id == batch_id - 1:
            target.discard_own_unused()
            with target.publish(batch_id=batch_id, **state_config) as release:
                process_batch(batch, previous, release)
        else:
            raise StaleInputError(
                f"The stream is at batch {batch_id}, but {target.folder} ends at batch {last_batch_id}"
            )

    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{target.folder}/checkpoint"
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(publish_batch).start()


def append(
    release: Release,
    previous: Release | None,
    name: str,
    rows: DataFrame,
    compact: Callable[[DataFrame], DataFrame],
) -> None:
    """Append rows to a table as a new part. At `MAX_PARTS`, rewrite it with `compact` to drop superseded rows."""
    parts = previous.parts(name) if previous else []
    if len(parts) < MAX_PARTS:
        release.write(name, rows, keep=parts)
    else:
        release.write(name, compact(previous.read(name).unionByName(rows)))


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the writes of one batch. Unlike checkpointing, this does not accumulate files."""
    try:
        yield df.persist()
    finally:
        df.unpersist()

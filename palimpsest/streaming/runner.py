"""Helper for starting a ``foreachBatch`` stream that writes to a lake."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from palimpsest.sources.lake import Lake


def start(
    lake: Lake,
    name: str,
    stream_df: DataFrame,
    handler: Callable[[DataFrame, str], object],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a stream that calls ``handler`` with each micro-batch and a key that is stable across replays.

    With a trigger ``interval`` such as ``"1 minute"`` the stream keeps running; without one it stops after
    processing all available data. The checkpoint is stored in the lake, so a restart resumes where the
    stream stopped. The in-flight batch is then replayed, so ``handler`` must be idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint. Including it in the key prevents a stream with a
        # fresh checkpoint from treating its first batches as replays.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, f"{query_id}-{batch_id}")

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    with_trigger = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return with_trigger.option(
        "checkpointLocation", f"{lake.root}/streams/{name}"
    ).start()

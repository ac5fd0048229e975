"""Write a stream to a store with exactly-once semantics.

Late events must never be dropped, so these streams have no watermark and their state never
expires. State that grows with traffic is therefore kept in the store's tables. Each batch writes
only its own rows, and small loads are compacted as they accumulate. Spark's state store holds
only the small per-hour and per-file aggregates.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from playmart.sinks.store import Store


def start_stream(
    store: Store,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[Store, DataFrame], None],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls `process_batch` on each micro-batch of `stream_df`.

    A batch's writes and its batch id are committed atomically, so a batch replayed after a
    failure is either applied in full or skipped as already committed. The checkpoint is kept in
    the store, so restarting with the same name resumes the stream.

    The query runs every `trigger_interval`, such as '1 minute'. Without an interval, it processes
    all available data and stops.
    """
    progress_key = f"stream/{name}"
    # Use a separate handle to isolate the caller's reads from a batch's uncommitted changes.
    writer = Store(store.spark, store.location, store.keep_versions)

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        with writer.transaction():
            last_batch_id = writer.mark(progress_key)
            if last_batch_id is None or batch_id > last_batch_id:
                previous_loads = {
                    table: writer.loads(table) for table in writer.names()
                }
                process_batch(writer, batch)
                for table, loads in previous_loads.items():
                    if writer.loads(table) != loads:
                        writer.merge_small_loads(table)
                writer.set_mark(progress_key, batch_id)
            else:
                # A replayed batch must still be evaluated to rebuild its aggregation state.
                batch.write.format("noop").mode("append").save()

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    sink = (
        stream_df.writeStream.foreachBatch(commit_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    return sink.start(checkpointLocation=f"{store.location}/_streams/{name}")

"""Helpers for running streaming queries with the ``availableNow`` trigger."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from cupel.storage.table import Batch, Table


def process_available_batches(
    stream: DataFrame,
    target: Table,
    handler: Callable[[DataFrame, Batch], None],
    mode: str = "append",
) -> None:
    """Pass each available micro-batch to ``handler``, resuming from the checkpoint stored with ``target``.

    Spark replays the last batch after a failure. To keep writes idempotent, ``handler`` passes the ``Batch`` to each
    table it writes, and tables skip batches they have already committed. Errors in ``handler`` are re-raised unwrapped.
    """
    errors: list[Exception] = []

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Like batch IDs, the query ID persists for the lifetime of the checkpoint.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        try:
            handler(batch_df, Batch(query_id, batch_id))
        except Exception as error:
            errors.append(error)
            raise

    writer = stream.writeStream.outputMode(mode).foreachBatch(handle_batch)
    query = (
        writer.option("checkpointLocation", target.checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    except StreamingQueryException:
        if errors:
            raise errors[0] from None
        raise
    finally:
        query.stop()


def append_available_batches(
    stream: DataFrame, target: Table, mode: str = "append"
) -> None:
    """Append a stream's output to a table exactly once."""

    def append_batch(batch_df: DataFrame, batch: Batch) -> None:
        if target.has_taken(batch):
            # Consume the replayed batch anyway: a stateful stream only commits its state when its rows are read.
            batch_df.write.format("noop").mode("append").save()
        else:
            target.append(batch_df, batch)

    process_available_batches(stream, target.define(stream.schema), append_batch, mode)

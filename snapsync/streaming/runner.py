"""Run a streaming query until all available input is processed."""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from snapsync.scratch import scratch_scope
from snapsync.sources.store import Store

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_QUERY_START_LOCK = threading.Lock()
_POLL_SECONDS = 5


def run_available_now(
    writer: DataStreamWriter,
    store: Store,
    query_name: str,
    state_partitions: int | None = None,
) -> int:
    """Process all available input in bounded micro-batches, and return the number of rows dropped by watermarks.

    The checkpoint is saved in the store under `query_name`, so it stays consistent with the store's tables. The number
    of `state_partitions` is fixed on a query's first run.
    """
    writer = writer.option(
        "checkpointLocation", f"{store.root}/progress/{query_name}"
    ).trigger(availableNow=True)
    conf = store.spark.conf
    # A query copies the session config when it starts; there is no option for the number of state partitions.
    with _QUERY_START_LOCK:
        original_partitions = conf.get(_SHUFFLE_PARTITIONS)
        conf.set(_SHUFFLE_PARTITIONS, state_partitions or original_partitions)
        try:
            query = writer.start()
        finally:
            conf.set(_SHUFFLE_PARTITIONS, original_partitions)
    dropped_by_batch, is_terminated = {}, False
    while not is_terminated:
        is_terminated = query.awaitTermination(_POLL_SECONDS)
        for progress in query.recentProgress:
            dropped_by_batch[progress.batchId] = sum(
                op.numRowsDroppedByWatermark for op in progress.stateOperators
            )
    return sum(dropped_by_batch.values())


def for_each_batch(
    stream: DataFrame, batch_fn: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Return a writer that calls `batch_fn` with each micro-batch and its zero-padded batch ID.

    The ID sorts in batch order and is stable across retries. Each batch's scratch space is freed when it finishes.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(stream.sparkSession):
            batch_fn(batch_df, f"{batch_id:012d}")

    return stream.writeStream.foreachBatch(process_batch)

"""Run a streaming aggregation and republish its full result after every batch.

The aggregation keeps its totals in Spark's checkpointed state store, so a
stopped query restarted on the same checkpoint continues from its last
committed batch without counting anything twice. Each micro-batch receives
the complete aggregate (output mode ``complete``), turns it into the
published answer with an ordinary batch transformation (ranking, report
rendering) and writes it as a new committed version (see
:func:`quarry.sources.sinks.publish_table`). Readers always see the newest
complete version; a batch that fails before its commit is invisible.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quarry.sources.sinks import publish_table, read_latest_table


def start_published(aggregate: DataFrame, output: str, checkpoint: str,
                    finish: Callable[[DataFrame], DataFrame] = lambda df: df,
                    available_now: bool = True,
                    processing_time: str | None = None,
                    name: str | None = None) -> StreamingQuery:
    """Start ``aggregate`` (a streaming aggregate) and publish ``finish(totals)`` per batch.

    ``available_now`` processes everything present and stops; otherwise the
    query runs on ``processing_time`` triggers until stopped.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        # A batch replayed after a restart gets a fresh suffix; both versions
        # hold the same complete totals.
        batch = batch.persist()  # ``finish`` may read the totals several times
        try:
            publish_table(finish(batch), output, run_id=f"{batch_id:012d}-{uuid.uuid4().hex[:8]}")
        finally:
            batch.unpersist()

    writer = (aggregate.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(publish))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_published(aggregate: DataFrame, output: str, checkpoint: str,
                  finish: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame | None:
    """Process all available input, then return the newest published result."""
    query = start_published(aggregate, output, checkpoint, finish, available_now=True)
    query.awaitTermination()
    return read_latest_table(aggregate.sparkSession, output)

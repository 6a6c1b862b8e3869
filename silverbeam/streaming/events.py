"""The current version of every event, maintained while versions stream in.

Each micro-batch is upserted into the output table keyed by ``event_id``
with the current-version choice (greatest ``updated``, then greatest
``yes_rsvp_count``, then first ``status``). An older version arriving later
loses the choice and changes nothing; a replayed micro-batch changes
nothing either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from silverbeam.plans.incremental import EVENT_COLUMNS, merge_event_batch


def start_events_latest_stream(
    events_stream: DataFrame,
    output_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        merge_event_batch(batch.sparkSession, output_path, batch)

    writer = events_stream.select(*EVENT_COLUMNS).writeStream.foreachBatch(each_batch).option(
        "checkpointLocation", checkpoint
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()

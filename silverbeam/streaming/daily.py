"""Membership rows per city and join day, counted as they stream in.

A built-in streaming aggregation: Spark keeps the running counts in its
state store (checkpointed with the stream), combines each micro-batch with a
partial aggregate before the shuffle, and emits the complete, small result
table after every micro-batch, which replaces the output table. There is no
watermark, so rows arriving late, however late, are still counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from silverbeam.sinks.tables import write_table


def daily_joins(rows: DataFrame) -> DataFrame:
    """(city, join_date, joins) over rows with a join time, repeats counted."""
    return (
        rows.where(F.col("joined").isNotNull())
        .groupBy("city", F.to_date("joined").alias("join_date"))
        .agg(F.count(F.lit(1)).alias("joins"))
    )


def start_daily_joins_stream(
    members_stream: DataFrame,
    output_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, output_path)

    writer = (
        daily_joins(members_stream.select("city", "joined"))
        .writeStream.outputMode("complete")
        .foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()

"""First-join cohort counts kept up to date while membership rows stream in.

The earliest join of every (place, member) pair is kept in a stored table. A
micro-batch is reduced to one row per pair and written beside that table (see
``operators.merge``), so it writes as much as it holds, however many pairs are
stored. Then the pairs are counted by place and year, and the counts replace
the output table. A late row with an earlier join therefore moves the member to
the earlier year; a later rejoin changes nothing. No watermark is used, so late
rows, however late, are counted.

An earliest time stays the same when rows come again, so a micro-batch replayed
after a failure changes nothing. Stream progress is kept in the checkpoint
folder, so a restart resumes where the stream stopped.

Every micro-batch reads all stored pairs once. Where many small files arrive,
let a micro-batch take several of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from silverbeam.functions.filters import exclude_values
from silverbeam.operators.cohorts import count_by, first_seen
from silverbeam.operators.merge import merge_batch, read_merged
from silverbeam.sinks.tables import write_table


def start_new_members_stream(
    members_stream: DataFrame,
    by: Sequence[str],
    firsts_path: str,
    output_path: str,
    checkpoint: str,
    count_name: str = "count_member",
    exclude: Mapping[str, Iterable[str]] | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream; the table at ``output_path`` holds
    (``by``..., anio, ``count_name``) after every micro-batch.

    ``firsts_path`` is the folder for the earliest join of every pair.
    """
    by = list(by)
    rows = exclude_values(members_stream, exclude) if exclude else members_stream

    def earliest(pairs: DataFrame) -> DataFrame:
        return first_seen(pairs, by)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        merge_batch(spark, firsts_path, batch, earliest, batch.columns)
        firsts = read_merged(spark, firsts_path, earliest)
        write_table(count_by(firsts.withColumn("anio", F.year("joined")), [*by, "anio"], "member_id", count_name), output_path)

    writer = rows.select(*by, "member_id", "joined").writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()

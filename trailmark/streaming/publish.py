"""Replay a typed event table as a message feed, continuously.

The typed table (for example the output of the ingestion stream) is read
as a stream; each micro-batch is encoded as JSON envelopes, ordered by
publish time and written as partition ``batch_id`` of the output folder,
which a replayed batch replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.operators.publish import to_messages
from trailmark.schemas import EventKind
from trailmark.streaming.sources import read_table_stream, triggered


def start_publish_stream(spark: SparkSession, events_path: str, kind: EventKind, out_path: str,
                         checkpoint: str, *, available_now: bool = True, processing_time: str | None = None,
                         max_files_per_trigger: int | None = None):
    """Start re-encoding a typed event table as envelopes; returns the ``StreamingQuery``.

    The table is the date-partitioned layout the ingestion writes, so its
    schema includes the ``event_date`` partition column.
    """
    typed = read_table_stream(spark, events_path, f"{kind.ddl()}, event_date DATE", max_files_per_trigger,
                              folder=True)

    def each(batch: DataFrame, batch_id: int) -> None:
        (to_messages(batch, kind).withColumn("batch_id", F.lit(batch_id).cast("long"))
         .sortWithinPartitions("publish_time", "message_id")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(out_path))

    writer = typed.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return triggered(writer, available_now, processing_time).start()

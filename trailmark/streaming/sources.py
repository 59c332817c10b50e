"""Message feeds read as Structured Streaming sources.

On a cluster the feeds come from a broker; here and in backfills they are
Parquet folders of envelopes.  The file source is given a glob, so a path
may name a folder of files or a single file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.schemas import ENVELOPE_SCHEMA


def as_glob(path: str) -> str:
    """A glob that matches exactly ``path`` (the file source then accepts files as well as folders)."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None, arrival: bool = False) -> DataFrame:
    """Envelopes ``(message_id, publish_time, value)`` of a feed as a stream, with the column ``arrival`` if the feed has it."""
    reader = spark.readStream.schema(f"{ENVELOPE_SCHEMA}, arrival DOUBLE" if arrival else ENVELOPE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(as_glob(path))


def order_files(spark: SparkSession, path: str) -> None:
    """Give a folder's part files modification times in the order of their numbers, the order in which streams read them."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    files = [f for f in fs.listStatus(folder) if f.getPath().getName().startswith("part-")]
    files.sort(key=lambda f: int(f.getPath().getName().split("-")[1]))
    first = max((f.getModificationTime() for f in files), default=0) // 1000 * 1000
    for k, f in enumerate(files):
        fs.setTimes(f.getPath(), first + 1000 * k, -1)
        if fs.getFileStatus(f.getPath()).getModificationTime() != first + 1000 * k:
            raise RuntimeError(f"{path}: this file system doesn't keep modification times")


def read_table_stream(spark: SparkSession, path: str, schema: str,
                      max_files_per_trigger: int | None = None, folder: bool = False) -> DataFrame:
    """Any Parquet table as a stream, with an explicit schema.

    ``folder`` reads a (possibly partitioned) folder by its own path, so
    partition columns are discovered under it.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path if folder else as_glob(path))


def kafka_envelopes(records: DataFrame) -> DataFrame:
    """Kafka records as envelopes: the record's topic, partition and offset name the message.

    A record re-read after a consumer restart keeps its offset, so it stays
    one message; the record timestamp is the publish time.
    """
    message_id = F.concat_ws(":", F.col("topic"), F.col("partition").cast("string"), F.col("offset").cast("string"))
    return records.select(message_id.alias("message_id"), F.col("timestamp").alias("publish_time"), "value")


def read_kafka_feed(spark: SparkSession, servers: str, topic: str, options: dict[str, str] | None = None) -> DataFrame:
    """A feed from a Kafka topic as a stream of envelopes.

    Needs the Spark Kafka connector on the cluster's classpath; it is not
    installed in this repository's test environment, so this path is
    untested here.  All streaming operators take the resulting envelopes
    exactly as they take the file-based ones.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", "earliest"))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return kafka_envelopes(reader.load())


def triggered(writer, available_now: bool, processing_time: str | None):
    """Run every ``processing_time``; else once over what is there, or without a pause."""
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer.trigger(availableNow=True) if available_now else writer

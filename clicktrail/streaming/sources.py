"""Stream and batch readers for the click topic and for folders standing in for it.

The broker is read with Spark's Kafka source; the connector package
``spark-sql-kafka-0-10`` matching the cluster's Spark and Scala versions must be
on the classpath.  A folder of Parquet files with the Kafka record shape (for
example a landed copy of the topic) can be streamed in its place, and so can a
folder of JSON Lines history files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktrail.schema import ENVELOPE_SCHEMA
from clicktrail.sources.history import file_lines

DEFAULT_SERVERS = "localhost:9092"
DEFAULT_TOPIC = "clickstream"


def kafka_options(
    servers: str = DEFAULT_SERVERS,
    topic: str = DEFAULT_TOPIC,
    starting_offsets: str = "latest",
    ending_offsets: str | None = None,
    extra: dict[str, str] | None = None,
) -> dict[str, str]:
    """Options of the Kafka source for one topic."""
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
    }
    if ending_offsets is not None:
        opts["endingOffsets"] = ending_offsets
    opts.update(extra or {})
    return opts


def kafka_stream(spark: SparkSession, servers: str = DEFAULT_SERVERS, topic: str = DEFAULT_TOPIC,
                 starting_offsets: str = "latest", max_offsets_per_trigger: int | None = None,
                 min_partitions: int | None = None) -> DataFrame:
    """The topic as a stream of records in the Kafka source shape.

    ``max_offsets_per_trigger`` bounds a micro-batch; ``min_partitions`` splits
    the offset ranges of a batch over more tasks than the topic has partitions,
    so JSON decoding is spread without a shuffle.
    """
    extra = {}
    if max_offsets_per_trigger:
        extra["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if min_partitions:
        extra["minPartitions"] = str(min_partitions)
    return spark.readStream.format("kafka").options(**kafka_options(servers, topic, starting_offsets, extra=extra)).load()


def kafka_replay(spark: SparkSession, servers: str = DEFAULT_SERVERS, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Every record currently in the topic, earliest to latest offset, as a bounded batch."""
    return spark.read.format("kafka").options(**kafka_options(servers, topic, "earliest", "latest")).load()


def publish(messages: DataFrame, servers: str = DEFAULT_SERVERS, topic: str = DEFAULT_TOPIC) -> None:
    """Write ``key``/``value`` rows to the topic (batch)."""
    messages.select("key", "value").write.format("kafka").option("kafka.bootstrap.servers", servers).option(
        "topic", topic
    ).save()


def publish_stream(messages: DataFrame, checkpoint: str, servers: str = DEFAULT_SERVERS,
                   topic: str = DEFAULT_TOPIC, trigger: dict | None = None):
    """Continuously write ``key``/``value`` rows of a stream to the topic."""
    writer = (
        messages.select("key", "value").writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def record_folder_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                         max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Stream Parquet files of broker records (Kafka source shape) as they appear in ``folder``.

    ``max_bytes_per_trigger`` bounds a micro-batch by the size of its files (one file at least), so
    that a backlog of many small files is not read in as many micro-batches.  Give one bound only.
    """
    reader = spark.readStream.schema(ENVELOPE_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(folder)


def history_file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of new JSON Lines files under ``folder``, oldest modification first.

    Columns are those of ``sources.history.file_lines``; number the lines of a
    micro-batch with ``number_lines``.  The file source remembers every file it
    has read in its checkpoint, so a file is never read twice.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return file_lines(reader, folder)


__all__ = [
    "kafka_options",
    "kafka_stream",
    "kafka_replay",
    "publish",
    "publish_stream",
    "record_folder_stream",
    "history_file_stream",
]

"""The transaction topic: publishing messages and subscribing to them.

Messages are unkeyed UTF-8 JSON objects. The transport is a parameter:
``kafka`` (needs the Spark Kafka connector on the classpath and
``kafka.bootstrap.servers`` in ``options``) or a Parquet folder laid out
like a Kafka record (``partition, offset, timestamp, timestampType, topic,
key, value``), which stands in for the topic where no broker is available.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from cardrisk.functions.records import TOPIC_SCHEMA

TOPIC_NAME = "transactions"
#: File bytes that one micro-batch reads at most, unless a number of files is given.
BYTES_PER_TRIGGER = 64 << 30


def as_messages(df: DataFrame) -> DataFrame:
    """One unkeyed message per row: ``key`` null, ``value`` the row as JSON bytes.

    Every column becomes a key of the object; nulls are written as JSON null.
    """
    value = F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})
    return df.select(F.lit(None).cast("binary").alias("key"), value.cast("binary").alias("value"))


def publish(df: DataFrame, target: str, fmt: str = "parquet", topic: str = TOPIC_NAME,
            options: dict | None = None) -> None:
    """Publish every row of ``df`` as a message.

    With ``fmt="kafka"`` ``target`` is ignored and the topic is ``topic``;
    otherwise the messages are appended to the folder ``target`` with a
    topic column, so the folder can be read back like the topic.
    """
    messages = as_messages(df)
    if fmt == "kafka":
        (messages.write.format("kafka").options(**(options or {})).option("topic", topic).save())
        return
    spark = df.sparkSession
    enveloped = with_envelope(messages, topic, published_offsets(spark, target, fmt))
    enveloped.write.mode("append").format(fmt).options(**(options or {})).save(target)


def published_offsets(spark: SparkSession, target: str, fmt: str = "parquet") -> DataFrame | None:
    """Highest offset per partition already in a topic folder, or None for a new folder."""
    try:
        existing = spark.read.format(fmt).load(target)
    except AnalysisException:
        return None
    return existing.groupBy("partition").agg(F.max("offset").alias("_last"))


def with_envelope(messages: DataFrame, topic: str, last: DataFrame | None) -> DataFrame:
    """Give folder-published messages the envelope a broker would: partition, offset, timestamp.

    The partition is the writing task; offsets run contiguously within it,
    after the highest offset that partition already holds (``last``, one row
    per partition, broadcast). The timestamp is the create time.
    """
    pid = F.spark_partition_id()
    position = F.monotonically_increasing_id() - pid.cast("long") * F.lit(1 << 33)
    numbered = messages.select(pid.alias("partition"), position.alias("_pos"), "key", "value")
    if last is not None:
        numbered = (numbered.join(F.broadcast(last), "partition", "left")
                    .withColumn("_pos", F.col("_pos") + F.coalesce(F.col("_last") + 1, F.lit(0))))
    return numbered.select("partition", F.col("_pos").alias("offset"),
                           F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
                           F.lit(topic).alias("topic"), "key", "value")


def publish_stream(stream: DataFrame, target: str, checkpoint: str, fmt: str = "parquet",
                   topic: str = TOPIC_NAME, options: dict | None = None, trigger: dict | None = None):
    """Publish every row arriving on ``stream`` as a message; returns the running query.

    With ``fmt="kafka"`` delivery is at least once (Kafka's sink may repeat a
    batch after a failure). In a folder, offsets follow from the batch and the
    row's place in it, so a repeated batch gives copies at the same positions,
    which readers of the topic count once. One stream may write to a folder.
    """
    messages = as_messages(stream)
    trigger = trigger or {"availableNow": True}
    if fmt == "kafka":
        return (messages.withColumn("topic", F.lit(topic)).writeStream.format(fmt).options(**(options or {}))
                .option("checkpointLocation", checkpoint).trigger(**trigger).start())

    def append(batch: DataFrame, batch_id: int) -> None:
        placed = with_envelope(batch, topic, None).withColumn(
            "offset", F.col("offset") + F.lit((batch_id + 1) << 33))
        placed.write.mode("append").format(fmt).options(**(options or {})).save(target)

    return (messages.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
            .trigger(**trigger).start())


def read_messages(spark: SparkSession, target: str, fmt: str = "parquet") -> DataFrame:
    """Published messages read back from a folder: ``key`` and ``value`` as text."""
    return (spark.read.format(fmt).load(target)
            .select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")))


def topic_stream(spark: SparkSession, location: str, fmt: str = "parquet",
                 options: dict | None = None, starting: str = "earliest",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to the topic as a stream of Kafka-shaped records.

    For ``kafka``, ``location`` is the topic name and ``options`` must hold
    the bootstrap servers. For a folder, new files that appear are new records.
    """
    if fmt == "kafka":
        reader = (spark.readStream.format("kafka").options(**(options or {}))
                  .option("subscribe", location).option("startingOffsets", starting))
        return reader.load()
    reader = spark.readStream.format(fmt).schema(TOPIC_SCHEMA).options(**(options or {}))
    return _paced(reader, max_files_per_trigger).load(location)


def _paced(reader: DataStreamReader, max_files: int | None) -> DataStreamReader:
    """Limit what one micro-batch reads, so a large backlog is worked off in steps."""
    if max_files:
        return reader.option("maxFilesPerTrigger", max_files)
    return reader.option("maxBytesPerTrigger", BYTES_PER_TRIGGER)


def table_files(folder: str, name: str) -> str:
    """A path that streams the table ``name`` whether it is one file or a folder of files.

    A stream lists the files inside what its path matches; written as a pattern,
    the path may also match the table's only file itself.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def table_stream(spark: SparkSession, folder: str, name: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` (``<name>.parquet``) in ``folder``."""
    return _paced(spark.readStream.schema(schema), max_files_per_trigger).parquet(table_files(folder, name))

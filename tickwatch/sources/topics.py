"""Topics: a broker through Spark's Kafka connector, or a Parquet folder.

A topic folder holds envelope rows (key, value, topic, partition, offset,
timestamp, timestampType) exactly as the Kafka source returns them, so the
same decoding runs on either. The Kafka connector is optional; the option
builders below are what a deployment passes to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.operators.publish import encode_alert_records
from tickwatch.operators.sequence import number_rows, offset_bucket
from tickwatch.schemas import ENVELOPE
from tickwatch.session import stage

ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """A topic folder (or one Parquet file of envelopes) as a batch table."""
    return spark.read.schema(ENVELOPE).parquet(path)


def read_topic_stream(spark: SparkSession, path: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A topic folder as a stream, from its earliest file.

    ``max_files_per_trigger`` bounds each micro-batch, which also bounds how
    many rows a stateful operator gathers per key and batch.
    """
    reader = spark.readStream.schema(ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def kafka_source_options(bootstrap_servers: str, topics: str | list[str],
                         max_offsets_per_trigger: int | None = None) -> dict[str, str]:
    """Options for ``readStream.format("kafka")``: subscribe from the earliest offset."""
    if not isinstance(topics, str):
        topics = ",".join(topics)
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topics,
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topics: str | list[str],
                      max_offsets_per_trigger: int = 1_000_000) -> DataFrame:
    """A broker's topics as a stream with the columns of a topic folder.

    The limit bounds each micro-batch, the first one over a backlog included.
    """
    options = kafka_source_options(bootstrap_servers, topics, max_offsets_per_trigger)
    return spark.readStream.format("kafka").options(**options).load().select(*ENVELOPE_COLUMNS)


def bounded_latency_producer_options(bootstrap_servers: str,
                                     delivery_timeout_ms: int = 1500,
                                     request_timeout_ms: int = 1000,
                                     retries: int = 5,
                                     linger_ms: int = 5,
                                     batch_size: int = 32 * 1024,
                                     compression: str = "lz4") -> dict[str, str]:
    """Producer settings for ``writeStream.format("kafka")`` that trade completeness for latency.

    All replicas acknowledge, records are compressed and batched briefly, and
    a record that cannot be delivered within the deadline fails instead of
    waiting. Retries back off between 60 and 300 ms. The deadline must cover
    linger plus one request, as the client requires.
    """
    if delivery_timeout_ms < linger_ms + request_timeout_ms:
        raise ValueError("delivery timeout must be at least linger + request timeout")
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "kafka.acks": "all",
        "kafka.compression.type": compression,
        "kafka.linger.ms": str(linger_ms),
        "kafka.batch.size": str(batch_size),
        "kafka.max.in.flight.requests.per.connection": "5",
        "kafka.request.timeout.ms": str(request_timeout_ms),
        "kafka.delivery.timeout.ms": str(delivery_timeout_ms),
        "kafka.retries": str(retries),
        "kafka.retry.backoff.ms": "60",
        "kafka.retry.backoff.max.ms": "300",
    }


def to_records(df: DataFrame, topic: str | Column, key: Column, value: Column,
               partition: Column | None = None) -> DataFrame:
    """Shape rows as producer records: key and value as bytes, topic, optional partition."""
    topic_col = F.lit(topic) if isinstance(topic, str) else topic
    cols = [key.cast("binary").alias("key"), value.cast("binary").alias("value"),
            topic_col.alias("topic")]
    cols.append((partition if partition is not None else F.lit(None)).cast("int").alias("partition"))
    return df.select(*cols, *[c for c in df.columns if c not in ("key", "value", "topic", "partition")])


def assign_offsets(records: DataFrame, order: list[str], bucket: Column) -> DataFrame:
    """Give records offsets as a broker would: dense from 0 per (topic, partition) in ``order``.

    Numbering is distributed (see :func:`number_rows`), so a partition that
    holds a hot market does not end up in one task.
    """
    numbered = number_rows(records, ["topic", "partition"], order, bucket, out="_n")
    return numbered.withColumn("offset", F.col("_n") - 1).drop("_n")


def write_topic_folder(records: DataFrame, path: str) -> None:
    """Append records to a topic folder, each partition's records in offset order.

    Range partitioning on (topic, partition, offset) splits a large topic
    partition across tasks while every file holds a contiguous, sorted range.
    """
    out = records.withColumn("timestamp", F.current_timestamp()).withColumn("timestampType", F.lit(0))
    (out.select(*ENVELOPE_COLUMNS)
        .repartitionByRange("topic", "partition", "offset")
        .sortWithinPartitions("topic", "partition", "offset")
        .write.mode("append").parquet(path))


def write_alerts(alerts: DataFrame, path: str, partitions: int = 4) -> None:
    """Publish alerts of a batch job to a topic folder, keyed by market and in order of their ticks."""
    # Numbering and sorting read the records several times; written once, they are not detected again.
    records = to_records(stage(encode_alert_records(alerts), "encoded-alerts"), "alerts", F.col("key"), F.col("value"),
                         F.pmod(F.hash("key"), F.lit(partitions)))
    write_topic_folder(assign_offsets(records, ["seq", "alert_type"], offset_bucket(F.col("seq"))), path)

"""Streaming pipelines over topic folders and landed files.

Every pipeline is a function that starts a query against explicit input,
output and checkpoint paths and returns the ``StreamingQuery``; the query
resumes from its checkpoint after a stop. The ``*_job`` functions run one
pipeline to completion over a table folder (``trigger(availableNow=True)``)
into fresh paths under the work root and return the output read back.

Sinks that must not repeat rows on a retried micro-batch write through
``foreachBatch`` into a folder named by the batch id, overwriting it, so a
replayed batch replaces its own output.
"""

from __future__ import annotations

import threading
import time
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwatch.config import DEFAULT, DetectorConfig
from tickwatch.functions.time import event_time
from tickwatch.operators import decode, detect, notify, publish
from tickwatch.operators.delivery import delivery_counts
from tickwatch.operators.lookup import lookup_join, partition_routing
from tickwatch.session import few_listing_tasks, fresh_path, ship_library
from tickwatch.sources import archive
from tickwatch.sources.files import move, path_exists
from tickwatch.sources.frames import PART, number_lines, read_landed_frames_stream
from tickwatch.sources.tables import read_table
from tickwatch.sources.tables import table_stream_path as table_path
from tickwatch.sources.topics import read_topic, read_topic_stream, write_alerts
from tickwatch.streaming.detect import detect_stream, price_stream

BATCH = "batch_id"


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")


def _per_batch(out: str, writers: Callable[[DataFrame, int], dict[str, DataFrame]],
               folders: dict[str, str] | None = None):
    """A foreachBatch function writing each named output to ``out/<name>/batch_id=<id>``.

    ``folders`` names the column by whose values an output is split into folders.

    Writers may cache the batch or an output that several outputs share;
    both are released once the batch is written, so a long-running stream
    does not pile up cached micro-batches.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        outputs = writers(batch, batch_id)
        try:
            for name, df in outputs.items():
                by = [folders[name]] if folders and name in folders else []
                df.write.mode("overwrite").partitionBy(*by).parquet(f"{out}/{name}/{BATCH}={batch_id}")
        finally:
            for df in outputs.values():
                df.unpersist()
            batch.unpersist()

    return write


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Rows written by :func:`_per_batch` for one output, with their batch id."""
    reader = spark.read.option("basePath", path)
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(path)


# ---- decode ---------------------------------------------------------------------

def start_decode_ticks(records: DataFrame, out: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Split tick records into valid ticks (``out/ticks``) and rejects (``out/rejects``)."""
    classified = decode.classify_tick_records(records)

    def outputs(batch: DataFrame, _batch_id: int) -> dict[str, DataFrame]:
        batch = batch.persist()
        return {"ticks": batch.filter(F.col("reason").isNull()).select(*decode.TICK_OUT),
                "rejects": batch.filter(F.col("reason").isNotNull())
                .select("partition", "offset", "value", "reason")}

    return (classified.writeStream.foreachBatch(_per_batch(out, outputs))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def stream_decode_ticks_job(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                            out: str | None = None) -> DataFrame:
    out = out or fresh_path(spark, "decoded")
    records = read_topic_stream(spark, table_path(folder, "tick_topic"), max_files_per_trigger)
    run_to_end(start_decode_ticks(records, out, f"{out}/_checkpoint"))
    return read_batches(spark, f"{out}/ticks").select(*decode.TICK_OUT)


# ---- detection ------------------------------------------------------------------

def start_quarantine(classified: DataFrame, out: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Keep the records that cannot be scored, with their reason, in ``out/quarantine``."""
    rejects = classified.filter(F.col("reason").isNotNull()).select("partition", "offset", "value", "reason")
    return (rejects.writeStream.format("parquet").option("path", f"{out}/quarantine")
            .option("checkpointLocation", f"{checkpoint}/quarantine").trigger(**trigger).start())


def alert_records(alerts: DataFrame, ts_format: str) -> DataFrame:
    """Streamed alerts as records of the topic ``alerts``, keyed by market."""
    return alerts.select(F.col("code").cast("binary").alias("key"),
                         publish.alert_value(ts_format).cast("binary").alias("value"),
                         F.lit("alerts").alias("topic"),
                         # A folder has no broker to assign offsets. The tick's partition and
                         # offset, with the kind of alert, are unique and keep the order.
                         F.col("partition").cast("int").alias("partition"),
                         (F.col("seq") * 2 + (F.col("alert_type") == "price").cast("long")).alias("offset"),
                         F.current_timestamp().alias("timestamp"),
                         F.lit(0).alias("timestampType"))


def start_detect_to_alert_topic(records: DataFrame, out: str, checkpoint: str,
                                cfg: DetectorConfig = DEFAULT, ts_format: str = "iso",
                                trigger: dict | None = None,
                                kafka: dict[str, str] | None = None,
                                initial: DataFrame | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Score tick records continuously and publish alerts to ``out/alerts`` (a topic folder).

    ``initial`` is the state to begin with, see :func:`detect_stream`.

    With ``kafka``, the options of Spark's Kafka sink, alerts go to the broker's ``alerts`` topic instead.
    Invalid records go to ``out/quarantine`` and never reach the detector.
    Returns the detector query and the quarantine query.
    """
    trig = trigger or {"availableNow": True}
    classified = decode.classify_tick_records(records)
    q_rej = start_quarantine(classified, out, checkpoint, trig)
    ticks = classified.filter(F.col("reason").isNull()).select(*decode.TICK_OUT)
    alerts = detect_stream(ticks, cfg, initial).withColumn("timestamp", event_time(F.col("ts_s")))
    encoded = alert_records(alerts, ts_format)
    if kafka:
        sink = encoded.select("key", "value", "topic").writeStream.format("kafka").options(**kafka)
    else:
        sink = encoded.writeStream.format("parquet").option("path", f"{out}/alerts")
    q_det = (sink.option("checkpointLocation", f"{checkpoint}/detector").outputMode("append")
             .trigger(**trig).start())
    return q_det, q_rej


def read_published_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Alerts read back from a topic folder, de-duplicated by (code, seq, alert_type).

    Their time may be ISO text or epoch seconds.
    """
    recs = read_topic(spark, path)
    v = F.from_json(F.col("value").cast("string"),
                    "code string, seq bigint, alert_type string, rate double, trade_price double, "
                    "trade_volume double, raw_timestamp bigint, timestamp string")
    return (recs.select(v.alias("a")).select("a.*")
            .withColumn("timestamp", F.coalesce(event_time(F.col("timestamp").try_cast("bigint")),
                                                F.col("timestamp").try_cast("timestamp")))
            .dropDuplicates(["code", "seq", "alert_type"])
            .select("code", "seq", "alert_type", "rate", "trade_price", "trade_volume",
                    "raw_timestamp", "timestamp"))


def stream_detect_to_alert_topic_job(spark: SparkSession, folder: str,
                                     max_files_per_trigger: int | None = None,
                                     out: str | None = None) -> DataFrame:
    out = out or fresh_path(spark, "stream-detect")
    records = read_topic_stream(spark, table_path(folder, "tick_topic"), max_files_per_trigger)
    for q in start_detect_to_alert_topic(records, out, f"{out}/_checkpoint"):
        run_to_end(q)
    return read_published_alerts(spark, f"{out}/alerts")


def _kept(spark: SparkSession, path: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The table at ``path``; a first run, or one after a run that broke off, makes and writes it."""
    if not path_exists(spark, f"{path}/_SUCCESS"):
        make().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def backfill_then_stream(spark: SparkSession, folder: str, handover: dict[int, int] | None = None,
                         max_files_per_trigger: int | None = None, out: str | None = None) -> DataFrame:
    """Score the stored history in one batch, then go on with the stream from the state it left.

    ``handover`` gives the last offset of history for each partition, by default
    half of its highest one; a partition that is not in it has no history. The
    choice, the history's ticks and the state are written to ``out`` once, so a
    later call goes on with the stream from its checkpoint. ``phase`` says which
    part raised an alert.
    """
    out = out or fresh_path(spark, "backfill")
    topic = read_topic(spark, f"{folder.rstrip('/')}/tick_topic.parquet")

    def last_offsets() -> DataFrame:
        if handover is not None:
            return spark.createDataFrame(list(handover.items()), "partition int, history_end long")
        return topic.groupBy("partition").agg(F.floor(F.max("offset") / 2).alias("history_end"))

    ends = _kept(spark, f"{out}/handover", last_offsets)
    end = F.coalesce("history_end", F.lit(-1))
    ticks = _kept(spark, f"{out}/history", lambda: decode.decode_tick_records(
        lookup_join(topic, ends, "partition").filter(F.col("offset") <= end).drop("history_end")))

    def found() -> DataFrame:
        return _kept(spark, f"{out}/history-found", lambda: detect.detect_alerts(ticks))

    if not path_exists(spark, f"{out}/history-alerts/_SUCCESS"):
        # Written as a whole under another name first: appending after a run that broke off would repeat alerts.
        written = fresh_path(spark, "history-alerts")
        write_alerts(found(), written)
        move(spark, written, f"{out}/history-alerts")
    state = _kept(spark, f"{out}/state", lambda: detect.detector_state(ticks, alerts=found()).join(
        ticks.groupBy("code").agg(F.max("seq").alias("last_seq")), "code"))
    records = read_topic_stream(spark, table_path(folder, "tick_topic"), max_files_per_trigger)
    later = lookup_join(records, ends, "partition").filter(F.col("offset") > end).drop("history_end")
    for q in start_detect_to_alert_topic(later, out, f"{out}/_checkpoint", initial=state):
        run_to_end(q)
    parts = [read_published_alerts(spark, f"{out}/{path}").withColumn("phase", F.lit(phase))
             for path, phase in (("history-alerts", "history"), ("alerts", "stream"))]
    return parts[0].unionByName(parts[1])


# ---- delivery counts --------------------------------------------------------------

TOPIC_TABLES = ("raw_topic", "tick_topic", "alert_topic")


def start_delivery_counts(streams: list[DataFrame], out: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Running records per topic; each micro-batch writes the counts that changed."""
    union = streams[0].select("topic")
    for s in streams[1:]:
        union = union.unionByName(s.select("topic"))
    counts = union.groupBy("topic").agg(F.count(F.lit(1)).alias("delivered"))

    def outputs(batch: DataFrame, _batch_id: int) -> dict[str, DataFrame]:
        return {"counts": batch}

    return (counts.writeStream.outputMode("update").foreachBatch(_per_batch(out, outputs))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def latest_counts(spark: SparkSession, path: str) -> DataFrame:
    """The last emitted count per topic."""
    rows = read_batches(spark, path)
    return (rows.groupBy("topic").agg(F.max_by("delivered", BATCH).alias("delivered"))
            .select("topic", F.col("delivered").cast("long")))


def stream_delivery_counts_job(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                               out: str | None = None) -> DataFrame:
    out = out or fresh_path(spark, "delivery-counts")
    streams = [read_topic_stream(spark, table_path(folder, t), max_files_per_trigger) for t in TOPIC_TABLES]
    run_to_end(start_delivery_counts(streams, out, f"{out}/_checkpoint"))
    return latest_counts(spark, f"{out}/counts")


# ---- notifications -----------------------------------------------------------------

def start_notify_alerts(records: DataFrame, out: str, checkpoint: str, sender: notify.Sender,
                        zone: str = "UTC", timeout_s: float = 5.0,
                        trigger: dict | None = None) -> StreamingQuery:
    """One notification per usable alert record; undecodable records go to ``out/rejects``.

    Each batch first writes its notifications, then delivers them and records
    in ``out/outcomes`` which arrived. Messages that failed are sent again
    with the next batch and when the query is started again.
    """
    ship_library(records.sparkSession)
    outcomes = f"{out}/outcomes"
    notify.deliver(notify.undelivered(records.sparkSession, outcomes), sender, outcomes, timeout_s)

    def outputs(batch: DataFrame, _batch_id: int) -> dict[str, DataFrame]:
        batch = batch.persist()
        usable = decode.decode_alert_records(batch)
        rendered = notify.render_notifications(usable, zone).select(
            "topic", "partition", "offset", "code", "alert_type", "text", "username", "icon_emoji", "payload")
        rejects = batch.join(usable.select("topic", "partition", "offset"),
                             ["topic", "partition", "offset"], "left_anti")
        return {"notifications": rendered, "rejects": rejects}

    def handle(batch: DataFrame, batch_id: int) -> None:
        _per_batch(out, outputs)(batch, batch_id)
        sent = batch.sparkSession.read.parquet(f"{out}/notifications/{BATCH}={batch_id}")
        failed = notify.undelivered(batch.sparkSession, outcomes)
        notify.deliver(sent.select(*failed.columns).union(failed), sender, outcomes, timeout_s)

    return (records.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def stream_notify_alerts_job(spark: SparkSession, folder: str, sender: notify.Sender | None = None,
                             out: str | None = None) -> DataFrame:
    out = out or fresh_path(spark, "notify")
    records = read_topic_stream(spark, table_path(folder, "alert_topic"))
    run_to_end(start_notify_alerts(records, out, f"{out}/_checkpoint",
                                   sender or notify.FileOutbox(f"{out}/outbox")))
    return read_batches(spark, f"{out}/notifications").select(
        "topic", "partition", "offset", "code", "alert_type", "text", "username", "icon_emoji")


# ---- archive -------------------------------------------------------------------------

# Seconds between two flushes of the archive.
FLUSH_EVERY_S = 61.0


def flush_archive(records: DataFrame, out: str, checkpoint: str) -> None:
    """Archive the records that arrived since the last flush; without any, nothing is written.

    All files of a flush carry one stamp, the clock as yyyyMMdd_HHmmss in UTC.
    """
    stamp = datetime.now(timezone.utc).strftime("%Y%m%d_%H%M%S")
    lines = archive.archive_lines(records.filter(F.col("value").isNotNull()).withColumn("stamp", F.lit(stamp)))
    run_to_end(lines.writeStream.format("text").option("path", out).option("checkpointLocation", checkpoint)
               .partitionBy("stamp", "code").trigger(availableNow=True).start())


def keep_archive(records: DataFrame, out: str, checkpoint: str, stopped: threading.Event,
                 every_s: float = FLUSH_EVERY_S) -> None:
    """Flush the archive every ``every_s`` seconds until ``stopped`` is set, then once more.

    The pause begins when a flush has ended, so flushes never come closer
    together. A new call with the same checkpoint goes on where this one ended.
    """
    while not stopped.wait(every_s):
        flush_archive(records, out, checkpoint)
    flush_archive(records, out, checkpoint)


def archive_raw_topic_job(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                          out: str | None = None) -> DataFrame:
    out = out or fresh_path(spark, "raw-archive")
    records = read_topic_stream(spark, table_path(folder, "raw_topic"), max_files_per_trigger)
    flush_archive(records, f"{out}/files", f"{out}/_checkpoint")
    return archive.read_archive(spark, f"{out}/files")


# ---- ingest ----------------------------------------------------------------------------

def start_ingest(frames: DataFrame, symbol_map: DataFrame, out: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Route frames into raw and compact records; unusable frames to a quarantine.

    ``frames`` is a stream of landed lines, or of payloads alone.

    Per batch: ``out/records`` (one row per record, a folder for each topic),
    ``out/quarantine`` (payload and reason) and ``out/counts`` (records per
    topic in the batch).
    """
    landed = PART in frames.columns
    if not landed:
        frames = frames.select(F.lit(None).cast("string").alias("landed_file"), "payload")
    # Both outputs of a batch take their frames from one parse.
    flagged = decode.flag_frames(frames.withColumn("line_no", F.lit(None).cast("int")), keep=(PART,) if landed else ())

    def outputs(batch: DataFrame, _batch_id: int) -> dict[str, DataFrame]:
        batch = batch.persist()
        lines = number_lines(batch) if landed else batch
        routed = partition_routing(decode.routable_frames(lines), symbol_map)
        return {"records": publish.fan_out(routed), "quarantine": decode.unusable_frames(lines)}

    def handle(batch: DataFrame, batch_id: int) -> None:
        _per_batch(out, outputs, {"records": "topic"})(batch, batch_id)
        # The topic is the folder's name, so counting reads no record.
        written = batch.sparkSession.read.schema("topic string").parquet(f"{out}/records/{BATCH}={batch_id}")
        delivery_counts(written).write.mode("overwrite").parquet(f"{out}/counts/{BATCH}={batch_id}")

    return (flagged.writeStream.foreachBatch(handle)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def ingest_landed_frames(spark: SparkSession, landed: str, symbol_map: DataFrame,
                         out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run :func:`start_ingest` over a folder of landed files to the end; return the records."""
    out = out or fresh_path(spark, "ingest")
    frames = read_landed_frames_stream(spark, landed, max_files_per_trigger=max_files_per_trigger)
    with few_listing_tasks(spark):
        run_to_end(start_ingest(frames, symbol_map, out, f"{out}/_checkpoint"))
    return read_batches(spark, f"{out}/records").select(
        "landed_file", "line_no", "topic", "key", "partition", "value", "trade_price", "trade_volume",
        "raw_timestamp", "ts_seconds")


def restore_topics_from_archive(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                                out: str | None = None) -> DataFrame:
    """Archive the raw topic as JSON-lines files, then publish both topics again from these files alone.

    Lines carry no key or offset, so every column comes from the line. The
    files are a stream with a checkpoint: each line is published once, also if
    the job is stopped and called again with the same ``out``. An archive that is
    already there is not written again.
    """
    out = out or fresh_path(spark, "restored")
    if not path_exists(spark, f"{out}/archive"):
        whole = f"{out}/archiving"
        archive.write_json_files(read_table(spark, folder, "raw_topic"), whole)
        move(spark, whole, f"{out}/archive")
    lines = archive.read_json_files_stream(spark, f"{out}/archive", max_files_per_trigger)
    run_to_end(start_ingest(lines, read_table(spark, folder, "symbol_partitions"), out, f"{out}/_checkpoint"))
    return read_batches(spark, f"{out}/records").select(
        "topic", "key", "partition", "value", "trade_price", "trade_volume", "raw_timestamp")


# ---- the price rule alone ----------------------------------------------------------------

def start_price_alerts(records: DataFrame, out: str, checkpoint: str, cfg: DetectorConfig = DEFAULT,
                       trigger: dict | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Publish price alerts to ``out/alerts``; invalid records go to ``out/quarantine``.

    ``out/timings`` has one row for each micro-batch: its ticks, its alerts and
    the milliseconds it took. Returns the detector query and the quarantine query.
    """
    trig = trigger or {"availableNow": True}
    classified = decode.classify_tick_records(records)
    rejects = start_quarantine(classified, out, checkpoint, trig)
    scored = price_stream(classified.filter(F.col("reason").isNull()).select(*decode.TICK_OUT), cfg)

    def write(batch: DataFrame, batch_id: int) -> None:
        began = time.monotonic()
        batch = batch.persist()
        try:
            alerts = batch.filter("seq is not null").withColumn("timestamp", event_time(F.col("ts_s")))
            alert_records(alerts, "iso").write.mode("overwrite").parquet(f"{out}/alerts/{BATCH}={batch_id}")
            counts = batch.agg(F.coalesce(F.sum("ticks"), F.lit(0)).alias("ticks"), F.count("seq").alias("alerts"))
            (counts.withColumn("took_ms", F.lit(round((time.monotonic() - began) * 1000)))
             .write.mode("overwrite").parquet(f"{out}/timings/{BATCH}={batch_id}"))
        finally:
            batch.unpersist()

    detector = (scored.writeStream.foreachBatch(write).option("checkpointLocation", f"{checkpoint}/detector")
                .trigger(**trig).start())
    return detector, rejects


def stream_price_alerts_job(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                            out: str | None = None) -> DataFrame:
    out = out or fresh_path(spark, "stream-prices")
    records = read_topic_stream(spark, table_path(folder, "tick_topic"), max_files_per_trigger)
    for q in start_price_alerts(records, out, f"{out}/_checkpoint"):
        run_to_end(q)
    return read_published_alerts(spark, f"{out}/alerts")

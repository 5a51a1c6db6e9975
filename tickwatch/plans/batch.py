"""Batch jobs over the feed's tables.

Every job takes a SparkSession and the folder holding the tables
(``tick_topic``, ``raw_topic``, ``ticker_frames``, ``alert_topic``,
``symbol_partitions``, each as ``<name>.parquet``) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.config import DEFAULT, DEFAULT_SYMBOLS, DetectorConfig
from tickwatch.functions.time import epoch_seconds, event_time, flush_stamp, local_text
from tickwatch.operators import (
    candles,
    compare,
    decode,
    delivery,
    detect,
    incidents,
    lookup,
    notify,
    outcomes,
    publish,
    repair,
    rolling,
)
from tickwatch.operators.detect import Ordering
from tickwatch.operators.sequence import DEFAULT_OFFSET_BUCKET, number_sorted, offset_bucket
from tickwatch.session import fresh_path, stage
from tickwatch.sources import archive, history
from tickwatch.sources.files import path_exists
from tickwatch.sources.tables import read_table
from tickwatch.sources.topics import (
    assign_offsets,
    bounded_latency_producer_options,
    read_topic,
    to_records,
    write_alerts,
    write_topic_folder,
)


def tick_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_topic(spark, f"{folder.rstrip('/')}/tick_topic.parquet")


def valid_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Valid compact ticks of the tick topic."""
    return decode.decode_tick_records(tick_records(spark, folder))


def stored_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Valid ticks written once as a table, for jobs that read them more than once.

    Windows over a market need the number of ticks in each stretch of it as
    well as the ticks. Counting reads two columns of this table instead of
    parsing every record again.
    """
    return stage(valid_ticks(spark, folder), "ticks")


# ---- decoding ---------------------------------------------------------------

def decode_tick_records(spark: SparkSession, folder: str) -> DataFrame:
    return valid_ticks(spark, folder)


def tick_record_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return decode.tick_record_rejects(tick_records(spark, folder))


def frames_to_ticks(spark: SparkSession, folder: str) -> DataFrame:
    return decode.frames_to_ticks(read_table(spark, folder, "ticker_frames"))


def frame_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return decode.frame_rejects(read_table(spark, folder, "ticker_frames"))


def decode_raw_records(spark: SparkSession, folder: str) -> DataFrame:
    return decode.decode_raw_records(read_table(spark, folder, "raw_topic"))


def decode_alert_records(spark: SparkSession, folder: str) -> DataFrame:
    return decode.decode_alert_records(read_table(spark, folder, "alert_topic"))


def symbol_filter(spark: SparkSession, folder: str,
                  symbols: tuple[str, ...] = DEFAULT_SYMBOLS) -> DataFrame:
    """Ticks of subscribed markets only; the filter reaches the decoded rows before any shuffle."""
    return valid_ticks(spark, folder).filter(F.col("code").isin(list(symbols)))


# ---- rolling statistics -----------------------------------------------------

def sequence_ticks(spark: SparkSession, folder: str) -> DataFrame:
    return rolling.sequence_ticks(stored_ticks(spark, folder))


def warmup_progress(spark: SparkSession, folder: str) -> DataFrame:
    return rolling.warmup_progress(stored_ticks(spark, folder))


def trailing_price_mean(spark: SparkSession, folder: str) -> DataFrame:
    return rolling.trailing_price_mean(stored_ticks(spark, folder))


def trailing_volume_mean(spark: SparkSession, folder: str) -> DataFrame:
    return rolling.trailing_volume_mean(stored_ticks(spark, folder))


def trailing_values(spark: SparkSession, folder: str) -> DataFrame:
    return rolling.trailing_values(stored_ticks(spark, folder))


def trailing_volume_median_mad(spark: SparkSession, folder: str) -> DataFrame:
    return rolling.trailing_volume_median_mad(stored_ticks(spark, folder))


def rolling_modified_z(spark: SparkSession, folder: str) -> DataFrame:
    return rolling.rolling_modified_z(stored_ticks(spark, folder))


# ---- detectors ----------------------------------------------------------------

def detect_alerts(spark: SparkSession, folder: str, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    return detect.detect_alerts(stored_ticks(spark, folder), cfg)


def detect_alerts_with_config(spark: SparkSession, folder: str, window: int = 50,
                              z_threshold: float = 5.0, volume_ratio: float = 10.0,
                              price_threshold_pct: float = 1.5) -> DataFrame:
    cfg = DetectorConfig(window=window, z_threshold=z_threshold, volume_ratio=volume_ratio,
                         price_threshold_pct=price_threshold_pct)
    return detect.detect_alerts(stored_ticks(spark, folder), cfg)


def price_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return detect.price_alerts(stored_ticks(spark, folder))


def volume_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return detect.volume_alerts(stored_ticks(spark, folder))


def clean_volume_baseline(spark: SparkSession, folder: str) -> DataFrame:
    return detect.clean_volume_baseline(stored_ticks(spark, folder))


def detector_state(spark: SparkSession, folder: str) -> DataFrame:
    return detect.detector_state(stored_ticks(spark, folder))


def cluster_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return detect.cluster_sizes(stored_ticks(spark, folder))


def alert_outcomes(spark: SparkSession, folder: str, horizons_min: tuple[int, ...] = outcomes.HORIZONS_MIN) -> DataFrame:
    """Each alert with the market's price some minutes later; the ticks are decoded once."""
    ticks = stored_ticks(spark, folder)
    return outcomes.alert_outcomes(detect.detect_alerts(ticks), ticks, horizons_min)


def delivery_fault_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts that were missed, false or repeated because ticks arrived twice or out of order."""
    ticks = stored_ticks(spark, folder)
    once = ticks.dropDuplicates(repair.TICK_IDENTITY)
    traded = number_sorted(once, ["code"], ["raw_timestamp", "trade_price", "trade_volume"], out="seq")
    return compare.delivery_fault_alerts(detect.detect_alerts(ticks), detect.detect_alerts(traded))


# Thresholds to try: the modified z-score, the volume ratio and the percent of a price move.
BACKTEST_SETTINGS = ((3.5, 5.0, 1.0), (5.0, 10.0, 1.5), (5.0, 20.0, 2.5), (10.0, 20.0, 5.0))


def backtest_thresholds(spark: SparkSession, folder: str, quiet_s: float = 60,
                        settings: tuple[tuple[float, float, float], ...] = BACKTEST_SETTINGS) -> DataFrame:
    """How many alerts and incidents each setting (see ``BACKTEST_SETTINGS``) would have given per market."""
    configs = [DetectorConfig(z_threshold=z, volume_ratio=ratio, price_threshold_pct=pct) for z, ratio, pct in settings]
    return detect.backtest(stored_ticks(spark, folder), configs, round(quiet_s * 1000))


def minute_candles(spark: SparkSession, folder: str) -> DataFrame:
    return candles.minute_candles(decode.frames_to_ticks(read_table(spark, folder, "ticker_frames")))


def raw_topic_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts straight from raw frame records, each market in offset order."""
    ticks = decode.raw_records_as_ticks(read_table(spark, folder, "raw_topic"))
    return detect.detect_alerts(stage(ticks, "ticks"))


def replay_frames_to_alerts(spark: SparkSession, folder: str,
                            bucket_rows: int = DEFAULT_OFFSET_BUCKET) -> DataFrame:
    """Alerts rebuilt from landed frames.

    Files carry no offsets, so a market's frames are ordered by trade time,
    then price and volume, and their position stands for the offset. Windows
    run in buckets of ``bucket_rows`` ticks of a market.
    """
    ticks = number_sorted(decode.frames_to_ticks(read_table(spark, folder, "ticker_frames")), ["code"],
                          ["raw_timestamp", "trade_price", "trade_volume"], out="seq")
    return detect.detect_alerts(ticks, ordering=Ordering(bucket=lambda: offset_bucket(F.col("seq"), bucket_rows)))


# ---- routing, encoding and publishing ---------------------------------------

def partition_routing(spark: SparkSession, folder: str) -> DataFrame:
    frames = decode.frame_codes(read_table(spark, folder, "ticker_frames"))
    routed = lookup.partition_routing(frames.select("landed_file", "line_no", "code"),
                                      read_table(spark, folder, "symbol_partitions"))
    return routed.select("landed_file", "line_no", "code", "partition")


def tick_event_times(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    ticks = valid_ticks(spark, folder)
    secs = epoch_seconds(F.col("raw_timestamp"))
    return ticks.select("partition", "seq", secs.alias("epoch_s"), event_time(secs).alias("event_time"),
                        local_text(secs, zone).alias("local_text"))


def encode_tick_records(spark: SparkSession, folder: str) -> DataFrame:
    return publish.encode_tick_records(valid_ticks(spark, folder))


def encode_alert_records(spark: SparkSession, folder: str, ts_format: str = "iso") -> DataFrame:
    return publish.encode_alert_records(detect.detect_alerts(stored_ticks(spark, folder)), ts_format)


def write_tick_topic(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Valid ticks of mapped markets written to a topic folder, each market on its partition.

    Offsets are dense per partition in seq order. Returns the folder read back.
    """
    out = out or fresh_path(spark, "tick-topic")
    ticks = stored_ticks(spark, folder).drop("partition")
    routed = lookup.lookup_join(ticks, read_table(spark, folder, "symbol_partitions")
                                .select("code", F.col("partition").cast("int")), "code", "inner")
    records = to_records(routed, "ticks_compact", F.col("code"), publish.tick_value(routed),
                         F.col("partition")).select("key", "value", "topic", "partition", "seq", "code")
    records = assign_offsets(records, ["seq", "code"], offset_bucket(F.col("seq")))
    write_topic_folder(records, out)
    back = read_topic(spark, out)
    value = F.from_json(F.col("value").cast("string"), "code string, seq bigint")
    return back.select("partition", "offset", value["code"].alias("code"), value["seq"].alias("seq"),
                       F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def repair_tick_topic(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Publish the ticks that reached the raw topic but not the compact one, each once; returns them.

    ``out`` is a topic folder that continues the compact topic: its records are
    read as delivered, and new ones follow in each partition in order of trade
    time. A second run on the same folder therefore finds nothing to publish,
    also after a run that was stopped.
    """
    out = out or fresh_path(spark, "repaired-ticks")
    records = tick_records(spark, folder)
    if path_exists(spark, out):
        records = records.unionByName(read_topic(spark, out))
    missing = stage(repair.missing_ticks(decode.raw_records_as_ticks(read_table(spark, folder, "raw_topic")),
                                         decode.decode_tick_records(records),
                                         read_table(spark, folder, "symbol_partitions")), "missing-ticks")
    ends = records.groupBy("partition").agg(F.max("offset").alias("_end"))
    placed = number_sorted(missing, ["partition"], ["raw_timestamp", "raw_offset", "code"], out="_place")
    placed = (lookup.lookup_join(placed, ends, "partition", "left")
              .withColumn("offset", F.coalesce("_end", F.lit(-1)) + F.col("_place")))
    write_topic_folder(to_records(placed, "ticks_compact", F.col("code"), publish.compact_value(), F.col("partition")),
                       out)
    return missing


def bounded_latency_publish(spark: SparkSession, folder: str, out: str | None = None,
                            bootstrap_servers: str | None = None) -> DataFrame:
    """Publish landed frames to the raw topic and routable ticks to the compact topic.

    With ``bootstrap_servers`` the records go to Kafka with all-replica
    acknowledgement, lz4, bounded retries and a 1.5 s delivery deadline;
    records that miss it fail rather than delay the rest. Without a broker
    the same records go to topic folders. Returns the records written, read
    back from the folders.
    """
    frames = read_table(spark, folder, "ticker_frames")
    recs = routed_records(frames, read_table(spark, folder, "symbol_partitions"))
    if bootstrap_servers:
        opts = bounded_latency_producer_options(bootstrap_servers)
        (recs.select(F.col("key").cast("binary"), F.col("value").cast("binary"), "topic", "partition")
         .write.format("kafka").options(**opts).save())
        return recs
    out = out or fresh_path(spark, "published")
    recs = stage(recs, "routed-records")
    for topic in ("raw", "compact"):
        part = recs.filter(F.col("topic") == topic)
        part = part.withColumn("partition", F.coalesce(F.col("partition"), F.pmod(F.hash("key"), F.lit(16))))
        shaped = to_records(part, topic, F.col("key"), F.col("value"), F.col("partition"))
        # Buckets of up to 2^20 lines of one file rise with (file, line)
        # order, so even a single very large landed file spreads over tasks.
        bucket = F.struct(F.col("landed_file"), offset_bucket(F.col("line_no").cast("long")))
        shaped = assign_offsets(shaped, ["landed_file", "line_no"], bucket)
        write_topic_folder(shaped, f"{out}/{topic}")
    return read_topic(spark, f"{out}/*")


def routed_records(frames: DataFrame, symbol_map: DataFrame) -> DataFrame:
    """Raw and compact records of usable frames (see :func:`publish.fan_out`)."""
    routed = lookup.partition_routing(decode.routable_frames(decode.flag_frames(frames)), symbol_map)
    return publish.fan_out(routed)


# ---- delivery ------------------------------------------------------------------

TOPIC_TABLES = ("raw_topic", "tick_topic", "alert_topic")


def all_records(spark: SparkSession, folder: str) -> DataFrame:
    parts = [read_table(spark, folder, t).select("topic", "partition", "offset", "timestamp", "value")
             for t in TOPIC_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def delivery_counts(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.delivery_counts(all_records(spark, folder))


def delivery_milestones(spark: SparkSession, folder: str, every: int = 1000) -> DataFrame:
    return delivery.delivery_milestones(all_records(spark, folder), every)


# ---- published alerts ------------------------------------------------------------

def compare_detector_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return compare.compare_detector_alerts(decode_alert_records(spark, folder))


def alert_latency(spark: SparkSession, folder: str) -> DataFrame:
    records = read_table(spark, folder, "alert_topic").withColumn("broker_time", F.col("timestamp"))
    return compare.alert_latency(decode.decode_alert_records(records, keep=("broker_time",)))


def alert_incidents(spark: SparkSession, folder: str, quiet_s: float = 60) -> DataFrame:
    return incidents.alert_incidents(decode_alert_records(spark, folder), round(quiet_s * 1000))


def market_wide_alerts(spark: SparkSession, folder: str, reach_s: float = 60) -> DataFrame:
    return incidents.market_wide_alerts(decode_alert_records(spark, folder), round(reach_s * 1000))


def render_notifications(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    rendered = notify.render_notifications(decode_alert_records(spark, folder), zone)
    return rendered.select("topic", "partition", "offset", "text", "username", "icon_emoji", "payload")


def detect_and_notify(spark: SparkSession, folder: str, sender: notify.Sender | None = None,
                      out: str | None = None) -> DataFrame:
    """Detect alerts, publish them keyed by market, then notify once per alert.

    Alerts are fixed (written to the alert topic folder) before any message
    is sent, so a failing or slow sender cannot change them. The sender is
    called once for each alert. ``out/outcomes`` records which messages arrived;
    the others stay there and can be sent later.
    """
    out = out or fresh_path(spark, "detect-notify")
    write_alerts(detect.detect_alerts(stored_ticks(spark, folder)), f"{out}/alerts")
    published = decode.decode_alert_records(read_topic(spark, f"{out}/alerts"), {"alerts": "published"}, with_seq=True)
    rendered = notify.render_notifications(published).select(
        "topic", "partition", "offset", "code", "seq", "alert_type", "text", "username", "icon_emoji", "payload")
    rendered = stage(rendered, "notifications")
    notify.deliver_all(rendered.select("topic", "partition", "offset", "payload"),
                       sender or notify.FileOutbox(f"{out}/outbox"), f"{out}/outcomes")
    return rendered.drop("topic", "partition", "offset", "payload")


def update_trade_history(spark: SparkSession, folder: str, updates: int = 2, out: str | None = None) -> DataFrame:
    """Landed files taken into a table of trades by several updates, each with its share of the files."""
    out = out or fresh_path(spark, "trade-history")
    frames = read_table(spark, folder, "ticker_frames")
    for n in range(updates):
        history.update_history(frames.filter(F.pmod(F.hash("landed_file"), F.lit(updates)) <= n), out)
    return history.read_history(spark, out)


def archive_by_event_day(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Raw records archived as JSON-lines text, one folder per UTC day of the record."""
    out = out or fresh_path(spark, "archive")
    records = read_table(spark, folder, "raw_topic").filter(F.col("value").isNotNull())
    stamped = records.withColumn("stamp", flush_stamp(F.col("timestamp"), "yyyyMMdd"))
    archive.write_archive(stamped, out)
    return archive.read_archive(spark, out)

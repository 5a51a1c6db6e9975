"""Warnings while a market's ticks have stopped arriving.

A detector without input looks the same as a calm market. This job follows the
compact tick topic and compares each market's latest arrival with the latest
arrival of any market. Broker time is the clock, so reading an old topic again
gives the silences that there were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwatch.functions.time import iso_utc_text
from tickwatch.operators import decode
from tickwatch.operators.publish import JSON_OPTIONS
from tickwatch.operators.silences import KNOWN, WITHDRAWN, ended_silences, markets_now, silence_news
from tickwatch.session import fresh_path
from tickwatch.sources.tables import table_stream_path
from tickwatch.sources.topics import read_topic_stream
from tickwatch.streaming.jobs import BATCH, read_batches, run_to_end

LIMIT_S = 60.0


def silence_records(news: DataFrame) -> DataFrame:
    """News of silences as records of the topic ``silences``, keyed by market, with their typed columns."""
    times = [F.timestamp_micros(c).alias(c) for c in ("silent_from", "silent_until")]
    value = F.to_json(F.struct("code", "status", *[iso_utc_text(F.col(c)).alias(c) for c in ("silent_from", "silent_until")]),
                      JSON_OPTIONS)
    return (news.select("code", "status", *times)
            .select(F.lit("silences").alias("topic"), F.col("code").alias("key"), value.alias("value"), "*"))


def start_silence_warnings(records: DataFrame, out: str, checkpoint: str, limit_s: float = LIMIT_S,
                           trigger: dict | None = None) -> StreamingQuery:
    """Publish to ``out/silences`` when a market falls silent for more than ``limit_s`` seconds and when it resumes.

    ``out/markets`` keeps one row for each market and micro-batch. A
    micro-batch goes on from the rows of the one before it and writes its own
    anew when it is repeated, so a stop at any point loses and repeats nothing.
    """
    limit_us = round(limit_s * 1_000_000)
    ticks = (decode.classify_tick_records(records.withColumn("arrived", F.unix_micros("timestamp")), keep=("arrived",))
             .filter(F.col("reason").isNull()).select("code", "seq", "arrived"))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        known = (spark.read.parquet(f"{out}/markets/{BATCH}={batch_id - 1}") if batch_id
                 else spark.createDataFrame([], KNOWN))
        batch = batch.persist()
        markets = markets_now(batch, known).persist()
        try:
            clock = markets.agg(F.max("latest")).first()[0]
            silent = F.lit(False) if clock is None else F.col("latest") < clock - limit_us
            now = markets.withColumn("silent", silent)
            news = silence_news(ended_silences(batch, known, limit_us), now)
            silence_records(news).write.mode("overwrite").parquet(f"{out}/silences/{BATCH}={batch_id}")
            (now.select("code", "latest", F.col("silent").alias("warned")).coalesce(1)
             .write.mode("overwrite").parquet(f"{out}/markets/{BATCH}={batch_id}"))
        finally:
            markets.unpersist()
            batch.unpersist()

    return (ticks.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_silences(spark: SparkSession, path: str) -> DataFrame:
    """(code, silent_from, silent_until) by the last news of each silence; one that still lasts has no end."""
    last = F.max_by(F.struct("status", "silent_until"), BATCH)
    return (read_batches(spark, path).groupBy("code", "silent_from").agg(last.alias("last"))
            .filter(F.col("last.status") != WITHDRAWN).select("code", "silent_from", "last.silent_until"))


def silent_markets(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                   out: str | None = None, limit_s: float = LIMIT_S) -> DataFrame:
    """Every silence in the ``tick_topic`` table; called again with the same ``out``, it goes on with new records."""
    out = out or fresh_path(spark, "silences")
    records = read_topic_stream(spark, table_stream_path(folder, "tick_topic"), max_files_per_trigger)
    run_to_end(start_silence_warnings(records, out, f"{out}/_checkpoint", limit_s))
    return read_silences(spark, f"{out}/silences")

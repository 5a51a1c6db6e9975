"""Webhook notifications: rendering and delivery through a caller's sender.

A sender is any picklable callable taking the JSON payload text of one
message. It runs inside tasks. Delivery is isolated from detection: each
call has a deadline, exceptions and timeouts are recorded, never raised, and
alerts are computed and published before any message is sent. What failed is
kept and can be sent again.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from concurrent.futures import TimeoutError as FutureTimeout

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.functions.text import BOT_NAME, icon_for, notification_text

Sender = Callable[[str], None]


def render_notifications(alerts: DataFrame, zone: str = "UTC") -> DataFrame:
    """Adds text, username, icon_emoji and payload (the JSON message) to alert rows."""
    text = notification_text(F.col("code"), F.col("alert_type"), F.col("timestamp"),
                             F.col("trade_price"), F.col("trade_volume"), F.col("rate"), zone)
    return (alerts
            .withColumn("text", text)
            .withColumn("username", F.lit(BOT_NAME))
            .withColumn("icon_emoji", icon_for(F.col("alert_type")))
            .withColumn("payload", F.to_json(F.struct("text", "username", "icon_emoji"))))


class FileOutbox:
    """A sender that appends each message as one line to a file in a shared folder."""

    def __init__(self, folder: str):
        self.folder = folder
        self._path = None

    def __call__(self, payload: str) -> None:
        if self._path is None:
            os.makedirs(self.folder, exist_ok=True)
            self._path = os.path.join(self.folder, f"outbox-{uuid.uuid4().hex}.jsonl")
        with open(self._path, "a", encoding="utf-8") as f:
            # A payload is JSON text, so it holds no raw line break.
            f.write(payload + "\n")


# Calls in a row that may run into the deadline before a task leaves its other messages for later.
HUNG_CALLS = 3

MESSAGE = "topic string, partition int, offset bigint, payload string"


def attempts(payloads: Iterable[str], sender: Sender, timeout_s: float = 5.0) -> Iterator[bool | None]:
    """Call ``sender`` once per payload with a deadline; whether each call succeeded, or None without a call.

    After ``HUNG_CALLS`` timeouts in a row the sender is taken to be down, and
    the rest are left for later.
    """
    hung = 0
    pool = ThreadPoolExecutor(max_workers=1)
    try:
        for p in payloads:
            if hung >= HUNG_CALLS:
                yield None
                continue
            fut = pool.submit(sender, p)
            try:
                fut.result(timeout=timeout_s)
                hung = 0
                yield True
            except FutureTimeout:
                hung += 1
                # A hung call keeps its thread; later calls get a fresh one.
                pool.shutdown(wait=False, cancel_futures=True)
                pool = ThreadPoolExecutor(max_workers=1)
                yield False
            except Exception:
                hung = 0
                yield False
    finally:
        pool.shutdown(wait=False, cancel_futures=True)


def undelivered(spark: SparkSession, outcomes: str, tried: bool | None = None) -> DataFrame:
    """Messages (topic, partition, offset, payload) that never arrived.

    With ``tried`` only those that the sender was called for, or was not.
    """
    try:
        known = spark.read.schema(f"{MESSAGE}, delivered boolean").parquet(outcomes)
    except AnalysisException:
        return spark.createDataFrame([], MESSAGE)
    key = ["topic", "partition", "offset"]
    left = known.groupBy(*key).agg(F.first("payload").alias("payload"), F.count("delivered").alias("_calls"),
                                   F.count_if("delivered").alias("_arrived")).filter("_arrived = 0")
    return left.filter("true" if tried is None else "_calls > 0" if tried else "_calls = 0").select(*key, "payload")


def deliver(messages: DataFrame, sender: Sender, outcomes: str, timeout_s: float = 5.0) -> None:
    """Call the sender from the tasks that hold the messages and append to ``outcomes`` what became of each.

    ``delivered`` is null for a message that was left for later without a call.
    """

    def run(batches):
        for rows in batches:
            results = list(attempts(rows["payload"], sender, timeout_s))
            yield rows.assign(delivered=pd.Series(results, index=rows.index, dtype="boolean"))

    messages.mapInPandas(run, f"{MESSAGE}, delivered boolean").write.mode("append").parquet(outcomes)


def deliver_all(messages: DataFrame, sender: Sender, outcomes: str, timeout_s: float = 5.0) -> None:
    """:func:`deliver`, then the messages that were left for later, as long as calls return in time.

    The sender is called once for every message. Those it failed, and those
    left because it hangs, stay :func:`undelivered` and can be sent another day.
    """
    deliver(messages, sender, outcomes, timeout_s)
    before, left = None, undelivered(messages.sparkSession, outcomes, tried=False).count()
    while left and left != before:
        deliver(undelivered(messages.sparkSession, outcomes, tried=False), sender, outcomes, timeout_s)
        before, left = left, undelivered(messages.sparkSession, outcomes, tried=False).count()

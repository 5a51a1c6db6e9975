"""Price and volume candles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.functions.time import event_time


def minute_candles(ticks: DataFrame) -> DataFrame:
    """One candle for each market and UTC minute with trades.

    Equal ticks (code, raw_timestamp, trade_price, trade_volume) are one trade.
    Trades are ordered by time, then price. Each step is an aggregate that
    merges partial results: trades of one instant are combined first, so that
    opening and closing prices need no sort, and a busy minute reaches its
    task as a few rows. Trades outside the years 1 to 9999 share a null minute.
    """
    instant = ["code", "raw_timestamp"]
    trades = ticks.select(*instant, "trade_price", "trade_volume").repartition(*instant).distinct()
    instants = trades.groupBy(*instant).agg(
        F.min("trade_price").alias("least"), F.max("trade_price").alias("most"),
        F.sum("trade_volume").alias("volume"), F.count(F.lit(1)).alias("trades"))
    minute = event_time(F.floor(F.col("raw_timestamp") / 60_000) * 60)
    return (instants.groupBy("code", minute.alias("minute"))
            .agg(F.min_by("least", "raw_timestamp").alias("open"), F.max("most").alias("high"),
                 F.min("least").alias("low"), F.max_by("most", "raw_timestamp").alias("close"),
                 F.sum("volume").alias("volume"), F.sum("trades").alias("trades")))

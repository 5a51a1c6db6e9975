"""Small builders for hand-made ticks and records."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from tickwatch.schemas import TICK


def ticks_df(spark, rows, code="KRW-TEST"):
    """rows: list of (price, volume); seq counts from 1, times are synthetic."""
    data = [(0, i + 1, code, float(p), float(v), 1_700_000_000_000 + i * 1000, None)
            for i, (p, v) in enumerate(rows)]
    df = spark.createDataFrame(data, TICK)
    return df.withColumn("timestamp", F.timestamp_seconds(F.floor(F.col("raw_timestamp") / 1000)))


def record_rows(values, partition=0):
    """Envelope rows with the given value texts (None stays null)."""
    return [(b"k", None if v is None else v.encode("utf-8"), "ticks_compact", partition, i, None, 0)
            for i, v in enumerate(values)]


def tick_json(code, price, volume, raw=1_700_000_000_000, ts=1_700_000_000):
    return json.dumps({"code": code, "trade_price": price, "trade_volume": volume,
                       "raw_timestamp": raw, "timestamp": ts})


WARM = [(100.0, 1.0 if i % 2 == 0 else 2.0) for i in range(50)]

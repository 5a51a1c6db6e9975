"""What a market's price did after an alert.

An alert asks for the price at a later moment: that of the last tick traded by
then. Such an as-of join is a window over a market's ticks, and one market can
be a large share of the feed. Ticks and questions therefore meet in time
buckets. A small table with the last tick of every bucket answers what lies
before a bucket's first tick, however long the gap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwatch.functions.stats import percent_change
from tickwatch.operators.lookup import lookup_join

BUCKET_MS = 60_000
HORIZONS_MIN = (1, 5, 15)


def _bucket(ms: Column, width: int) -> Column:
    return F.floor(ms / F.lit(width)).cast("long")


def price_as_of(ticks: DataFrame, asked: DataFrame, at: str, out: str, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """``asked`` (code and the epoch milliseconds ``at``) with the price in ``out`` that its market had then.

    That is the price of the tick with the greatest raw_timestamp up to ``at``,
    of several the one with the highest seq. It is null where ``at`` is null,
    before the market's first tick, and after its last one, because nobody
    knows what was traded later.
    """
    names = asked.columns
    asked = asked.select("code", F.col(at).alias("_at"), _bucket(F.col(at), bucket_ms).alias("_bucket"),
                         F.struct("*").alias("_asked"))
    tick = F.struct("raw_timestamp", "seq", "trade_price")
    ticks = ticks.select("code", _bucket(F.col("raw_timestamp"), bucket_ms).alias("_bucket"), tick.alias("_tick"))
    wanted = asked.filter("_bucket is not null").select("code", "_bucket").distinct()
    # Times rise from bucket to bucket, so the greatest tick before a bucket is the last one.
    before = Window.partitionBy("code").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("code")
    carried = (ticks.unionByName(wanted.withColumn("_tick", F.lit(None).cast(ticks.schema["_tick"].dataType)))
               .groupBy("code", "_bucket").agg(F.max("_tick").alias("_last"))
               .withColumn("_carried", F.max("_last").over(before))
               .withColumn("_end", F.max("_last.raw_timestamp").over(whole))
               .select("code", "_bucket", "_carried", "_end"))
    # Only buckets that somebody asks about are sorted.
    inside = lookup_join(ticks, wanted, ["code", "_bucket"], "left_semi")
    rows = (inside.select("code", "_bucket", "_tick", F.col("_tick.raw_timestamp").alias("_at"))
            .unionByName(asked, allowMissingColumns=True))
    upto = (Window.partitionBy("code", "_bucket").orderBy("_at", F.col("_tick").isNull(), "_tick.seq")
            .rowsBetween(Window.unboundedPreceding, 0))
    found = (rows.withColumn("_found", F.last("_tick", ignorenulls=True).over(upto)).filter("_asked is not null")
             .join(carried, ["code", "_bucket"], "left"))
    price = F.when(F.col("_at") <= F.col("_end"), F.coalesce("_found.trade_price", "_carried.trade_price"))
    return found.select(*[F.col("_asked")[c].alias(c) for c in names], price.alias(out))


def alert_outcomes(alerts: DataFrame, ticks: DataFrame, horizons_min: Sequence[int] = HORIZONS_MIN,
                   bucket_ms: int = BUCKET_MS) -> DataFrame:
    """For every alert and horizon the price that many minutes later and the percent change since the alert."""
    asked = (alerts.select("code", "seq", "alert_type", F.explode(F.array(*map(F.lit, horizons_min))).alias("horizon_min"),
                           "rate", "trade_price", "raw_timestamp")
             .withColumn("_target", F.try_add("raw_timestamp", F.col("horizon_min").cast("long") * 60_000)))
    return (price_as_of(ticks, asked, "_target", "later_price", bucket_ms).drop("_target")
            .withColumn("change_pct", percent_change(F.col("later_price"), F.col("trade_price"))))

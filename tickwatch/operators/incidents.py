"""Alerts grouped into incidents, and alerts that many markets raise together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwatch.operators.compare import IDENTITY
from tickwatch.operators.gaps import with_group_start

QUIET_MS = 60_000
BUCKET_MS = 3_600_000


def distinct_alerts(alerts: DataFrame) -> DataFrame:
    """Each alert once, however many detectors published it and however often, with its smallest rate."""
    return alerts.groupBy(*IDENTITY).agg(F.min("rate").alias("rate"))


def alert_incidents(alerts: DataFrame, quiet_ms: int = QUIET_MS, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Incidents of each market and kind: alerts that follow each other within ``quiet_ms``."""
    grouped = with_group_start(distinct_alerts(alerts), ["code", "alert_type"], "raw_timestamp", quiet_ms, bucket_ms,
                               "started_ms")
    return (grouped.groupBy("code", "alert_type", "started_ms")
            .agg(F.max("raw_timestamp").alias("ended_ms"), F.count(F.lit(1)).alias("alerts"),
                 F.max_by("rate", F.struct(F.abs("rate"), "rate")).alias("peak_rate")))


def market_wide_alerts(alerts: DataFrame, reach_ms: int = QUIET_MS, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Each alert with ``peers``: how many other markets alerted likewise within ``reach_ms`` of it.

    Likewise means the same kind and direction. A market's alerts cover spans
    of time, ``reach_ms`` around each of them. The number of markets around an
    alert is the number of spans that have begun by then and not ended, a
    running sum over time, so no pairs of alerts are formed. The sum restarts in
    every time bucket from what the buckets before it add up to.
    """
    alerts = distinct_alerts(alerts).withColumn("_way", F.signum("rate"))
    kind = ["alert_type", "_way"]
    spans = (with_group_start(alerts, ["code", *kind], "raw_timestamp", 2 * reach_ms, bucket_ms, "_start")
             .groupBy("code", *kind, "_start").agg(F.max("raw_timestamp").alias("_end")))
    edges = spans.select(*kind, F.inline(F.array(
        F.struct(F.try_subtract("_start", F.lit(reach_ms)).alias("_at"), F.lit(1).alias("_step")),
        F.struct(F.try_add("_end", F.lit(reach_ms + 1)).alias("_at"), F.lit(-1).alias("_step")))))
    rows = (edges.unionByName(alerts.withColumn("_at", F.col("raw_timestamp")), allowMissingColumns=True)
            .withColumn("_bucket", F.floor(F.col("_at") / bucket_ms)))
    before = Window.partitionBy(*kind).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.groupBy(*kind, "_bucket").agg(F.coalesce(F.sum("_step"), F.lit(0)).alias("_sum"))
               .withColumn("_open", F.coalesce(F.sum("_sum").over(before), F.lit(0))).drop("_sum"))
    # Frames by value: edges at an alert's own moment count.
    upto = Window.partitionBy(*kind, "_bucket").orderBy("_at").rangeBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn("_inside", F.coalesce(F.sum("_step").over(upto), F.lit(0))).filter("code is not null")
            .join(carried, [*kind, "_bucket"])
            .select(*IDENTITY, "rate", (F.col("_open") + F.col("_inside") - 1).alias("peers")))

"""Comparing the alerts two detectors published."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwatch.operators.lookup import lookup_join
from tickwatch.operators.sequence import number_sorted

IDENTITY = ["code", "alert_type", "raw_timestamp", "trade_price", "trade_volume"]


def compare_detector_alerts(alerts: DataFrame, left: str = "plain", right: str = "stream",
                            tolerance: float = 1e-9) -> DataFrame:
    """Alerts only one detector found, or found with rates differing by more than ``tolerance`` (relative).

    ``alerts`` are decoded alert rows with a ``detector`` column. One
    aggregation over the identity does the matching; a repeated identity
    counts once per detector, with its smallest rate.
    """
    agg = (alerts.filter(F.col("detector").isin(left, right))
           .groupBy(*IDENTITY)
           .agg(F.min(F.when(F.col("detector") == left, F.col("rate"))).alias(f"{left}_rate"),
                F.min(F.when(F.col("detector") == right, F.col("rate"))).alias(f"{right}_rate"),
                F.max(F.col("detector") == left).alias("_in_left"),
                F.max(F.col("detector") == right).alias("_in_right")))
    a, b = F.col(f"{left}_rate"), F.col(f"{right}_rate")
    scale = F.greatest(F.abs(a), F.abs(b))
    differs = F.when(scale == 0, F.lit(False)).otherwise(F.abs(a - b) / scale > F.lit(tolerance))
    status = (F.when(F.col("_in_left") & ~F.col("_in_right"), F.lit(f"{left}_only"))
              .when(F.col("_in_right") & ~F.col("_in_left"), F.lit(f"{right}_only"))
              .when(differs, F.lit("rate_differs")))
    return (agg.withColumn("status", status).filter(F.col("status").isNotNull())
            .select(*IDENTITY, "status", f"{left}_rate", f"{right}_rate"))


def delivery_fault_alerts(delivered: DataFrame, traded: DataFrame) -> DataFrame:
    """Alerts that two scorings of one feed do not raise equally often, with how often each did.

    ``delivered`` are the alerts over ticks as they arrived and ``traded`` those
    over each trade once, in order. An alert the first lacks was missed, one
    the second lacks is false, and one it has several times was repeated.
    """
    both = (delivered.select(*IDENTITY, F.lit(True).alias("_late"))
            .unionByName(traded.select(*IDENTITY, F.lit(False).alias("_late"))))
    return (both.groupBy(*IDENTITY).agg(F.count_if("_late").alias("delivered"), F.count_if(~F.col("_late")).alias("traded"))
            .filter("delivered <> traded"))


PERCENTILES = (50, 95, 99)


def _latency_ms(published: Column, traded_ms: Column) -> Column:
    """Milliseconds from trade to broker time, exact unless the trade's time is absurd."""
    micros = F.unix_micros(published)
    exact = F.try_subtract(micros, F.try_multiply(traded_ms, F.lit(1000))) / F.lit(1000.0)
    return F.coalesce(exact, micros / F.lit(1000.0) - traded_ms)


def alert_latency(alerts: DataFrame, left: str = "plain", right: str = "stream") -> DataFrame:
    """Per detector and kind of alert, how long alerts take to be published and how often the detector is first.

    ``alerts`` are decoded alert rows with their record's ``broker_time``. A
    percentile is the smallest latency that so many percent of the alerts do not
    exceed. Latencies are numbered by one sort over all tasks, so the value at
    an exact place is found without gathering a detector's alerts.
    """
    first = (alerts.filter(F.col("detector").isin(left, right)).groupBy(*IDENTITY)
             .agg(*[F.min(F.when(F.col("detector") == d, F.col("broker_time"))).alias(f"_{d}") for d in (left, right)]))
    sides = [F.struct(F.lit(own).alias("detector"), F.col(f"_{own}").alias("own"), F.col(f"_{other}").alias("other"))
             for own, other in ((left, right), (right, left))]
    rows = (first.select("alert_type", "raw_timestamp", F.inline(F.array(*sides))).filter("own is not null")
            .select("detector", "alert_type", _latency_ms(F.col("own"), F.col("raw_timestamp")).alias("latency"),
                    F.col("other").isNotNull().alias("shared"), F.coalesce(F.col("own") < F.col("other"),
                                                                           F.lit(False)).alias("led")))
    key = ["detector", "alert_type"]
    placed = number_sorted(rows, key, ["latency"], out="place")
    totals = placed.groupBy(*key).agg(
        F.count(F.lit(1)).alias("alerts"), F.max("latency").alias("max_ms"), F.count_if("shared").alias("shared"),
        F.count_if("led").alias("led"))
    # The place of a percentile, rounded up.
    place = {p: F.expr(f"(alerts * {p} + 99) div 100") for p in PERCENTILES}
    at = lookup_join(placed.select(*key, "latency", "place"), totals.select(*key, "alerts"), key, "inner")
    found = (at.filter(F.col("place").isin(*place.values())).groupBy(*key)
             .agg(*[F.max(F.when(F.col("place") == x, F.col("latency"))).alias(f"p{p}_ms") for p, x in place.items()]))
    return (totals.join(found, key)
            .select(*key, "alerts", *[f"p{p}_ms" for p in PERCENTILES], "max_ms", "shared", "led"))

"""Silences of markets: times during which none of a market's ticks arrived.

Times are broker times in microseconds, and count for a market only when they
are later than all of its earlier ticks'. What has to be known from earlier
ticks is one row for each market, so the functions work on a piece of the
feed at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwatch.operators.sequence import DEFAULT_OFFSET_BUCKET, offset_bucket

# What is known of each market: its latest arrival, and whether a warning about the silence since then is out.
KNOWN = "code string, latest bigint, warned boolean"
SILENT, ENDED, WITHDRAWN = "silent", "ended", "withdrawn"


def ended_silences(ticks: DataFrame, known: DataFrame, limit_us: int, width: int = DEFAULT_OFFSET_BUCKET) -> DataFrame:
    """(code, silent_from, silent_until): ticks that arrived over ``limit_us`` after all of the market's earlier ones.

    ``ticks`` has code, seq and arrived. A market is cut into buckets of
    ``width`` offsets; a table with one row for each bucket tells the latest
    arrival before it.
    """
    ticks = ticks.withColumn("_bucket", offset_bucket(F.col("seq"), width))
    earlier = Window.partitionBy("code").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = (ticks.groupBy("code", "_bucket").agg(F.max("arrived").alias("_last"))
              .join(known.select("code", "latest"), "code", "left")
              .select("code", "_bucket", F.greatest("latest", F.max("_last").over(earlier)).alias("_before")))
    inside = Window.partitionBy("code", "_bucket").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    return (ticks.join(before, ["code", "_bucket"])
            .withColumn("silent_from", F.greatest("_before", F.max("arrived").over(inside)))
            .filter(F.col("arrived") - F.col("silent_from") > limit_us)
            .select("code", "silent_from", F.col("arrived").alias("silent_until")))


def markets_now(ticks: DataFrame, known: DataFrame) -> DataFrame:
    """``known`` brought up to date: (code, latest, before, warned), the last two as they were before ``ticks``."""
    newest = ticks.groupBy("code").agg(F.max("arrived").alias("_newest"))
    return known.join(newest, "code", "full").select(
        "code", F.greatest("latest", "_newest").alias("latest"), F.col("latest").alias("before"),
        F.coalesce("warned", F.lit(False)).alias("warned"))


def silence_news(ended: DataFrame, markets: DataFrame) -> DataFrame:
    """What is to be published: (code, silent_from, silent_until, status).

    ``markets`` is :func:`markets_now` with ``silent``: whether the market is
    silent now. A silence is ``silent`` once while it lasts and ``ended`` when
    ticks resume. One that turns out not to have been, because the market's
    partition was only read later than others, is ``withdrawn``.
    """
    moved = ~F.col("latest").eqNullSafe(F.col("before"))
    none = F.lit(None).cast("bigint").alias("silent_until")
    begun = markets.filter(F.col("silent") & (moved | ~F.col("warned"))).select(
        "code", F.col("latest").alias("silent_from"), none, F.lit(SILENT).alias("status"))
    withdrawn = (markets.filter(F.col("warned") & moved)
                 .select("code", F.col("before").alias("silent_from"), none, F.lit(WITHDRAWN).alias("status"))
                 .join(ended, ["code", "silent_from"], "left_anti").select("code", "silent_from", "silent_until", "status"))
    return ended.withColumn("status", F.lit(ENDED)).unionByName(begun).unionByName(withdrawn)

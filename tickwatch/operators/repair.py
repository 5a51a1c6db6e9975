"""Finding ticks that one topic has and the other lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.functions.time import epoch_seconds, event_time
from tickwatch.operators.lookup import lookup_join

# What makes two ticks the same, whichever topic they are in.
TICK_IDENTITY = ["code", "trade_price", "trade_volume", "raw_timestamp"]


def missing_ticks(raw_ticks: DataFrame, delivered: DataFrame, symbol_map: DataFrame) -> DataFrame:
    """Ticks of listed markets that are in ``raw_ticks`` but not in ``delivered``, each once.

    Both sides are decoded ticks; ``raw_offset`` is the smallest ``seq`` of the
    tick's raw records and ``partition`` where the compact topic expects it.
    One aggregation over both sides does the matching, so copies are combined
    before the shuffle and no market gathers in a task.
    """
    listed = lookup_join(raw_ticks.drop("partition"), symbol_map.select("code", F.col("partition").cast("int")),
                         "code", "inner")
    both = (listed.select(*TICK_IDENTITY, "partition", "seq")
            .unionByName(delivered.select(*TICK_IDENTITY, F.lit(None).cast("int").alias("partition"),
                                          F.lit(None).cast("long").alias("seq"))))
    return (both.groupBy(*TICK_IDENTITY)
            .agg(F.min("partition").alias("partition"), F.min("seq").alias("raw_offset"),
                 F.count_if(F.col("seq").isNull()).alias("_delivered"))
            .filter("_delivered = 0")
            .select(*TICK_IDENTITY, event_time(epoch_seconds(F.col("raw_timestamp"))).alias("timestamp"),
                    "partition", "raw_offset"))

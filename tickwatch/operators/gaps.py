"""Rows grouped by the gaps between them, for groups of any length and markets of any size.

A window over all rows of a market puts the market in one task. Here rows are
first grouped inside buckets of a width that the caller chooses. Whether a
bucket's first group goes on from an earlier bucket is read off a table with
one row for each bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_group_start(rows: DataFrame, by: Sequence[str], at: str, most: int, bucket: int, out: str) -> DataFrame:
    """Add ``out``: where the row's group starts.

    Within ``by`` and in order of the whole number ``at``, a row belongs to the
    group of the row before it when they are at most ``most`` apart.
    """
    key = [*by, "_bucket"]
    order = Window.partitionBy(*key).orderBy(at)
    gap = F.try_subtract(at, F.lag(at).over(order))
    rows = (rows.withColumn("_bucket", F.floor(F.col(at) / bucket))
            .withColumn("_from", F.when(gap.isNull() | (gap > most), F.col(at)))
            .withColumn("_from", F.last("_from", ignorenulls=True).over(order)))
    buckets = Window.partitionBy(*by).orderBy("_bucket")
    earlier = buckets.rowsBetween(Window.unboundedPreceding, -1)
    goes_on = F.coalesce(F.try_subtract("_first", F.lag("_end").over(buckets)) <= most, F.lit(False))
    # The group that is open at a bucket's end, unless it came in from an earlier bucket.
    opened = F.when(~F.col("_goes_on") | (F.col("_last") > F.col("_first")), F.col("_last"))
    borders = (rows.groupBy(*key)
               .agg(F.min(at).alias("_first"), F.max("_from").alias("_last"), F.max(at).alias("_end"))
               .withColumn("_goes_on", goes_on)
               .withColumn("_since", F.when(F.col("_goes_on"), F.last(opened, ignorenulls=True).over(earlier)))
               .select(*key, "_first", "_since"))
    start = F.when(F.col("_from") == F.col("_first"), F.coalesce("_since", "_from")).otherwise(F.col("_from"))
    return rows.join(borders, key).withColumn(out, start).drop("_bucket", "_from", "_first", "_since")

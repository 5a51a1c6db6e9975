"""Exact robust statistics over array columns.

Medians of an even count average the two middle values; of an odd count
they take the middle one. This matches the textbook median and differs
from Spark's approximate percentiles, which are not used here. Arrays are
sorted with ``sort_array``, which compares values natively; ``array_sort``
calls a comparator function per comparison and is about twice as slow.
The arrays hold window values of valid ticks and never contain nulls.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickwatch.config import DEFAULT


def modified_z(value: Column, median: Column, mad: Column,
               scale: float = DEFAULT.z_scale) -> Column:
    """Modified z-score; 0 when the spread is 0, null when inputs are null."""
    return (F.when(median.isNull() | mad.isNull(), F.lit(None).cast("double"))
            .when(mad == 0, F.lit(0.0))
            .otherwise(F.lit(scale) * (value - median) / mad))


def percent_change(price: Column, mean: Column) -> Column:
    """Signed percent distance of ``price`` from ``mean``; null when mean is 0 or null."""
    return F.try_divide(price - mean, mean) * F.lit(100.0)


def plain_decimal(x: Column, scale: int = 18) -> Column:
    """A double as plain decimal text, no exponent, trailing zeros trimmed."""
    text = x.try_cast(f"decimal(38,{scale})").cast("string")
    text = F.regexp_replace(text, r"(\.[0-9]*[1-9])0+$", "$1")
    text = F.regexp_replace(text, r"\.0+$", "")
    # Values beyond the decimal range fall back to a fixed-point rendering.
    return F.coalesce(text, F.format_string("%.6f", x))


def barrier(df):
    """The same rows behind a Generate node, so later projections cannot inline earlier ones.

    Without it the optimizer folds a computed median into the lambda of
    the MAD, re-sorting the window once per element.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def with_median_mad(df, values: str, median: str, mad: str):
    """Add exact median and MAD of an array column, each array sorted once per statistic."""
    sorted_vals = "_sorted_" + values
    out = df.withColumn(sorted_vals, F.sort_array(F.col(values)))
    out = barrier(out).withColumn(median, _median_of_sorted(F.col(sorted_vals)))
    dev = F.sort_array(F.transform(F.col(values), lambda x: F.abs(x - F.col(median))))
    out = barrier(out).withColumn("_dev", dev)
    out = barrier(out).withColumn(mad, _median_of_sorted(F.col("_dev")))
    return out.drop(sorted_vals, "_dev")


def _median_of_sorted(s: Column) -> Column:
    n = F.size(s)
    lo = F.element_at(s, F.floor((n - 1) / 2).cast("int") + 1)
    hi = F.element_at(s, F.floor(n / 2).cast("int") + 1)
    return F.when(n > 0, (lo + hi) / F.lit(2.0))

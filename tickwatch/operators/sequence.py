"""Arrival-order numbering and trailing row windows that scale past hot keys.

A window partitioned by market alone puts every tick of a market in one
task; with one market holding a large share of the feed that task does not
finish. Both operators here split each market into *buckets*: ranges of a
coarse column that rises with arrival order (the offset divided by a width,
or a time bucket). Only a small per-bucket count table is aggregated
globally:

* :func:`number_rows` numbers rows 1, 2, 3, ... within a group by adding a
  bucket's starting count to a row number computed inside the bucket.
* :func:`trailing_frame` additionally copies the last ``halo`` rows before
  each bucket into it, so that row frames such as "the previous 50 ticks"
  are exact inside every bucket. The halo copies are a few rows per bucket,
  and the union keeps the bucket partitioning, so the data is shuffled once.

Rows whose order has no such column, as when only timestamps order them, are
numbered by :func:`number_sorted`, which sorts them over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwatch.operators.lookup import lookup_join
from tickwatch.session import stage

BUCKET = "_bucket"
MAIN = "_main"

# Default bucket width in offsets: a bucket of one market holds at most this
# many rows, which bounds the work of one window task.
DEFAULT_OFFSET_BUCKET = 1 << 20


def offset_bucket(seq: Column, width: int = DEFAULT_OFFSET_BUCKET) -> Column:
    return F.floor(seq / F.lit(width)).cast("long")


def bucket_counts(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per (group, bucket): row count, rows in earlier buckets, group total.

    ``df`` is the rows before they are shuffled, so the count is combined
    map-side and only one row per (task, group, bucket) crosses the network.
    The optimizer prunes this branch to the grouping columns, so it reads
    those columns of the source again rather than the rows' shuffle.
    """
    counts = df.groupBy(*by, BUCKET).agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*by).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    return (counts
            .withColumn("_base", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).cast("long"))
            .withColumn("_group_rows", F.sum("_cnt").over(whole).cast("long")))


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def number_rows(df: DataFrame, by: Sequence[str], order: Sequence[str | Column],
                bucket: Column, out: str = "row_no", total: str | None = None) -> DataFrame:
    """Add ``out``: the 1-based position of each row within ``by`` in ``order``.

    ``bucket`` must not decrease along ``order`` within a group. Rows that
    tie on ``order`` are numbered in an arbitrary order among themselves.
    With ``total``, also add the group's row count under that name, read
    from the same count table.
    """
    keyed = df.withColumn(BUCKET, bucket)
    d = keyed.repartition(_partitions(df), *by, BUCKET)
    keep = [*by, BUCKET, "_base"] + (["_group_rows"] if total else [])
    counts = bucket_counts(keyed, by).select(*keep)
    inside = Window.partitionBy(*by, BUCKET).orderBy(*order)
    out_df = (d.join(counts, [*by, BUCKET])
              .withColumn(out, F.col("_base") + F.row_number().over(inside))
              .drop("_base", BUCKET))
    return out_df.withColumnRenamed("_group_rows", total) if total else out_df


def number_sorted(df: DataFrame, by: Sequence[str], order: Sequence[str], out: str = "row_no") -> DataFrame:
    """Add ``out``: the 1-based position of each row within ``by`` in ``order``, for any order columns.

    Rows are dealt to tasks by ranges of (by, order) of equal size, so neither
    a large group nor a burst within one instant gathers in a task. They are
    written once; each task's share of a group then needs only the number of
    rows before it. Rows that tie on ``order`` are numbered arbitrarily.
    """
    rows = stage(df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
                 .withColumn("_id", F.monotonically_increasing_id()), "sorted-rows")
    # The upper bits of the id are the task's number, the lower ones count its rows.
    task = F.shiftright("_id", 33)
    before = Window.partitionBy(*by).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    runs = (rows.groupBy(*by, task.alias("_task")).agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_rows"))
            .withColumn("_shift", F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first") + 1)
            .select("_task", "_shift", *[F.col(c).alias(f"_by_{c}") for c in by]))
    same = task == F.col("_task")
    for c in by:
        same = same & F.col(c).eqNullSafe(F.col(f"_by_{c}"))
    return (lookup_join(rows, runs, same, "inner")
            .withColumn(out, F.col("_id") + F.col("_shift")).select(*[c for c in df.columns if c != out], out))


def trailing_frame(df: DataFrame, by: Sequence[str], order: Sequence[str | Column],
                   bucket: Column, halo: int, num_partitions: int,
                   out: str = "tick_no") -> tuple[DataFrame, Window]:
    """Rows numbered per group, with ``halo`` earlier rows copied into each bucket.

    Returns the rows and a window spec ordered by ``out`` inside each bucket.
    Rows have ``_main`` true; halo copies have it false and must be dropped
    after the window functions are evaluated. The group's total row count
    is in ``_group_rows``. Any row frame reaching back at most ``halo`` rows
    is exact on main rows; a frame over the output of a frame of N rows needs
    ``halo >= 2 * N``.
    """
    keyed = df.withColumn(BUCKET, bucket)
    d = keyed.repartition(num_partitions, *by, BUCKET)
    counts = bucket_counts(keyed, by)
    nxt = Window.partitionBy(*by).orderBy(BUCKET).rowsBetween(1, halo)
    # The buckets that need some of this bucket's rows: any later bucket that
    # starts within `halo` rows of this bucket's end.
    counts = (counts
              .withColumn("_next", F.collect_list(F.struct(F.col(BUCKET).alias("b"),
                                                           (F.col("_base") + 1).alias("start"))).over(nxt))
              .withColumn("_end", F.col("_base") + F.col("_cnt"))
              .withColumn("_targets", F.filter("_next", lambda t: t["start"] - halo <= F.col("_end")))
              .select(*by, BUCKET, "_base", "_group_rows", "_targets"))
    inside = Window.partitionBy(*by, BUCKET).orderBy(*order)
    main = (d.join(counts, [*by, BUCKET])
            .withColumn(out, F.col("_base") + F.row_number().over(inside)))
    halo_rows = (main
                 .withColumn("_t", F.explode(F.filter("_targets", lambda t: F.col(out) >= t["start"] - halo)))
                 .withColumn(BUCKET, F.col("_t.b"))
                 .drop("_t")
                 .withColumn(MAIN, F.lit(False))
                 .repartition(num_partitions, *by, BUCKET))
    rows = main.withColumn(MAIN, F.lit(True)).unionByName(halo_rows).drop("_targets", "_base")
    return rows, Window.partitionBy(*by, BUCKET).orderBy(out)

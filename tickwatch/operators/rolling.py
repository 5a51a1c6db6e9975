"""Plain rolling statistics over each market's previous N ticks.

Windows count ticks, not time, and never include the tick itself. They are
evaluated inside offset buckets with an N-row halo (see
:mod:`tickwatch.operators.sequence`), so a hot market is spread over many
tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwatch.config import DEFAULT, DetectorConfig
from tickwatch.functions import stats
from tickwatch.operators.sequence import BUCKET, MAIN, number_rows, offset_bucket, trailing_frame


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def trailing(ticks: DataFrame, cfg: DetectorConfig = DEFAULT, lists: bool = False) -> DataFrame:
    """Ticks with tick_no, n_prev, mean_price, mean_volume and, with ``lists``, prev_prices and prev_volumes."""
    n = cfg.window
    rows, w = trailing_frame(ticks, ["code"], ["seq"], offset_bucket(F.col("seq")), halo=n,
                             num_partitions=_partitions(ticks))
    prev = w.rowsBetween(-n, -1)
    rows = (rows
            .withColumn("n_prev", F.count(F.lit(1)).over(prev).cast("int"))
            .withColumn("mean_price", F.avg("trade_price").over(prev))
            .withColumn("mean_volume", F.avg("trade_volume").over(prev)))
    if lists:
        rows = (rows
                .withColumn("prev_prices", F.collect_list("trade_price").over(prev))
                .withColumn("prev_volumes", F.collect_list("trade_volume").over(prev)))
    return rows.filter(F.col(MAIN)).drop(MAIN, BUCKET, "_group_rows")


def trailing_price_mean(ticks: DataFrame, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """Per tick: n_prev, mean of the previous prices, percent distance from it, warm flag."""
    t = trailing(ticks, cfg)
    return t.select("code", "seq", "n_prev", F.col("mean_price"),
                    stats.percent_change(F.col("trade_price"), F.col("mean_price")).alias("pct"),
                    (F.col("n_prev") == cfg.window).alias("warm"))


def trailing_volume_mean(ticks: DataFrame, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """Per tick: n_prev, mean of the previous volumes and the ratio test."""
    t = trailing(ticks, cfg)
    ratio = (F.col("n_prev") == cfg.window) & (
        F.col("trade_volume") >= F.col("mean_volume") * F.lit(float(cfg.volume_ratio)))
    return t.select("code", "seq", "n_prev", "mean_volume",
                    F.coalesce(ratio, F.lit(False)).alias("ratio_pass"))


def trailing_values(ticks: DataFrame, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """Per tick: the previous prices and volumes as lists, oldest first."""
    t = trailing(ticks, cfg, lists=True)
    return t.select("code", "seq", "prev_prices", "prev_volumes")


def _median_mad(ticks: DataFrame, cfg: DetectorConfig) -> DataFrame:
    t = trailing(ticks, cfg, lists=True)
    return stats.with_median_mad(t, "prev_volumes", "median_volume", "mad_volume")


def trailing_volume_median_mad(ticks: DataFrame, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """Per tick: exact median and unscaled MAD of the previous N volumes."""
    return _median_mad(ticks, cfg).select("code", "seq", "n_prev", "median_volume", "mad_volume")


def rolling_modified_z(ticks: DataFrame, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """Per tick: modified z-score of the volume against the plain previous N volumes."""
    t = _median_mad(ticks, cfg)
    z = F.when(F.col("n_prev") == cfg.window,
               stats.modified_z(F.col("trade_volume"), F.col("median_volume"), F.col("mad_volume"),
                                cfg.z_scale))
    return (t.select("code", "seq", z.alias("z"))
            .withColumn("z_pass", F.coalesce(F.abs(F.col("z")) >= F.lit(float(cfg.z_threshold)), F.lit(False))))


def sequence_ticks(ticks: DataFrame) -> DataFrame:
    """Per tick: its 1-based position in its market's arrival order and the market's tick count."""
    numbered = number_rows(ticks, ["code"], ["seq"], offset_bucket(F.col("seq")), out="tick_no", total="n_ticks")
    return numbered.select("code", "seq", "tick_no", "n_ticks")


def warmup_progress(ticks: DataFrame, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """Per market: tick count, seq of the first tick that can alert, and how many can.

    Only each market's first N + 1 ticks are sorted; Spark drops the others
    before the shuffle.
    """
    n = cfg.window
    counts = ticks.groupBy("code").agg(F.count(F.lit(1)).alias("n_ticks"))
    first = (ticks.select("code", "seq")
             .withColumn("tick_no", F.row_number().over(Window.partitionBy("code").orderBy("seq")))
             .filter(F.col("tick_no") <= n + 1).filter(F.col("tick_no") == n + 1)
             .select("code", F.col("seq").alias("first_warm_seq")))
    return (counts.join(first, "code", "left")
            .select("code", "n_ticks", "first_warm_seq",
                    F.greatest(F.col("n_ticks") - n, F.lit(0)).cast("long").alias("warm_ticks")))

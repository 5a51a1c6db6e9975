"""Price and volume detectors over tables of ticks.

Plan, per call:

1. :func:`score_ticks` numbers each market's ticks and evaluates the row
   windows of the previous N ticks inside offset buckets (one shuffle of
   the ticks, see :mod:`tickwatch.operators.sequence`): trailing means,
   the ratio test, and whether a candidate lies within the previous N
   ticks.
2. The price rule is a pure window rule and is read off these rows.
3. The volume rule needs the baseline recursion only inside clusters
   (:mod:`tickwatch.operators.baseline`). Rows in clusters are a small share;
   they are written to the checkpoint folder together with the price
   alerts, which cuts the lineage and keeps the window stage from running
   twice, then sorted by cluster for the NumPy step.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwatch.config import DEFAULT, DetectorConfig
from tickwatch.functions import stats
from tickwatch.functions.time import event_time
from tickwatch.operators import baseline as K
from tickwatch.operators.gaps import with_group_start
from tickwatch.operators.lookup import lookup_join
from tickwatch.operators.sequence import BUCKET, DEFAULT_OFFSET_BUCKET, MAIN, offset_bucket, trailing_frame
from tickwatch.schemas import ALERT_COLUMNS
from tickwatch.session import ship_library, stage


@dataclass(frozen=True)
class Ordering:
    """How a market's ticks are ordered and bucketed.

    ``order`` columns give arrival order; ``bucket`` builds a coarse column
    that does not decrease along it.
    """

    order: tuple[str, ...] = ("seq",)
    bucket: Callable[[], Column] | None = None

    def bucket_col(self) -> Column:
        return self.bucket() if self.bucket is not None else offset_bucket(F.col("seq"))


BY_OFFSET = Ordering()


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def score_ticks(ticks: DataFrame, cfg: DetectorConfig = DEFAULT, ordering: Ordering = BY_OFFSET,
                keep_lists: bool = False) -> DataFrame:
    """Each tick with its plain trailing statistics and cluster flags.

    Adds tick_no, n_prev, mean_p, mean_h, pct, price_alert, cand,
    last_cand, is_start, tainted, local_start, prev_vols (on candidates, or
    on every row with ``keep_lists``) and, with ``keep_lists``,
    prev_prices. ``_bucket`` and ``_group_rows`` are kept for later steps.
    """
    n = cfg.window
    rows, w = trailing_frame(ticks, ["code"], list(ordering.order), ordering.bucket_col(),
                             halo=2 * n, num_partitions=_partitions(ticks), out="tick_no")
    prev = w.rowsBetween(-n, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    vol, price = F.col("trade_volume"), F.col("trade_price")
    rows = (rows
            .withColumn("n_prev", F.count(F.lit(1)).over(prev).cast("int"))
            .withColumn("mean_p", F.avg(price).over(prev))
            .withColumn("mean_h", F.avg(vol).over(prev))
            .withColumn("prev_vols_all", F.collect_list(vol).over(prev))
            .withColumn("cand", (F.col("n_prev") == n)
                        & (vol >= F.col("mean_h") * F.lit(float(cfg.volume_ratio)))))
    if keep_lists:
        rows = rows.withColumn("prev_prices", F.collect_list(price).over(prev))
    rows = (rows
            .withColumn("last_cand", F.max(F.when(F.col("cand"), F.col("tick_no"))).over(prev))
            .withColumn("is_start", F.col("cand") & F.col("last_cand").isNull())
            .withColumn("tainted", F.col("cand") | F.col("last_cand").isNotNull())
            .withColumn("local_start", F.max(F.when(F.col(MAIN) & F.col("is_start"), F.col("tick_no"))).over(upto))
            .filter(F.col(MAIN)).drop(MAIN))
    pct = stats.percent_change(price, F.col("mean_p"))
    rows = (rows
            .withColumn("pct", pct)
            .withColumn("price_alert", (F.col("n_prev") == n) & F.col("pct").isNotNull()
                        & (F.abs(F.col("pct")) >= F.lit(float(cfg.price_threshold_pct))))
            .withColumn("prev_vols", F.col("prev_vols_all") if keep_lists
                        else F.when(F.col("cand"), F.col("prev_vols_all")))
            .drop("prev_vols_all"))
    return rows


def with_clusters(tainted: DataFrame) -> DataFrame:
    """Give every tainted row the tick number of its cluster's first candidate.

    Inside a bucket that is the latest start so far; rows before the first
    start of their bucket continue a cluster from an earlier bucket, found
    in a small per-bucket table.
    """
    starts = (tainted.filter("is_start").groupBy("code", BUCKET)
              .agg(F.max("tick_no").alias("_last_start")))
    orphans = tainted.filter(F.col("local_start").isNull()).select("code", BUCKET).distinct()
    before = Window.partitionBy("code").orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = (orphans.join(starts, ["code", BUCKET], "full")
             .withColumn("_carry", F.max("_last_start").over(before))
             .select("code", BUCKET, "_carry"))
    return (tainted.join(carry, ["code", BUCKET], "left")
            .withColumn("cluster", F.coalesce(F.col("local_start"), F.col("_carry")))
            .drop("_carry"))


KERNEL_INPUT = ["code", "cluster", "tick_no", "seq", "trade_price", "trade_volume", "raw_timestamp",
                "ts_s", "mean_h", "cand", "prev_vols", "_group_rows"]


def _kernel_input(clusters: DataFrame) -> DataFrame:
    return (clusters
            .withColumn("ts_s", F.unix_seconds("timestamp"))
            .select(*KERNEL_INPUT)
            .withColumnRenamed("_group_rows", "group_rows"))


def run_clusters(tainted: DataFrame, cfg: DetectorConfig, mode: str) -> DataFrame:
    return score_clusters(with_clusters(tainted), cfg, mode)


def score_clusters(clusters: DataFrame, cfg: DetectorConfig, mode: str) -> DataFrame:
    """The sequential step over rows that know the ``cluster`` they are in."""
    schema = {K.ALERTS: K.ALERT_KERNEL_SCHEMA, K.BASELINE: K.BASELINE_KERNEL_SCHEMA}[mode]
    ship_library(clusters.sparkSession)
    kernel = K.candidate_kernel(cfg) if mode == K.ALERTS else K.cluster_kernel(cfg, mode)
    # Clusters are independent: hash them over tasks, sort each task's rows
    # by cluster and position, and run every cluster of an Arrow batch in
    # one Python call.
    return (_kernel_input(clusters)
            .repartition(_partitions(clusters), "code", "cluster")
            .sortWithinPartitions("code", "cluster", "tick_no")
            .mapInPandas(K.per_partition(kernel), schema))


def _alert_rows(df: DataFrame, kind: str, rate: Column) -> DataFrame:
    return df.select("code", "seq", F.lit(kind).alias("alert_type"), rate.alias("rate"),
                     "trade_price", "trade_volume", "raw_timestamp", "timestamp")


def _materialize(df: DataFrame) -> DataFrame:
    """Write a small intermediate result to the work folder and read it back."""
    return stage(df, "detector-rows")


def detect_alerts(ticks: DataFrame, cfg: DetectorConfig = DEFAULT, ordering: Ordering = BY_OFFSET,
                  kinds: tuple[str, ...] = ("volume", "price")) -> DataFrame:
    """Price and volume alerts over valid ticks: one row per alert.

    ``ticks`` needs code, seq, trade_price, trade_volume, raw_timestamp and
    timestamp. Output columns: code, seq, alert_type, rate, trade_price,
    trade_volume, raw_timestamp, timestamp.
    """
    scored = score_ticks(ticks, cfg, ordering)
    keep = F.lit(False)
    if "price" in kinds:
        keep = keep | F.col("price_alert")
    if "volume" in kinds:
        keep = keep | F.col("cand")
    picked = _materialize(scored.filter(keep).drop("prev_prices"))
    parts = []
    if "volume" in kinds:
        # Only candidates can alert, and they carry the volumes between them.
        vol = run_clusters(picked.filter("cand"), cfg, K.ALERTS)
        vol = vol.withColumn("timestamp", event_time(F.col("ts_s")))
        parts.append(_alert_rows(vol, "volume", F.col("rate")))
    if "price" in kinds:
        parts.append(_alert_rows(picked.filter("price_alert"), "price", F.col("pct")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*ALERT_COLUMNS)


def price_alerts(ticks: DataFrame, cfg: DetectorConfig = DEFAULT,
                 ordering: Ordering = BY_OFFSET) -> DataFrame:
    """Ticks at least the threshold percent from the mean of the previous N prices."""
    scored = score_ticks(ticks, cfg, ordering)
    return _alert_rows(scored.filter("price_alert"), "price", F.col("pct"))


def volume_alerts(ticks: DataFrame, cfg: DetectorConfig = DEFAULT,
                  ordering: Ordering = BY_OFFSET) -> DataFrame:
    """Robust volume spikes against the self-cleaning baseline."""
    return detect_alerts(ticks, cfg, ordering, kinds=("volume",))


def cluster_sizes(ticks: DataFrame, cfg: DetectorConfig = DEFAULT, ordering: Ordering = BY_OFFSET) -> DataFrame:
    """Per market, how many clusters the volume rule works through and the longest one in ticks and in ``seq``.

    A cluster reaches from its first to its last candidate. Markets without
    candidates have zeros. Candidates and each market's last tick are all that
    leaves the windows.
    """
    rows = (score_ticks(ticks, cfg, ordering)
            .withColumn("_last", F.col("tick_no") == F.col("_group_rows")).filter("cand or _last")
            .select("code", BUCKET, "tick_no", "seq", "cand", "is_start", "local_start", "_last"))
    rows = _materialize(rows)
    each = (with_clusters(rows.filter("cand")).groupBy("code", "cluster")
            .agg((F.max("tick_no") - F.min("tick_no") + 1).alias("ticks"), (F.max("seq") - F.min("seq")).alias("span")))
    sizes = each.groupBy("code").agg(F.count(F.lit(1)).alias("clusters"), F.max("ticks").alias("longest_ticks"),
                                     F.max("span").alias("longest_seq"))
    return (rows.filter("_last").select("code").join(sizes, "code", "left")
            .na.fill(0, ["clusters", "longest_ticks", "longest_seq"]))


def backtest(ticks: DataFrame, settings: Sequence[DetectorConfig], quiet_ms: int, ordering: Ordering = BY_OFFSET,
             bucket_ms: int = 3_600_000) -> DataFrame:
    """Alerts and incidents that each of ``settings`` gives per market; settings count from 1.

    All settings must have the same window. The windows then run once: what
    passes the most lenient thresholds is stored, and every setting picks its
    own candidates and clusters from that.
    """
    n = settings[0].window
    if any(cfg.window != n for cfg in settings):
        raise ValueError("settings of a backtest need the same window")
    widest = replace(settings[0], volume_ratio=min(c.volume_ratio for c in settings),
                     price_threshold_pct=min(c.price_threshold_pct for c in settings))
    rows = score_ticks(ticks, widest, ordering).withColumn("_last", F.col("tick_no") == F.col("_group_rows"))
    rows = _materialize(rows.filter("cand or price_alert or _last"))
    found = []
    for number, cfg in enumerate(settings, 1):
        passed = rows.filter(F.col("cand") & (F.col("trade_volume") >= F.col("mean_h") * F.lit(float(cfg.volume_ratio))))
        clusters = with_group_start(passed, ["code"], "tick_no", n, DEFAULT_OFFSET_BUCKET, "cluster")
        moved = rows.filter("price_alert").filter(F.abs("pct") >= float(cfg.price_threshold_pct))
        found += [x.select(F.lit(number).alias("setting"), "code", F.lit(kind).alias("alert_type"), "raw_timestamp")
                  for kind, x in (("volume", score_clusters(clusters, cfg, K.ALERTS)), ("price", moved))]
    alerts = reduce(DataFrame.unionByName, found)
    key = ["setting", "code"]
    alerts = with_group_start(alerts, [*key, "alert_type"], "raw_timestamp", quiet_ms, bucket_ms, "_start")
    counts = [c for kind in ("price", "volume") for c in (
        F.count_if(F.col("alert_type") == kind).alias(f"{kind}_alerts"),
        F.count_distinct(F.when(F.col("alert_type") == kind, F.col("_start"))).alias(f"{kind}_incidents"))]
    codes = rows.filter("_last").select("code", F.explode(F.sequence(F.lit(1), F.lit(len(settings)))).alias("setting"))
    names = ["price_alerts", "volume_alerts", "price_incidents", "volume_incidents"]
    return codes.join(alerts.groupBy(*key).agg(*counts), key, "left").na.fill(0, names).select(*key, *names)


def clean_volume_baseline(ticks: DataFrame, cfg: DetectorConfig = DEFAULT,
                          ordering: Ordering = BY_OFFSET) -> DataFrame:
    """Per tick: the baseline's size, median, MAD and score, both volume tests and the outcome.

    Outside clusters the baseline is the plain window, so its statistics
    come from array expressions; inside clusters the NumPy step supplies them.
    The windows run once: every row is staged with its plain statistics,
    and cluster rows keep the previous volumes on the cluster's first tick,
    the only list the step reads.
    """
    n, thr = cfg.window, float(cfg.z_threshold)
    scored = score_ticks(ticks, cfg, ordering, keep_lists=True).drop("prev_prices")
    rows = stats.with_median_mad(scored, "prev_vols", "b_median", "b_mad")
    rows = (rows
            .withColumn("b_count", F.col("n_prev"))
            .withColumn("z", F.when(F.col("b_count") == n, stats.modified_z(
                F.col("trade_volume"), F.col("b_median"), F.col("b_mad"), cfg.z_scale)))
            .withColumn("z_pass", F.coalesce(F.abs(F.col("z")) >= thr, F.lit(False)))
            .withColumn("ratio_pass", F.coalesce(F.col("cand"), F.lit(False)))
            .withColumn("volume_alert", (F.col("b_count") == n) & F.col("z_pass") & F.col("ratio_pass"))
            .withColumn("prev_vols", F.when(F.col("is_start"), F.col("prev_vols"))))
    cols = ["code", "seq", "b_count", "b_median", "b_mad", "z", "mean_h", "z_pass", "ratio_pass", "volume_alert"]
    staged = _materialize(rows)
    plain = staged.filter(~F.col("tainted")).select(*cols)
    inside = run_clusters(staged.filter("tainted"), cfg, K.BASELINE)
    return plain.unionByName(inside.select(*cols))


def detector_state(ticks: DataFrame, cfg: DetectorConfig = DEFAULT,
                   ordering: Ordering = BY_OFFSET, alerts: DataFrame | None = None) -> DataFrame:
    """Per market, the three buffers after its last tick, oldest first.

    The baseline has the last N volumes that raised no volume alert, so the
    alerts tell which ticks it leaves out. ``alerts`` are those of
    :func:`detect_alerts` over the same ticks, if they are known already.
    """
    n = cfg.window
    if alerts is None:
        alerts = _materialize(volume_alerts(ticks, cfg, ordering))
    key = ["code", "seq", "trade_volume"]
    order = list(ordering.order)
    rows = (ticks.select(*dict.fromkeys([*key, "trade_price", *order]))
            .withColumn(BUCKET, ordering.bucket_col()))

    def latest(df: DataFrame) -> DataFrame:
        """The last N ticks of each market, picked in each bucket first so that a large market is divided."""
        for by in (["code", BUCKET], ["code"]):
            w = Window.partitionBy(*by).orderBy(*[F.desc(c) for c in order])
            df = df.withColumn("_back", F.row_number().over(w)).filter(F.col("_back") <= n)
        return df

    def listed(column: str) -> Column:
        return F.transform(F.sort_array(F.collect_list(F.struct((-F.col("_back")).alias("at"), F.col(column).alias("x")))),
                           lambda s: s["x"])

    alerted = alerts.filter("alert_type = 'volume'").groupBy(*key).agg(F.count(F.lit(1)).alias("_alerts"))
    marked = lookup_join(rows, alerted, key)
    # Of equal ticks as many are left out as raised an alert.
    equal = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    spared = (marked.filter("_alerts is not null").withColumn("_equal", equal)
              .filter("_equal > _alerts").drop("_equal"))
    calm = marked.filter("_alerts is null").unionByName(spared)
    last = latest(rows).groupBy("code").agg(listed("trade_price").alias("price"), listed("trade_volume").alias("volume_history"))
    return (last.join(latest(calm).groupBy("code").agg(listed("trade_volume").alias("volume_baseline")), "code")
            .select("code", "price", "volume_history", "volume_baseline"))

"""Jobs that look back over the feed, against plain models; made-up rows put groups across bucket edges."""

import math
import random
import tempfile
from collections import defaultdict

import pytest
from helpers import ticks_df
from pyspark.sql import functions as F

from tickwatch.config import DetectorConfig
from tickwatch.operators import candles, compare, decode, detect, incidents, outcomes, repair
from tickwatch.operators.detect import Ordering
from tickwatch.operators.sequence import offset_bucket
from tickwatch.plans import batch
from tickwatch.sources.tables import read_table
from tickwatch.sources.topics import read_topic


def same(got, want):
    """Equal rows in any order, numbers within rounding."""
    plain = lambda rows: sorted((tuple(r) for r in rows), key=lambda r: repr([x for x in r if not isinstance(x, float)]))
    got, want = plain(got), plain(want)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(a == pytest.approx(b, rel=1e-9, abs=1e-12) if isinstance(b, float) else a == b
                   for a, b in zip(g, w)), (g, w)


def identity(r):
    return r.code, r.alert_type, r.raw_timestamp, r.trade_price, r.trade_volume


# ---- repair ---------------------------------------------------------------------

def test_a_repaired_topic_is_complete(spark, sf0001):
    out = tempfile.mkdtemp(prefix="repair-") + "/topic"
    key = lambda r: (r.code, r.trade_price, r.trade_volume, r.raw_timestamp)
    listed = {r.code: r.partition for r in read_table(spark, sf0001, "symbol_partitions").collect()}
    delivered = {key(r) for r in batch.decode_tick_records(spark, sf0001).collect()}
    want = {}
    for r in decode.raw_records_as_ticks(read_table(spark, sf0001, "raw_topic")).collect():
        if r.code in listed and key(r) not in delivered:
            want[key(r)] = min(r.seq, want.get(key(r), math.inf))
    missing = batch.repair_tick_topic(spark, sf0001, out=out).collect()
    assert {key(r): (r.raw_offset, r.partition) for r in missing} == {k: (o, listed[k[0]]) for k, o in want.items()}
    assert len(missing) == len(want) > 100
    published = decode.decode_tick_records(read_topic(spark, out)).collect()
    assert sorted(map(key, published)) == sorted(want) and all(r.partition == listed[r.code] for r in published)
    ends = {r.partition: r.end for r in read_table(spark, sf0001, "tick_topic").groupBy("partition")
            .agg(F.max("offset").alias("end")).collect()}
    assert all(r.seq > ends.get(r.partition, -1) for r in published)
    assert len({(r.partition, r.seq) for r in published}) == len(published)
    by_code = defaultdict(list)
    for r in sorted(published, key=lambda r: r.seq):
        by_code[r.code].append((r.raw_timestamp, want[key(r)]))
    assert all(order == sorted(order) for order in by_code.values())
    assert {bytes(r.key).decode() for r in read_topic(spark, out).collect()} == set(by_code)
    assert batch.repair_tick_topic(spark, sf0001, out=out).count() == 0


def test_ticks_match_whatever_their_number_text(spark):
    raw = ticks_df(spark, [(100, 1), (100, 1), (0.0, 2)], "A").unionByName(ticks_df(spark, [(1, 1)], "unlisted"))
    raw = raw.withColumn("raw_timestamp", F.lit(5).cast("long"))
    got = ticks_df(spark, [(-0.0, 2.0)], "A").withColumn("raw_timestamp", F.lit(5).cast("long"))
    listed = spark.createDataFrame([("A", 3)], "code string, partition int")
    rows = repair.missing_ticks(raw, got, listed).collect()
    assert [(r.trade_price, r.partition, r.raw_offset) for r in rows] == [(100.0, 3, 1)]


# ---- outcomes -------------------------------------------------------------------

def model_price(ticks, at):
    """The price at a time, from one market's (raw_timestamp, seq, price)."""
    before = [t for t in ticks if t[0] <= at]
    return max(before)[2] if before and at <= max(ticks)[0] else None


@pytest.mark.parametrize("bucket_ms", [1_000, 60_000, 10**9])
def test_prices_as_of_a_time(spark, bucket_ms):
    rng = random.Random(bucket_ms)
    ticks, asked = [], []
    for code in "AB":
        # Late ticks, ticks of one instant, and pauses of many buckets.
        now = 1_700_000_000_000
        for seq in range(300):
            now += rng.choice([0, 1, 700, 5_000, 400_000 if seq % 60 == 0 else 90])
            ticks.append((code, now - rng.choice([0, 0, 0, 9_000]), seq, float(rng.randint(1, 99))))
        asked += [(code, rng.randint(1_699_999_990_000, now + 50_000), i) for i in range(200)]
    asked += [("C", 1_700_000_000_000, 0), ("A", None, 999), (None, 5, 1)]
    table = spark.createDataFrame(ticks, "code string, raw_timestamp long, seq long, trade_price double")
    questions = spark.createDataFrame(asked, "code string, at long, seq long")
    got = outcomes.price_as_of(table, questions, "at", "price", bucket_ms).collect()
    own = {c: [t[1:] for t in ticks if t[0] == c] for c in "AB"}
    same(got, [(c, at, i, model_price(own[c], at) if c in own and at is not None else None) for c, at, i in asked])


def test_alert_outcomes(spark, sf0001):
    own = defaultdict(list)
    for r in batch.decode_tick_records(spark, sf0001).collect():
        own[r.code].append((r.raw_timestamp, r.seq, r.trade_price))
    want = []
    for r in batch.detect_alerts(spark, sf0001).collect():
        for minutes in (1, 5, 15):
            later = model_price(own[r.code], r.raw_timestamp + minutes * 60_000)
            change = None if later is None or r.trade_price == 0 else (later - r.trade_price) / r.trade_price * 100
            want.append((r.code, r.seq, r.alert_type, minutes, r.rate, r.trade_price, r.raw_timestamp, later, change))
    same(batch.alert_outcomes(spark, sf0001).collect(), want)
    assert any(w[-1] for w in want) and any(w[-2] is None for w in want)


# ---- incidents ------------------------------------------------------------------

def model_incidents(alerts, quiet_ms):
    once = {}
    for r in alerts:
        once[identity(r)] = min(r.rate, once.get(identity(r), math.inf))
    groups = defaultdict(list)
    for (code, kind, ms, _, _), rate in sorted(once.items(), key=lambda x: x[0][2]):
        open_ = groups[code, kind]
        if open_ and ms - open_[-1][-1][0] <= quiet_ms:
            open_[-1].append((ms, rate))
        else:
            open_.append([(ms, rate)])
    return [(*key, g[0][0], g[-1][0], len(g), max((abs(rate), rate) for _, rate in g)[1])
            for key, own in groups.items() for g in own]


@pytest.mark.parametrize("quiet_ms, bucket_ms", [(60_000, 3_600_000), (60_000, 10_000), (30_000, 3_000)])
def test_incidents(spark, sf001, quiet_ms, bucket_ms):
    alerts = batch.decode_alert_records(spark, sf001)
    want = model_incidents(alerts.collect(), quiet_ms)
    # With narrow buckets one incident lies in several of them, and so in several tasks.
    assert max(end - start for _, _, start, end, _, _ in want) > 20_000
    same(incidents.alert_incidents(alerts, quiet_ms, bucket_ms).collect(), want)


# ---- latency --------------------------------------------------------------------

def test_latency_percentiles_are_exact(spark, sf001):
    records = read_table(spark, sf001, "alert_topic")
    first = defaultdict(dict)
    times = {(r.topic, r.partition, r.offset): r.us for r in records.select(
        "topic", "partition", "offset", F.unix_micros("timestamp").alias("us")).collect()}
    for r in batch.decode_alert_records(spark, sf001).collect():
        us = times[r.topic, r.partition, r.offset]
        first[identity(r)][r.detector] = min(us, first[identity(r)].get(r.detector, us))
    want = []
    for own, other in (("plain", "stream"), ("stream", "plain")):
        for kind in ("price", "volume"):
            rows = [(t[own] / 1000 - key[2], t.get(other, -1), t[own]) for key, t in first.items() if own in t and key[1] == kind]
            ms = sorted(r[0] for r in rows)
            want.append((own, kind, len(ms), *[ms[-(-len(ms) * p // 100) - 1] for p in (50, 95, 99)], ms[-1],
                         sum(r[1] >= 0 for r in rows), sum(r[1] > r[2] for r in rows)))
    got = batch.alert_latency(spark, sf001).collect()
    for g, w in zip(sorted(map(tuple, got)), sorted(want)):
        assert g == pytest.approx(w, abs=1e-3)
    assert len(got) == len(want)


def test_latencies_with_ties_and_one_alert(spark):
    ms = [5, 5, 5, 5, 7, -3, 5, 9, 9, 9.5]
    rows = [("plain", "price", i, float(x)) for i, x in enumerate(ms)] + [("stream", "volume", 0, 1.0)]
    alerts = spark.createDataFrame(rows, "detector string, alert_type string, i long, late double").selectExpr(
        "detector", "alert_type", "'A' as code", "1000 + i as raw_timestamp", "1D as trade_price", "1D as trade_volume",
        "timestamp_micros(cast((1000 + i + late) * 1000 as long)) as broker_time")
    got = sorted(map(tuple, compare.alert_latency(alerts).collect()))
    assert got == [("plain", "price", 10, 5.0, 9.5, 9.5, 9.5, 0, 0), ("stream", "volume", 1, 1.0, 1.0, 1.0, 1.0, 0, 0)]


# ---- candles --------------------------------------------------------------------

def model_candles(ticks):
    minutes = defaultdict(set)
    for code, ms, price, volume in ticks:
        minutes[code, ms // 60_000 * 60].add((ms, price, volume))
    return [(code, minute, min(t)[1], max(p for _, p, _ in t), min(p for _, p, _ in t), max(t)[1],
             math.fsum(v for _, _, v in t), len(t)) for (code, minute), t in minutes.items()]


def test_minute_candles(spark, sf001):
    ticks = decode.frames_to_ticks(read_table(spark, sf001, "ticker_frames"))
    want = model_candles([(r.code, r.raw_timestamp, r.trade_price, r.trade_volume) for r in ticks.collect()])
    plain = lambda df: df.withColumn("minute", F.unix_seconds("minute")).collect()
    same(plain(candles.minute_candles(ticks)), want)
    # Frames that land again change nothing.
    same(plain(candles.minute_candles(ticks.unionByName(ticks.limit(500)))), want)
    odd = [("A", -1, 5.0, 1.0), ("A", 0, 0.0, 1.0), ("A", 59_999, 2.0, 1.0), ("A", 59_999, 3.0, 0.5), ("a", 60_000, 1.0, 0.0)]
    made_up = spark.createDataFrame(odd, "code string, raw_timestamp long, trade_price double, trade_volume double")
    same(plain(candles.minute_candles(made_up)), model_candles(odd))


# ---- clusters -------------------------------------------------------------------

def model_clusters(ticks, n, ratio):
    """ticks: (code, seq, volume). Clusters, most ticks and widest seq span per market."""
    own = defaultdict(list)
    for code, seq, volume in sorted(ticks, key=lambda t: t[1]):
        own[code].append((seq, volume))
    out = []
    for code, rows in own.items():
        clusters = []
        for i in range(n, len(rows)):
            if rows[i][1] >= ratio * sum(v for _, v in rows[i - n:i]) / n:
                if clusters and i - clusters[-1][1] - 1 < n:
                    clusters[-1][1] = i
                else:
                    clusters.append([i, i])
        out.append((code, len(clusters), max((b - a + 1 for a, b in clusters), default=0),
                    max((rows[b][0] - rows[a][0] for a, b in clusters), default=0)))
    return out


@pytest.mark.parametrize("width, n, ratio", [(1 << 20, 50, 10.0), (64, 50, 10.0), (64, 7, 2.0), (1_000, 7, 2.0)])
def test_cluster_sizes(spark, sf001, width, n, ratio):
    ticks = batch.valid_ticks(spark, sf001)
    want = model_clusters([(r.code, r.seq, r.trade_volume) for r in ticks.collect()], n, ratio)
    got = detect.cluster_sizes(ticks, DetectorConfig(window=n, volume_ratio=ratio),
                               Ordering(bucket=lambda: offset_bucket(F.col("seq"), width)))
    same(got.collect(), want)


# ---- market-wide alerts, delivery faults, backtests ---------------------------------

@pytest.mark.parametrize("reach_ms, bucket_ms", [(60_000, 3_600_000), (60_000, 7_000), (500, 1_000)])
def test_market_wide_alerts(spark, sf001, reach_ms, bucket_ms):
    alerts = batch.decode_alert_records(spark, sf001)
    once = {}
    for r in alerts.collect():
        once[identity(r)] = min(r.rate, once.get(identity(r), math.inf))
    way = lambda x: (x > 0) - (x < 0)
    want = [(*key, rate, len({k[0] for k, other in once.items() if k[0] != key[0] and k[1] == key[1]
                              and way(other) == way(rate) and abs(k[2] - key[2]) <= reach_ms}))
            for key, rate in once.items()]
    assert len({w[-1] for w in want}) > 1
    same(incidents.market_wide_alerts(alerts, reach_ms, bucket_ms).collect(), want)


def test_delivery_faults(spark, sf001):
    from model import detect as model_detect

    ticks = batch.decode_tick_records(spark, sf001).collect()
    counts = defaultdict(lambda: [0, 0])
    trades = sorted({(r.code, r.raw_timestamp, r.trade_price, r.trade_volume) for r in ticks})
    for side, rows in enumerate(([(r.code, r.seq, r.trade_price, r.trade_volume, r.raw_timestamp) for r in ticks],
                                 [(c, i, p, v, ms) for i, (c, ms, p, v) in enumerate(trades)])):
        tick = {(r[0], r[1]): r for r in rows}
        for code, seq, kind in model_detect([r[:4] for r in rows]):
            _, _, p, v, ms = tick[code, seq]
            counts[code, kind, ms, p, v][side] += 1
    want = [(*key, *n) for key, n in counts.items() if n[0] != n[1]]
    assert len(want) > 5
    same(batch.delivery_fault_alerts(spark, sf001).collect(), want)


def test_backtest(spark, sf001):
    from model import detect as model_detect

    ticks = batch.decode_tick_records(spark, sf001).collect()
    times = {(r.code, r.seq): r.raw_timestamp for r in ticks}
    want = []
    for number, (z, ratio, pct) in enumerate(batch.BACKTEST_SETTINGS, 1):
        found = defaultdict(list)
        for code, seq, kind in model_detect([(r.code, r.seq, r.trade_price, r.trade_volume) for r in ticks],
                                            z_thr=z, ratio=ratio, pct_thr=pct):
            found[code, kind].append(times[code, seq])
        opened = lambda ms: sum(i == 0 or t - ms[i - 1] > 60_000 for i, t in enumerate(ms))
        for code in {r.code for r in ticks}:
            price, volume = (sorted(found[code, k]) for k in ("price", "volume"))
            want.append((number, code, len(price), len(volume), opened(price), opened(volume)))
    same(batch.backtest_thresholds(spark, sf001).collect(), want)
    with pytest.raises(ValueError):
        detect.backtest(batch.valid_ticks(spark, sf001), [DetectorConfig(), DetectorConfig(window=7)], 1)

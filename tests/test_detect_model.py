"""The Spark detectors against the sequential model on the sf0.01 tick topic."""

import duckdb
import pytest
from model import detect as model_detect
from model import valid_tick
from pyspark.sql import functions as F

from tickwatch.config import DetectorConfig
from tickwatch.operators import detect, sequence
from tickwatch.operators.detect import Ordering
from tickwatch.plans import batch


@pytest.fixture(scope="module")
def model_ticks(sf001):
    recs = duckdb.execute(
        f"""SELECT "offset", decode(value) FROM '{sf001}/tick_topic.parquet'""").fetchall()
    out = []
    for off, text in recs:
        t = valid_tick(text)
        if t:
            out.append((t[0], off, t[1], t[2]))
    return out


def as_dict(rows):
    return {(r.code, r.seq, r.alert_type): r.rate for r in rows}


def assert_same(expected, got):
    assert set(expected) == set(got)
    for k, rate in expected.items():
        assert got[k] == pytest.approx(rate, rel=1e-12, abs=1e-12), k


@pytest.mark.parametrize("width", [None, 64, 1000])
def test_detect_alerts_matches_model(spark, sf001, model_ticks, width):
    ordering = Ordering(bucket=lambda: sequence.offset_bucket(F.col("seq"), width)) if width else detect.BY_OFFSET
    got = as_dict(detect.detect_alerts(batch.valid_ticks(spark, sf001), ordering=ordering).collect())
    assert_same(model_detect(model_ticks), got)


def test_high_z_threshold_changes_baseline(spark, sf001, model_ticks):
    cfg = DetectorConfig(z_threshold=50.0)
    got = as_dict(detect.detect_alerts(batch.valid_ticks(spark, sf001), cfg).collect())
    assert_same(model_detect(model_ticks, z_thr=50.0), got)


def test_short_window(spark, sf001, model_ticks):
    cfg = DetectorConfig(window=7, z_threshold=3.0, volume_ratio=2.0, price_threshold_pct=0.5)
    got = as_dict(detect.detect_alerts(batch.valid_ticks(spark, sf001), cfg).collect())
    assert_same(model_detect(model_ticks, n=7, z_thr=3.0, ratio=2.0, pct_thr=0.5), got)


def test_clean_baseline_agrees_with_alerts(spark, sf001):
    ticks = batch.valid_ticks(spark, sf001)
    rows = detect.clean_volume_baseline(ticks).collect()
    assert len(rows) == ticks.count()
    flagged = {(r.code, r.seq) for r in rows if r.volume_alert}
    vol = {(r.code, r.seq) for r in detect.volume_alerts(ticks).collect()}
    assert flagged == vol
    for r in rows:
        assert r.b_count <= 50
        if r.b_count < 50:
            assert r.z is None and not r.volume_alert


def test_detector_state_resumes(spark, sf001, model_ticks):
    """Scoring later ticks from the state equals scoring everything from the start."""
    from tickwatch.config import DEFAULT
    from tickwatch.operators.baseline import advance_state

    ticks = batch.valid_ticks(spark, sf001)
    cut = sorted(t[1] for t in model_ticks)[len(model_ticks) // 2]
    first = ticks.filter(F.col("seq") < cut)
    state = {r.code: (r.price, r.volume_history, r.volume_baseline)
             for r in detect.detector_state(first).collect()}
    full = model_detect(model_ticks)
    import pandas as pd
    later = pd.DataFrame([t for t in model_ticks if t[1] >= cut], columns=["code", "seq", "trade_price", "trade_volume"])
    got = {}
    for code, part in later.groupby("code"):
        part = part.sort_values("seq")
        alerts, _ = advance_state(state.get(code, ([], [], [])), part, DEFAULT)
        for r, kind, rate in alerts:
            got[(code, int(r.seq), kind)] = rate
    expected = {k: v for k, v in full.items() if k[1] >= cut}
    assert_same(expected, got)


@pytest.fixture
def tiny_arrow_batches(spark):
    """Arrow batches of three rows, so every cluster longer than that is scored in pieces."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    old = spark.conf.get(key)
    spark.conf.set(key, "3")
    yield
    spark.conf.set(key, old)


def test_clusters_split_across_batches(spark, sf001, model_ticks, tiny_arrow_batches):
    cfg = DetectorConfig(window=7, z_threshold=3.0, volume_ratio=2.0, price_threshold_pct=0.5)
    ticks = batch.valid_ticks(spark, sf001)
    got = as_dict(detect.detect_alerts(ticks, cfg).collect())
    expected = model_detect(model_ticks, n=7, z_thr=3.0, ratio=2.0, pct_thr=0.5)
    assert_same(expected, got)
    rows = detect.clean_volume_baseline(ticks, cfg).collect()
    assert len(rows) == ticks.count()
    flagged = {(r.code, r.seq) for r in rows if r.volume_alert}
    assert flagged == {(k[0], k[1]) for k in expected if k[2] == "volume"}


@pytest.mark.parametrize("bucket_rows", [1 << 20, 64])
def test_replay_frames_matches_model(spark, sf001, bucket_rows):
    """Frames ordered by trade time, price and volume; narrow buckets put many halos across bucket edges."""
    from tickwatch.operators import decode
    from tickwatch.sources.tables import read_table

    frames = decode.frames_to_ticks(read_table(spark, sf001, "ticker_frames"))
    rows = sorted((r.code, r.raw_timestamp, r.trade_price, r.trade_volume)
                  for r in frames.select("code", "raw_timestamp", "trade_price", "trade_volume").collect())
    ticks, count = [], {}
    for code, _ts, price, volume in rows:
        count[code] = count.get(code, 0) + 1
        ticks.append((code, count[code], price, volume))
    got = as_dict(batch.replay_frames_to_alerts(spark, sf001, bucket_rows=bucket_rows).collect())
    assert_same(model_detect(ticks), got)

"""Properties of the detectors on generated feeds, against the sequential model.

Feeds are made up for the test: a few markets, volumes that alternate
between a base level and bursts of spikes, and prices that step. Offsets are
sparse and buckets are tiny, so bucket halos and clusters that cross bucket
boundaries occur in every example.
"""

import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from model import detect as model_detect
from pyspark.sql import functions as F

from tickwatch.config import DetectorConfig
from tickwatch.operators import detect, sequence
from tickwatch.operators.detect import Ordering
from tickwatch.schemas import TICK

CFG = DetectorConfig(window=6, z_threshold=2.0, volume_ratio=2.5, price_threshold_pct=1.0)


def make_feed(seed, n_markets, length):
    rng = random.Random(seed)
    rows = []
    offset = 0
    for i in range(length * n_markets):
        code = f"M{rng.randrange(n_markets)}"
        base = 1.0 + (i % 3)
        vol = base * (rng.choice([1, 1, 1, 1, 5, 9]) if rng.random() < 0.3 else 1) + rng.random() * 0.1
        if rng.random() < 0.05:
            vol = float(rng.choice([1, 2]))
        price = 100.0 + (3.0 if (i // 17) % 2 else 0.0) + rng.choice([0.0, 0.5, -0.5])
        offset += rng.randrange(1, 4)
        rows.append((0, offset, code, price, vol, 1_700_000_000_000 + offset, None))
    return rows


def spark_alerts(spark, rows, width, shuffle_seed=None):
    if shuffle_seed is not None:
        rows = rows[:]
        random.Random(shuffle_seed).shuffle(rows)
    df = spark.createDataFrame(rows, TICK).withColumn(
        "timestamp", F.timestamp_seconds(F.floor(F.col("raw_timestamp") / 1000)))
    ordering = Ordering(bucket=lambda: sequence.offset_bucket(F.col("seq"), width))
    out = detect.detect_alerts(df, CFG, ordering).collect()
    return {(r.code, r.seq, r.alert_type): r.rate for r in out}


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(seed=st.integers(0, 10_000), n_markets=st.integers(1, 3), width=st.sampled_from([4, 9, 40]))
def test_matches_model_with_small_buckets(spark, seed, n_markets, width):
    rows = make_feed(seed, n_markets, 80)
    expected = model_detect([(r[2], r[1], r[3], r[4]) for r in rows], n=CFG.window,
                            z_thr=CFG.z_threshold, ratio=CFG.volume_ratio, pct_thr=CFG.price_threshold_pct)
    got = spark_alerts(spark, rows, width, shuffle_seed=seed)
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, rel=1e-12, abs=1e-12)


def test_markets_do_not_affect_each_other(spark):
    rows = make_feed(7, 3, 80)
    both = spark_alerts(spark, rows, 9)
    alone = spark_alerts(spark, [r for r in rows if r[2] == "M1"], 9)
    assert alone == {k: v for k, v in both.items() if k[0] == "M1"}


def test_appending_ticks_keeps_earlier_alerts(spark):
    rows = make_feed(11, 2, 80)
    full = spark_alerts(spark, rows, 9)
    cut = rows[len(rows) // 2][1]
    head = spark_alerts(spark, [r for r in rows if r[1] < cut], 9)
    assert head == {k: v for k, v in full.items() if k[1] < cut}

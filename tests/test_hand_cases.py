"""Boundary cases of the two alert rules on one market."""

import pytest
from helpers import WARM, ticks_df

from tickwatch.operators import detect


def alerts(spark, rows):
    out = detect.detect_alerts(ticks_df(spark, rows)).collect()
    return sorted((r.seq, r.alert_type, r.rate) for r in out)


def test_still_warming_up(spark):
    assert alerts(spark, WARM[:49] + [(200.0, 1000.0)]) == []


def test_ratio_on_threshold(spark):
    got = alerts(spark, WARM + [(100.0, 15.0)])
    assert [(s, k) for s, k, _ in got] == [(51, "volume")]
    assert got[0][2] == pytest.approx(18.2115, abs=1e-9)


def test_ratio_just_under(spark):
    assert alerts(spark, WARM + [(100.0, 14.99)]) == []


def test_zero_mad(spark):
    assert alerts(spark, [(100.0, 1.0)] * 50 + [(100.0, 1000.0)]) == []


def test_volume_collapse(spark):
    rows = [(100.0, 100.0 if i % 2 == 0 else 101.0) for i in range(50)] + [(100.0, 0.0)]
    assert alerts(spark, rows) == []


@pytest.mark.parametrize("price,rate", [(101.5, 1.5), (98.5, -1.5)])
def test_price_on_threshold(spark, price, rate):
    got = alerts(spark, WARM + [(price, 1.0)])
    assert [(s, k) for s, k, _ in got] == [(51, "price")]
    assert got[0][2] == pytest.approx(rate, abs=1e-9)


def test_price_just_under(spark):
    assert alerts(spark, WARM + [(101.49, 1.0)]) == []


def test_both_rules(spark):
    got = alerts(spark, WARM + [(110.0, 100.0)])
    assert [(s, k) for s, k, _ in got] == [(51, "price"), (51, "volume")]
    rates = {k: r for _, k, r in got}
    assert rates["volume"] == pytest.approx(132.8765, abs=1e-9)
    assert rates["price"] == pytest.approx(10.0, abs=1e-9)


def test_volume_burst_keeps_spikes_out_of_baseline(spark):
    got = alerts(spark, WARM + [(100.0, 100.0)] * 8)
    vol = [(s, r) for s, k, r in got if k == "volume"]
    assert [s for s, _ in vol] == [51, 52, 53, 54, 55]
    for _, r in vol:
        assert r == pytest.approx(132.8765, abs=1e-9)


def test_price_step(spark):
    rows = WARM + [(110.0, 1.0 if i % 2 == 0 else 2.0) for i in range(60)]
    got = [(s, r) for s, k, r in alerts(spark, rows) if k == "price"]
    assert [s for s, _ in got] == list(range(51, 93))
    assert got[0][1] == pytest.approx(10.0, abs=1e-9)
    assert got[-1][1] == pytest.approx(1.6635859519, abs=1e-9)


def test_zero_mean_price_gives_no_alert(spark):
    assert alerts(spark, [(0.0, 1.0)] * 50 + [(100.0, 1.0)]) == []


def test_duplicate_tick_scored_twice(spark):
    got = alerts(spark, WARM + [(110.0, 1.0), (110.0, 1.0)])
    assert [(s, k) for s, k, _ in got] == [(51, "price"), (52, "price")]

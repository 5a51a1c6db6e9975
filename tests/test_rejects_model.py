"""Reject reasons against Python's JSON reader, on the sf0.01 tables and the odd copy."""

import os

import duckdb
import pytest
from model import FRAME_REQUIRED, TICK_REQUIRED, reject_reason

from tickwatch.plans import batch




@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    return path


def test_frame_rejects(spark, folder):
    rows = duckdb.execute(f"SELECT landed_file, line_no, payload FROM '{folder}/ticker_frames.parquet'").fetchall()
    expected = {(a, b): reject_reason(p, FRAME_REQUIRED) for a, b, p in rows}
    expected = {k: v for k, v in expected.items() if v}
    got = {(r.landed_file, r.line_no): r.reason for r in batch.frame_rejects(spark, folder).collect()}
    assert got == expected


def test_tick_rejects(spark, folder):
    rows = duckdb.execute(
        f"""SELECT "partition", "offset", decode(value) FROM '{folder}/tick_topic.parquet'""").fetchall()
    expected = {(a, b): reject_reason(p, TICK_REQUIRED) for a, b, p in rows}
    expected = {k: v for k, v in expected.items() if v}
    got = {(r.partition, r.offset): r.reason for r in batch.tick_record_rejects(spark, folder).collect()}
    assert got == expected


def test_detect_on_odd_rows(spark, folder):
    from model import detect, valid_tick

    recs = duckdb.execute(f"""SELECT "offset", decode(value) FROM '{folder}/tick_topic.parquet'""").fetchall()
    ticks = [(t[0], off, t[1], t[2]) for off, s in recs if (t := valid_tick(s))]
    expected = detect(ticks)
    got = {(r.code, r.seq, r.alert_type): r.rate for r in batch.detect_alerts(spark, folder).collect()}
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, rel=1e-12, abs=1e-12)

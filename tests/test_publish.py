"""Published records and messages against plain models; the alerts at the end are made up."""

import json
import tempfile
from collections import defaultdict
from datetime import datetime, timezone
from decimal import Decimal

import pytest
from model import FRAME_REQUIRED, reject_reason

from tickwatch.operators import notify
from tickwatch.plans import batch
from tickwatch.sources.tables import read_table
from tickwatch.sources.topics import read_topic


@pytest.fixture(scope="module")
def listed(spark, sf0001):
    return {r.code: r.partition for r in read_table(spark, sf0001, "symbol_partitions").collect()}


@pytest.fixture(scope="module")
def ticks(spark, sf0001):
    return batch.decode_tick_records(spark, sf0001).collect()


def fields(r):
    return {"code": r.code, "trade_price": r.trade_price, "trade_volume": r.trade_volume, "raw_timestamp": r.raw_timestamp,
            "timestamp": int(r.timestamp.replace(tzinfo=timezone.utc).timestamp()), "seq": r.seq}


def test_encoded_ticks(spark, sf0001, ticks):
    got = {(r.partition, r.seq): (r.key, json.loads(r.value)) for r in batch.encode_tick_records(spark, sf0001).collect()}
    assert got == {(r.partition, r.seq): (r.code, fields(r)) for r in ticks}


def test_tick_topic_keeps_each_markets_order(spark, sf0001, ticks, listed):
    out = tempfile.mkdtemp(prefix="topic-") + "/out"
    rows = batch.write_tick_topic(spark, sf0001, out=out).collect()
    want = {(r.code, r.seq): fields(r) for r in ticks if r.code in listed}
    assert {(r.code, r.seq): json.loads(r.value) for r in rows} == want and len(rows) == len(want)
    assert all(r.key == r.code and r.partition == listed[r.code] for r in rows)
    by_partition = defaultdict(list)
    for r in rows:
        by_partition[r.partition].append((r.offset, r.seq))
    for own in by_partition.values():
        own.sort()
        assert [o for o, _ in own] == list(range(len(own))) and [s for _, s in own] == sorted(s for _, s in own)


def model_records(frames, listed):
    """(topic, key, partition, value) of the records that landed payloads give, in order of their lines."""
    out = []
    for _, _, text in sorted(frames, key=lambda r: r[:2]):
        try:
            o = json.loads(text or "")
        except ValueError:
            continue
        if not isinstance(o, dict) or not isinstance(o.get("code"), str):
            continue
        out.append(("raw", o["code"], None, json.dumps(o, sort_keys=True)))
        if o["code"] in listed and reject_reason(text, FRAME_REQUIRED) is None:
            tick = {"code": o["code"], "trade_price": float(o["trade_price"]), "trade_volume": float(o["trade_volume"]),
                    "raw_timestamp": o["timestamp"], "timestamp": o["timestamp"] // 1000}
            out.append(("compact", o["code"], listed[o["code"]], json.dumps(tick, sort_keys=True)))
    return out


def test_frames_fan_out_into_both_topics(spark, sf0001, listed):
    frames = [tuple(r) for r in read_table(spark, sf0001, "ticker_frames").select("landed_file", "line_no", "payload").collect()]
    want = model_records(frames, listed)
    out = tempfile.mkdtemp(prefix="published-") + "/out"
    batch.bounded_latency_publish(spark, sf0001, out=out)
    rows = read_topic(spark, f"{out}/*").orderBy("topic", "partition", "offset").collect()
    plain = [(r.topic, bytes(r.key).decode(), r.partition if r.topic == "compact" else None,
              json.dumps(json.loads(bytes(r.value)), sort_keys=True)) for r in rows]
    for topic in ("raw", "compact"):
        for code in {w[1] for w in want}:
            own = lambda records: [r for r in records if r[:2] == (topic, code)]
            assert own(plain) == own(want)
    assert len(plain) == len(want)


def test_messages(spark):
    at = datetime(2026, 3, 2, 0, 1, 5)
    alerts = [("KRW-BTC", "price", at, 144_920_000.0, 0.00012345, -1.5), ("A-B", "volume", at, 3.0129e-05, 1e12, 37.25),
              ("A-B", "other", at, 0.0, 100.0, 1.0)]
    table = spark.createDataFrame(alerts, "code string, alert_type string, timestamp timestamp, trade_price double, "
                                          "trade_volume double, rate double")
    for r, (code, kind, _, price, volume, rate) in zip(notify.render_notifications(table).collect(), alerts):
        title, *lines = r.text.split("\n")
        assert title == f"*{code} {kind} alert*" and lines[0] == "- :calendar: time: 2026-03-02 00:01:05"
        for line, name, value in zip(lines[1:], (":dollar: price", ":receipt: volume", ":bar_chart: rate"), (price, volume, rate)):
            text = line.removeprefix(f"- {name}: ")
            assert text != line and "e" not in text.lower() and abs(Decimal(text) - Decimal(value)) < Decimal("1e-6")
        assert json.loads(r.payload) == {"text": r.text, "username": "Alert Bot", "icon_emoji": r.icon_emoji}
        assert r.icon_emoji == (":whale2:" if kind == "price" else ":rotating_light:")
    seoul = notify.render_notifications(table, "Asia/Seoul").first()
    assert "time: 2026-03-02 09:01:05" in seoul.text

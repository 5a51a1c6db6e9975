"""Silences of markets against a plain model, for several splits of the feed and across a restart."""

import json
import tempfile
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from helpers import tick_json
from model import valid_tick
from pyspark.sql import functions as F

from tickwatch.operators import silences as ops
from tickwatch.schemas import ENVELOPE
from tickwatch.streaming import silences

START = datetime(2026, 3, 2, tzinfo=timezone.utc)


def model(records, limit_s=60):
    """records: (partition, offset, value text, broker time). Returns {(code, silent_from): silent_until}."""
    limit, latest, out = timedelta(seconds=limit_s), {}, {}
    for _, _, text, at in sorted(records, key=lambda r: r[:2]):
        tick = valid_tick(text)
        if tick is None:
            continue
        code = tick[0]
        if code in latest and at - latest[code] > limit:
            out[code, latest[code]] = at
        latest[code] = max(at, latest.get(code, at))
    for code, at in latest.items():
        if max(latest.values()) - at > limit:
            out[code, at] = None
    return out


def found(rows):
    micros = [(r.code, r.a, r.b) for r in rows.select(
        "code", F.unix_micros("silent_from").alias("a"), F.unix_micros("silent_until").alias("b")).collect()]
    time = lambda us: None if us is None else datetime.fromtimestamp(0, timezone.utc) + timedelta(microseconds=us)
    out = {(code, time(a)): time(b) for code, a, b in micros}
    assert len(out) == len(micros)
    return out


# Made-up arrivals in seconds by market, in offset order. B's times go back once, D is only broken records.
ARRIVALS = {"A": (0, [0, 60, 120.000001, 130, 400]), "B": (0, [5, 200, 100, 170, 261, 262]), "C": (1, [0, 50, 100, 390]),
            "D": (1, [0, 300]), "E": (1, [10]), "F": (2, [340]), "G": (2, [339.999999])}


def made_up():
    rows, offsets = [], defaultdict(int)
    for code, (partition, times) in ARRIVALS.items():
        for at in times:
            text = json.dumps({"code": code}) if code == "D" else tick_json(code, 1, 1)
            rows.append((partition, offsets[partition], text, START + timedelta(seconds=at)))
            offsets[partition] += 1
    return rows


def land(spark, rows, folder):
    """Add one file with the records in reverse order; a source does not order them."""
    spark.createDataFrame([(b"k", text.encode(), "ticks", p, o, at, 0) for p, o, text, at in reversed(rows)],
                          ENVELOPE).coalesce(1).write.mode("append").parquet(f"{folder}/tick_topic.parquet")


@pytest.mark.parametrize("order", ["whole", "by partition", "by offset"])
def test_silences_equal_the_model_for_any_split(spark, order):
    folder, rows = tempfile.mkdtemp(prefix="silences-"), made_up()
    key = {"whole": lambda r: 0, "by partition": lambda r: -r[0], "by offset": lambda r: r[1] // 3}[order]
    for piece in sorted({key(r) for r in rows}):
        land(spark, [r for r in rows if key(r) == piece], folder)
        # Every piece comes after a restart.
        got = found(silences.silent_markets(spark, folder, 1, f"{folder}/out"))
    want = model(rows)
    at = lambda s: START + timedelta(seconds=s)
    assert want["A", at(60)] == at(120.000001) and want["E", at(10)] is None and ("F", at(340)) not in want
    assert got == want
    if order == "by partition":
        # Later partitions were read first, so markets of the others could look silent for a while.
        news = spark.read.parquet(f"{folder}/out/silences").collect()
        assert "silent" in {n.status for n in news}


def test_a_warning_comes_while_the_silence_lasts_and_can_be_withdrawn(spark):
    folder = tempfile.mkdtemp(prefix="warnings-")
    tick = lambda p, o, code, s: (p, o, tick_json(code, 1, 1), START + timedelta(seconds=s))
    pieces = [[tick(0, 0, "A", 0), tick(1, 0, "B", 100)], [tick(1, 1, "B", 110)], [tick(0, 1, "A", 50)],
              [tick(0, 2, "A", 200)]]
    for piece in pieces:
        land(spark, piece, folder)
        rows = silences.silent_markets(spark, folder, 1, f"{folder}/out")
    news = spark.read.parquet(f"{folder}/out/silences").orderBy("batch_id", "silent_from", "key").collect()
    assert [(n.batch_id, n.key, n.status) for n in news] == [
        (0, "A", "silent"), (2, "A", "withdrawn"), (3, "A", "ended"), (3, "B", "silent")]
    assert json.loads(news[2].value) == {"code": "A", "status": "ended", "silent_from": "2026-03-02T00:00:50.000Z",
                                         "silent_until": "2026-03-02T00:03:20.000Z"}
    assert found(rows) == model([r for piece in pieces for r in piece])


def test_buckets_do_not_change_silences(spark):
    rows = [(valid_tick(text)[0], offset, round(at.timestamp() * 1e6)) for _, offset, text, at in made_up() if valid_tick(text)]
    ticks = spark.createDataFrame(rows, "code string, seq bigint, arrived bigint")
    known = spark.createDataFrame([("A", round(START.timestamp() * 1e6) - 61_000_000, False)], ops.KNOWN)
    whole, cut = ({tuple(r) for r in ops.ended_silences(ticks, known, 60_000_000, width).collect()} for width in (1 << 20, 2))
    assert whole == cut and len(whole) == 6


def test_silences_of_the_feed(spark, sf001):
    records = [(r.partition, r.offset, None if r.value is None else bytes(r.value).decode("utf-8", "replace"),
                datetime.fromtimestamp(0, timezone.utc) + timedelta(microseconds=r.us)) for r in
               spark.read.parquet(f"{sf001}/tick_topic.parquet").select(
                   "partition", "offset", "value", F.unix_micros("timestamp").alias("us")).collect()]
    got = found(silences.silent_markets(spark, sf001))
    assert got == model(records) and got

"""Streaming jobs equal their batch counterparts for any split into micro-batches and across restarts."""

import tempfile

import pytest
from pyspark.sql import functions as F

from tickwatch.operators import detect, notify
from tickwatch.plans import batch
from tickwatch.sources.topics import read_topic, read_topic_stream
from tickwatch.streaming import jobs


def split_topic(spark, src, dest, parts, which):
    """Write the chosen slices of a topic table as files of consecutive broker-time ranges.

    Rows are shuffled inside each file, as a source does not order them.
    """
    recs = spark.read.parquet(src)
    bounds = recs.select(F.percentile_approx(F.unix_millis("timestamp"),
                                             [i / parts for i in range(1, parts)]).alias("q")).first().q
    edges = [None] + list(bounds) + [None]
    for i in which:
        ms = F.unix_millis("timestamp")
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (ms > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (ms <= edges[i + 1])
        (recs.filter(cond).orderBy(F.rand(i)).coalesce(1)
         .write.mode("overwrite").parquet(f"{dest}/part{i:02d}"))


def alert_keys(rows):
    return {(r.code, r.seq, r.alert_type): r.rate for r in rows}


@pytest.fixture(scope="module")
def batch_alerts(spark, sf001):
    return alert_keys(batch.detect_alerts(spark, sf001).collect())


def run_stream(spark, inputs, out, max_files=1):
    records = read_topic_stream(spark, inputs, max_files)
    for q in jobs.start_detect_to_alert_topic(records, out, f"{out}/_checkpoint"):
        jobs.run_to_end(q)
    return alert_keys(jobs.read_published_alerts(spark, f"{out}/alerts").collect())


def test_stream_equals_batch_with_restart(spark, sf001, batch_alerts):
    scratch = tempfile.mkdtemp(prefix="stream-")
    landing = f"{scratch}/landing"
    src = f"{sf001}/tick_topic.parquet"
    split_topic(spark, src, landing, 6, range(3))
    out = f"{scratch}/out"
    run_stream(spark, f"{landing}/*", out)
    split_topic(spark, src, landing, 6, range(3, 6))
    got = run_stream(spark, f"{landing}/*", out)
    assert set(got) == set(batch_alerts)
    for k, v in batch_alerts.items():
        assert got[k] == pytest.approx(v, rel=1e-12, abs=1e-12)


def test_a_backlog_is_scored_in_pieces(monkeypatch):
    import random

    import pandas as pd

    from tickwatch.streaming import detect as stateful

    class State:
        value = None
        exists = lambda self: self.value is not None
        get = lambda self: self.value
        update = lambda self, value: setattr(self, "value", value)

    rng = random.Random(1)
    ticks = pd.DataFrame([("A", 0, i, rng.choice([100.0, 103.0]), rng.choice([1.0, 2.0] * 20 + [90.0]), i, None if i % 7 else i)
                          for i in range(1000)],
                         columns=["code", "partition", "seq", "trade_price", "trade_volume", "raw_timestamp", "ts_s"])
    mixed = ticks.sample(frac=1, random_state=1)
    sizes, score = [], stateful.advance_state
    monkeypatch.setattr(stateful, "advance_state", lambda s, rows, cfg: sizes.append(len(rows)) or score(s, rows, cfg))

    def run():
        processor = stateful.AlertProcessor()
        processor.state = State()
        frames = (mixed.iloc[i:i + 90] for i in range(0, 1000, 90))
        return pd.concat(processor.handleInputRows(("A",), frames, None), ignore_index=True), processor.state.value

    whole, state = run()
    monkeypatch.setattr(stateful, "PIECE_TICKS", 150)
    pieces, again = run()
    assert sizes == [1000] + [150] * 6 + [100]
    assert len(whole) > 10 and state == again
    pd.testing.assert_frame_equal(whole, pieces)


def test_stream_decode_equals_batch(spark, sf001):
    got = jobs.stream_decode_ticks_job(spark, sf001)
    want = batch.decode_tick_records(spark, sf001)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_stream_delivery_counts(spark, sf001):
    got = {r.topic: r.delivered for r in jobs.stream_delivery_counts_job(spark, sf001).collect()}
    want = {r.topic: r.delivered for r in batch.delivery_counts(spark, sf001).collect()}
    assert got == want


def test_stream_notify_isolates_sender_failures(spark, sf0001):
    calls = []

    def flaky(payload):
        calls.append(payload)
        raise RuntimeError("webhook down")

    rows = jobs.stream_notify_alerts_job(spark, sf0001, sender=flaky).collect()
    usable = batch.decode_alert_records(spark, sf0001).count()
    assert len(rows) == usable


def test_failed_notifications_are_sent_after_a_restart(spark, sf0001):
    scratch = tempfile.mkdtemp(prefix="notify-")

    def down(payload):
        raise RuntimeError("webhook down")

    def outcome():
        rows = spark.read.parquet(f"{scratch}/outcomes")
        return rows.filter("delivered").count(), notify.undelivered(spark, f"{scratch}/outcomes").count()

    usable = batch.decode_alert_records(spark, sf0001).count()
    jobs.stream_notify_alerts_job(spark, sf0001, sender=down, out=scratch)
    assert outcome() == (0, usable)
    jobs.stream_notify_alerts_job(spark, sf0001, sender=len, out=scratch)
    assert outcome() == (usable, 0)


@pytest.mark.parametrize("kind", ["working", "failing", "hanging"])
def test_the_sender_is_called_once_for_each_alert(spark, sf0001, kind):
    import os
    import time

    scratch = tempfile.mkdtemp(prefix="sender-")
    calls = notify.FileOutbox(f"{scratch}/calls")

    def sender(payload):
        calls(payload)
        if kind == "failing":
            raise RuntimeError("webhook down")
        if kind == "hanging" and not os.path.exists(f"{scratch}/outcomes/_SUCCESS"):
            time.sleep(6)

    rows = batch.detect_and_notify(spark, sf0001, sender=sender, out=scratch).collect()
    called = [r.value for r in spark.read.text(f"{scratch}/calls").collect()]
    assert len(rows) == len(called) > 3 * notify.HUNG_CALLS
    assert sorted(set(called)) == sorted(called)
    left = notify.undelivered(spark, f"{scratch}/outcomes").count()
    # A call that hangs counts as not arrived; the messages after it were sent on a second pass.
    assert {"working": left == 0, "failing": left == len(rows), "hanging": 0 < left < len(rows)}[kind]
    assert notify.undelivered(spark, f"{scratch}/outcomes", tried=False).count() == 0


def test_a_hanging_sender_is_given_up():
    import time

    began = time.monotonic()
    tried = list(notify.attempts(["a"] * 200, lambda _: time.sleep(0.5), timeout_s=0.05))
    assert tried == [False] * notify.HUNG_CALLS + [None] * (200 - notify.HUNG_CALLS)
    assert time.monotonic() - began < 5


def test_price_stream_equals_batch_after_a_restart(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="prices-")
    src, landing, out = f"{sf001}/tick_topic.parquet", f"{scratch}/landing", f"{scratch}/out"
    for parts in (range(2), range(2, 5)):
        split_topic(spark, src, landing, 5, parts)
        for q in jobs.start_price_alerts(read_topic_stream(spark, f"{landing}/*", 1), out, f"{out}/_checkpoint"):
            jobs.run_to_end(q)
    got = alert_keys(jobs.read_published_alerts(spark, f"{out}/alerts").collect())
    assert got == pytest.approx(alert_keys(batch.price_alerts(spark, sf001).collect()), rel=1e-12)
    timings = spark.read.parquet(f"{out}/timings").collect()
    assert len(timings) == len({t.batch_id for t in timings}) == 5
    assert sum(t.ticks for t in timings) == batch.decode_tick_records(spark, sf001).count()
    assert sum(t.alerts for t in timings) == len(got) and all(t.took_ms > 0 for t in timings)
    assert spark.read.parquet(f"{out}/quarantine").count() == batch.tick_record_rejects(spark, sf001).count()


@pytest.mark.parametrize("share", [None, 0.0, 0.8, 1.0])
def test_history_and_stream_together_equal_batch(spark, sf001, batch_alerts, share):
    """For several places of the handover; with 0.8 the stream stops and goes on after more ticks arrived."""
    scratch = tempfile.mkdtemp(prefix="backfill-")
    src = f"{sf001}/tick_topic.parquet"
    ends = {r.partition: r.end for r in spark.read.parquet(src).groupBy("partition").agg(F.max("offset").alias("end")).collect()}
    handover = None if share is None else {p: int(end * share) for p, end in ends.items()} if share else {}
    topic = f"{scratch}/tick_topic.parquet"
    for parts in ((range(6),) if share != 0.8 else (range(5), range(5, 6))):
        split_topic(spark, src, f"{scratch}/parts", 6, parts)
        for i in parts:
            spark.read.parquet(f"{scratch}/parts/part{i:02d}").coalesce(1).write.mode("append").parquet(topic)
        rows = jobs.backfill_then_stream(spark, scratch, handover, 1, f"{scratch}/out").collect()
    assert alert_keys(rows) == pytest.approx(batch_alerts, rel=1e-12, abs=1e-12) and len(rows) == len(batch_alerts)
    phases = {r.phase for r in rows}
    assert phases == {None: {"history", "stream"}, 0.0: {"stream"}, 0.8: {"history", "stream"}, 1.0: {"history"}}[share]


def test_history_is_scored_once(spark, sf0001, monkeypatch):
    """The state comes from the history's alerts, not from a second pass of the windows."""
    from tickwatch.operators import detect

    passes, score = [], detect.score_ticks
    monkeypatch.setattr(detect, "score_ticks", lambda *args, **kw: passes.append(1) or score(*args, **kw))
    jobs.backfill_then_stream(spark, sf0001)
    assert len(passes) == 1


def test_topics_are_restored_from_archived_files(spark, sf0001):
    """The job stops after some files and is called again; two bad values, made up for the test, are set aside."""
    import glob
    import json
    import os
    import shutil

    scratch = tempfile.mkdtemp(prefix="restore-")
    tables = f"{scratch}/tables"
    raw = read_topic(spark, f"{sf0001}/raw_topic.parquet")
    bad = raw.limit(2).withColumn("value", F.lit("not\njson").cast("binary"))
    raw.unionByName(bad).repartition(4).write.parquet(f"{tables}/raw_topic.parquet")
    shutil.copytree(f"{sf0001}/symbol_partitions.parquet", f"{tables}/symbol_partitions.parquet") if os.path.isdir(
        f"{sf0001}/symbol_partitions.parquet") else shutil.copy(f"{sf0001}/symbol_partitions.parquet", tables)
    jobs.restore_topics_from_archive(spark, tables, out=f"{scratch}/whole")
    files = sorted(glob.glob(f"{scratch}/whole/archive/*.json"))
    assert len(files) == 4
    os.makedirs(f"{scratch}/out/archive")
    for part in (files[:2], files[2:]):
        for f in part:
            shutil.copy(f, f"{scratch}/out/archive")
        got = jobs.restore_topics_from_archive(spark, tables, max_files_per_trigger=1, out=f"{scratch}/out").collect()
    listed = {r.code: r.partition for r in spark.read.parquet(f"{tables}/symbol_partitions.parquet").collect()}
    want = []
    for r in raw.filter("value is not null").collect():
        o = json.loads(bytes(r.value))
        want.append(("raw", o["code"], None, json.dumps(o, sort_keys=True)))
        p, v, ms = o.get("trade_price"), o.get("trade_volume"), o.get("timestamp")
        if o["code"] in listed and all(type(x) in (int, float) and abs(x) < float("inf") for x in (p, v)) and type(ms) is int:
            want.append(("compact", o["code"], listed[o["code"]], (float(p), float(v), ms)))
    rows = [(r.topic, r.key, r.partition, json.dumps(json.loads(r.value), sort_keys=True) if r.topic == "raw"
             else (r.trade_price, r.trade_volume, r.raw_timestamp)) for r in got]
    assert sorted(rows, key=repr) == sorted(want, key=repr)
    assert [r.payload for r in spark.read.parquet(f"{scratch}/out/quarantine").collect()] == ["not\njson"] * 2


# Keys and values made up for the test, and the archived value where it differs.
ARCHIVED = [
    (b"A", b'{"code":\n"A",\r\n"n":"\\ub597\\n"}', '{"code": "A",  "n":"\ub597\\n"}'),
    (b"A", b"two\nlines\r\n", None),
    (b"", b'"quoted"', None),
    (None, b"", None),
    (b"=", b"[1,\n2]", None),
    (b"=x/y", b"\\ub597", None),
    (b"__HIVE_DEFAULT_PARTITION__", b'{"a":1}', None),
    (b"007", b'{"a":1}{', None),
]


def test_archive_keeps_any_key_and_value(spark):
    from tickwatch.schemas import ENVELOPE
    from tickwatch.sources import archive

    rows = [(k, v, "raw", 0, i, None, 0) for i, (k, v, _) in enumerate(ARCHIVED)]
    path = tempfile.mkdtemp(prefix="archive-") + "/out"
    archive.write_archive(spark.createDataFrame(rows, ENVELOPE).withColumn("stamp", F.lit("20260302")), path)
    got = [tuple(r) for r in archive.read_archive(spark, path).collect()]
    want = [("20260302", None if k is None else k.decode(), v.decode() if line is None else line)
            for k, v, line in ARCHIVED]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_archive_flushes_apart_and_on_stop(spark, sf0001):
    """Two files arrive between flushes and one before the stop; nothing is written without new records."""
    import threading
    import time
    from datetime import datetime

    scratch = tempfile.mkdtemp(prefix="flush-")
    source = read_topic(spark, f"{sf0001}/raw_topic.parquet").filter(F.col("value").isNotNull()).limit(30).persist()
    source.write.parquet(f"{scratch}/in")
    stopped = threading.Event()
    args = (read_topic_stream(spark, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/checkpoint", stopped, 4.0)
    worker = threading.Thread(target=jobs.keep_archive, args=args)
    worker.start()
    time.sleep(7)
    source.write.mode("append").parquet(f"{scratch}/in")
    time.sleep(7)
    stopped.set()
    worker.join()
    jobs.keep_archive(*args)
    source.write.mode("append").parquet(f"{scratch}/in")
    jobs.keep_archive(*args)
    source.unpersist()
    from tickwatch.sources.archive import read_archive

    counts = {r.stamp: r["count"] for r in read_archive(spark, f"{scratch}/out").groupBy("stamp").count().collect()}
    assert sum(counts.values()) == 90 and len(counts) == 3
    first, second, _ = sorted(datetime.strptime(s, "%Y%m%d_%H%M%S") for s in counts)
    assert (second - first).total_seconds() >= 4


def test_alert_offsets_are_unique(spark, sf001):
    out = tempfile.mkdtemp(prefix="offsets-")
    jobs.stream_detect_to_alert_topic_job(spark, sf001, out=out)
    alerts = read_topic(spark, f"{out}/alerts")
    assert alerts.count() == alerts.select("partition", "offset").distinct().count() > 0


def test_archive_round_trip(spark, sf0001):
    rows = jobs.archive_raw_topic_job(spark, sf0001).collect()
    raw = read_topic(spark, f"{sf0001}/raw_topic.parquet").filter(F.col("value").isNotNull())
    assert len(rows) == raw.count()
    assert all("\\u" not in r.line for r in rows if r.line.startswith("{"))


def test_streams_release_cached_batches(spark, sf0001):
    """Micro-batches cached while their outputs are written are released afterwards."""
    def cached():
        return spark.sparkContext._jsc.sc().getPersistentRDDs().size()

    before = cached()
    jobs.stream_decode_ticks_job(spark, sf0001, max_files_per_trigger=1).count()
    jobs.stream_notify_alerts_job(spark, sf0001).count()
    assert cached() <= before

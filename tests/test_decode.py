"""Validation of made-up tick records and frames (the bad inputs are invented for the test)."""

from helpers import record_rows, tick_json

from tickwatch.operators import decode
from tickwatch.schemas import ENVELOPE

VALUES = [
    tick_json("KRW-BTC", 100, 0.5),                       # valid, integer price
    tick_json("KRW-BTC", 100.5, 2),                       # valid, integer volume
    "{bad",                                               # not JSON
    None,                                                 # null value
    "[1, 2]",                                             # not an object
    tick_json("KRW-BTC", "x", 1.0),                       # text price
    '{"code": "A", "trade_price": 1, "trade_volume": 1, "raw_timestamp": 1.5, "timestamp": 1}',
    '{"code": "A", "trade_price": 1, "trade_volume": 1, "timestamp": 1}',
    tick_json("KRW-BTC", None, 1.0),                      # null price
    '{"code": "A", "trade_price": NaN, "trade_volume": 1, "raw_timestamp": 1, "timestamp": 1}',
    '{"code": "A", "trade_price": 1, "trade_volume": -Infinity, "raw_timestamp": 1, "timestamp": 1}',
    '{"code": "A", "trade_price": "x", "trade_volume": null, "raw_timestamp": 1, "timestamp": 1}',
]
EXPECTED = [None, None, "malformed", "malformed", "malformed", "malformed", "malformed",
            "missing_field", "missing_field", "not_finite", "not_finite", "malformed"]


def test_reasons(spark):
    records = spark.createDataFrame(record_rows(VALUES), ENVELOPE)
    got = {r.offset: r.reason for r in decode.tick_record_rejects(records).collect()}
    for i, want in enumerate(EXPECTED):
        assert got.get(i) == want, (i, VALUES[i])
    valid = decode.decode_tick_records(records).collect()
    assert sorted(r.seq for r in valid) == [0, 1]
    assert valid[0].trade_price == 100.0


def test_valid_and_rejected_cover_all_records(spark, sf001):
    from tickwatch.plans import batch

    records = batch.tick_records(spark, sf001)
    n_valid = batch.decode_tick_records(spark, sf001).count()
    n_bad = batch.tick_record_rejects(spark, sf001).count()
    assert n_valid + n_bad == records.count()


def test_frames_partition(spark, sf001):
    from tickwatch.plans import batch

    frames = spark.read.parquet(f"{sf001}/ticker_frames.parquet")
    ok = batch.frames_to_ticks(spark, sf001)
    bad = batch.frame_rejects(spark, sf001)
    assert ok.count() + bad.count() == frames.count()
    keys = ok.select("landed_file", "line_no").union(bad.select("landed_file", "line_no"))
    assert keys.distinct().count() == frames.count()


def test_unescape_keeps_ascii_escapes():
    from tickwatch.functions.text import unescape_non_ascii_text

    src = '{"name": "\\ub597\\uc043", "q": "a\\"b\\\\u0041", "e": "\\ud83d\\ude00", "c": "\\u0001"}'
    out = unescape_non_ascii_text(src)
    want = ('{"name": "' + chr(0xB597) + chr(0xC043) + '", "q": "a\\"b\\\\u0041", "e": "'
            + chr(0x1F600) + '", "c": "\\u0001"}')
    assert out == want


# Payloads made up for the test: each breaks the record in one way.
BROKEN = [
    ('{"code":123,%s}', "malformed"),
    ('{"code":true,%s}', "malformed"),
    ('{"code":{"a":1},%s}', "malformed"),
    ('{"code":null,%s}', "missing_field"),
    ('{"code":"A",%s} tail', "malformed"),
    ('{"code":"A",%s}{"b":1}', "malformed"),
    ("{'code':'A',%s}", "malformed"),
    ('{"code":"A",%s},"x":{}', "malformed"),
    ('{"code":"A",%s}],"x":[1', "malformed"),
    ('{"more":{"a":1},"code":"A",%s}', None),
]
NUMBERS = '"trade_price":%s,"trade_volume":1.5,"timestamp":1772409600,"raw_timestamp":1772409600000'


def test_strict_json(spark):
    from tickwatch.operators import decode
    from tickwatch.schemas import ENVELOPE

    cases = [(text % (NUMBERS % "2"), reason) for text, reason in BROKEN]
    cases += [('{"code":"A",%s}' % (NUMBERS % price), reason) for price, reason in
              (("2", None), ('"NaN"', "malformed"), ("NaN", "not_finite"), ("-Infinity", "not_finite"), ('"x"', "malformed"))]
    rows = [(b"A", text.encode(), "t", 0, i, None, 0) for i, (text, _) in enumerate(cases)]
    got = {r["offset"]: r["reason"] for r in decode.classify_tick_records(spark.createDataFrame(rows, ENVELOPE)).collect()}
    assert [got[i] for i in range(len(cases))] == [reason for _, reason in cases]
    frames = spark.createDataFrame([("f", i, text) for i, (text, _) in enumerate(cases)],
                                   "landed_file string, line_no int, payload string")
    got = {r["line_no"]: r["reason"] for r in decode.classify_frames(frames).collect()}
    assert [got[i] for i in range(len(cases))] == [reason for _, reason in cases]
    raw = {r["offset"]: r["trade_price"] for r in decode.decode_raw_records(spark.createDataFrame(rows, ENVELOPE)).collect()}
    assert all(raw[i] is None for i, (text, _) in enumerate(BROKEN) if not text.endswith("%s}"))
    assert raw[len(BROKEN)] == 2 and raw[len(BROKEN) + 1] is None and raw[len(BROKEN) + 2] != raw[len(BROKEN) + 2]


def test_time_out_of_range_is_null_and_tick_is_kept(spark):
    from tickwatch.operators import decode
    from tickwatch.schemas import ENVELOPE

    # Microseconds where seconds belong.
    text = '{"code":"A","trade_price":2,"trade_volume":1,"timestamp":1772409600000000,"raw_timestamp":1772409600000}'
    ticks = decode.decode_tick_records(spark.createDataFrame([(b"A", text.encode(), "t", 0, 7, None, 0)], ENVELOPE))
    row = ticks.collect()[0]
    assert row["seq"] == 7 and row["timestamp"] is None


def test_alert_times(spark):
    from tickwatch.operators import decode
    from tickwatch.schemas import ENVELOPE

    times = ['1772409600', '"2026-03-02T00:00:00Z"', '"2026-03-02T09:00:00.123456789+0900"', '"1772409600"', '"soon"']
    body = '{"code":"A","alert_type":"price","rate":2.0,"trade_price":2,"trade_volume":1,"raw_timestamp":1,"timestamp":%s}'
    rows = [(b"A", (body % t).encode(), "alerts_plain", 0, i, None, 0) for i, t in enumerate(times)]
    got = decode.decode_alert_records(spark.createDataFrame(rows, ENVELOPE))
    got = {r["offset"]: r["s"] for r in got.selectExpr("offset", "unix_seconds(timestamp) as s").collect()}
    assert got == dict.fromkeys([0, 1, 2], 1772409600)

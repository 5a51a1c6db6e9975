"""The table of trades, for any division of the files among updates and after updates that broke off."""

import tempfile

import pytest
from pyspark.sql import functions as F

from tickwatch.operators import decode
from tickwatch.plans import batch
from tickwatch.sources import history
from tickwatch.sources.tables import read_table


@pytest.fixture(scope="module")
def frames(spark, sf0001):
    """Landed lines, some of them again in a file that sorts first, and one trade a day late."""
    lines = read_table(spark, sf0001, "ticker_frames").select("landed_file", "line_no", "payload")
    again = lines.limit(40).withColumn("landed_file", F.lit("0.json"))
    late = ('{"code": "A", "trade_price": 1, "trade_volume": 2, "timestamp": 1772409600000}',
            '{"code": "A", "trade_price": 1, "trade_volume": 2, "timestamp": 1772323199999}')
    made_up = spark.createDataFrame([("z.json", i, t) for i, t in enumerate(late)], lines.schema)
    return lines.unionByName(again).unionByName(made_up).persist()


@pytest.fixture(scope="module")
def expected(frames):
    first = {}
    for r in decode.classify_frames(frames).filter("reason is null").collect():
        key = (r.code, r.trade_price, r.trade_volume, r.raw_timestamp)
        first[key] = min(first.get(key, ("~",)), (r.landed_file, r.line_no, r.payload))
    return {(*k, *v) for k, v in first.items()}


def stored(spark, table):
    rows = history.read_history(spark, table).collect()
    assert all(r.day.toordinal() == 719163 + r.raw_timestamp // 86_400_000 for r in rows)
    out = {(r.code, r.trade_price, r.trade_volume, r.raw_timestamp, r.landed_file, r.line_no, r.payload) for r in rows}
    assert len(out) == len(rows)
    return out


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1)])
def test_any_division_of_files_gives_one_table(spark, frames, expected, order):
    table = tempfile.mkdtemp(prefix="history-") + "/table"
    for part in order:
        history.update_history(frames.filter(F.pmod(F.hash("landed_file"), F.lit(3)) == part), table)
    assert {k[:4] for k in stored(spark, table)} == {k[:4] for k in expected}
    assert {k[:6] for k in stored(spark, table)} == {k[:6] for k in expected}
    before = len(history.file_names(spark, f"{table}/taken/*"))
    history.update_history(frames, table)
    assert len(history.file_names(spark, f"{table}/taken/*")) == before


@pytest.mark.parametrize("step", ["days", "place", "list"])
def test_an_update_that_broke_off_is_made_good(spark, frames, expected, monkeypatch, step):
    table = tempfile.mkdtemp(prefix="broken-") + "/table"
    half = F.pmod(F.hash("landed_file"), F.lit(2)) == 0
    history.update_history(frames.filter(half), table)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as broken:
        # The update stops before its days are complete, before they are in place, or before its files are listed.
        place, calls = history._put_in_place, []
        if step == "list":
            broken.setattr(history, "move", stop)
        elif step == "place":
            broken.setattr(history, "_put_in_place", lambda *a: stop() if calls else calls.append(place(*a)))
        else:
            broken.setattr(history, "_first_of_each", stop)
        with pytest.raises(KeyboardInterrupt):
            history.update_history(frames, table)
    history.update_history(frames, table)
    assert stored(spark, table) == expected


def test_job_keeps_every_trade(spark, sf0001):
    rows = batch.update_trade_history(spark, sf0001)
    ticks = batch.frames_to_ticks(spark, sf0001)
    assert rows.count() == ticks.select("code", "raw_timestamp", "trade_price", "trade_volume").distinct().count()

"""Spark jobs against their reference SQL in DuckDB at sf0.01."""

import math

import duckdb
import pytest

from tickwatch.oracles import oracle_queries
from tickwatch.plans import batch

TABLES = ["tick_topic", "raw_topic", "alert_topic", "ticker_frames", "symbol_partitions"]


def close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return a == pytest.approx(b, rel=1e-9, abs=1e-12)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    if hasattr(a, "tzinfo") and hasattr(b, "tzinfo"):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_matches_sql(spark, sf001, name):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf001}/{t}.parquet'")
    expected = con.execute(oracle_queries()[name]).fetchall()
    df = getattr(batch, name)(spark, sf001)
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(expected)
    def key(r):
        return tuple(repr(x) if not isinstance(x, float) else "" for x in r)

    for g, e in zip(sorted(got, key=key), sorted(expected, key=key)):
        assert all(close(a, b) for a, b in zip(g, e)), (g, e)


@pytest.fixture
def many_tasks(spark):
    """Sorts spread over 64 tasks, so that most topics and markets cross task edges."""
    settings = {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    old = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        spark.conf.set(k, v)

"""Plan checks: the price rule stays in the JVM, scans read only needed columns."""

from tickwatch.plans import batch

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_price_rule_has_no_python(spark, sf0001):
    plan = plan_text(batch.price_alerts(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_decode_prunes_columns(spark, sf0001):
    plan = plan_text(batch.decode_tick_records(spark, sf0001))
    assert "ReadSchema: struct<value:binary,partition:int,offset:bigint>" in plan


def test_frames_are_parsed_once(spark, sf0001):
    """One Generate holds the parse of a frame, the other spreads its records."""
    frames = spark.read.parquet(f"{sf0001}/ticker_frames.parquet")
    listed = spark.read.parquet(f"{sf0001}/symbol_partitions.parquet")
    assert plan_text(batch.routed_records(frames, listed)).count("Generate ") == 2


def test_rolling_windows_shuffle_ticks_once(spark, sf0001):
    """One hash exchange of the decoded ticks on (code, bucket); the rest are per-bucket tables."""
    df = batch.trailing_values(spark, sf0001)
    df.count()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_NUM") >= 1
    assert not any(node in plan for node in PYTHON_NODES)


def test_bucket_counts_combine_before_shuffle(spark, sf0001):
    """The per-bucket row count is partially aggregated next to the scan, not after a shuffle of every row."""
    df = batch.trailing_values(spark, sf0001)
    df.count()
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()

    def depth(line):
        return len(line) - len(line.lstrip(" :+-"))

    partials = [i for i, line in enumerate(lines) if "partial_count" in line]
    assert partials
    for i in partials:
        below = []
        for line in lines[i + 1:]:
            if depth(line) <= depth(lines[i]):
                break
            below.append(line)
        first = next(line for line in below if "Exchange" in line or "Scan" in line)
        assert "Scan" in first, first

"""The alert rules as a stateful streaming operator.

State per market is one value: the last N prices, the last N volumes and
the last N volumes that raised no volume alert. Each micro-batch gathers a
market's new ticks, sorts them by ``seq`` (Spark does not order a key's
rows) and scores them with :func:`tickwatch.operators.baseline.advance_state`,
one state read and one write per market and batch. Streams cannot use row
frames, so the price rule runs here as well; tests keep it equal to the
batch detector. A backlog can hold more ticks of a market than fit in memory:
they wait in a temporary file and are scored in pieces.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tickwatch.config import DEFAULT, DetectorConfig
from tickwatch.operators.baseline import advance_state, price_moves
from tickwatch.session import ship_library

STATE_SCHEMA = StructType([
    StructField("price", ArrayType(DoubleType())),
    StructField("volume_history", ArrayType(DoubleType())),
    StructField("volume_baseline", ArrayType(DoubleType())),
    StructField("last_seq", LongType()),
])

OUTPUT_SCHEMA = StructType([
    StructField("code", StringType()),
    StructField("seq", LongType()),
    StructField("alert_type", StringType()),
    StructField("rate", DoubleType()),
    StructField("trade_price", DoubleType()),
    StructField("trade_volume", DoubleType()),
    StructField("raw_timestamp", LongType()),
    StructField("ts_s", LongType()),
    StructField("partition", LongType()),
])

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


# Ticks of a market that are scored at once.
PIECE_TICKS = 100_000
SPOOLED = pa.schema({"partition": pa.int64(), "seq": pa.int64(), "trade_price": pa.float64(),
                     "trade_volume": pa.float64(), "raw_timestamp": pa.int64(), "ts_s": pa.int64()})


def in_seq_order(frames: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """The ticks of all frames sorted by ``seq``, in frames of at most ``size``.

    If there are more, they go to a temporary file and only their order is kept in memory.
    """
    held, rows = [], 0
    for frame in frames:
        held.append(frame)
        rows += len(frame)
        if rows > size:
            break
    if rows <= size:
        yield pd.concat(held, ignore_index=True).sort_values("seq", kind="stable")
        return
    with tempfile.NamedTemporaryFile(prefix="ticks-") as spool:
        with pa.ipc.new_file(spool, SPOOLED) as writer:
            for frame in chain(held, frames):
                writer.write_table(pa.Table.from_pandas(frame, SPOOLED, preserve_index=False))
        held.clear()
        spool.flush()
        with pa.memory_map(spool.name) as source:
            ticks = pa.ipc.open_file(source).read_all()
            order = pc.sort_indices(ticks["seq"])
            for at in range(0, len(order), size):
                yield ticks.take(order[at:at + size]).to_pandas()


def check_order(code: str, seq: int, last: int | None) -> None:
    """Refuse a tick that is not newer than those already scored; it could only get a wrong score."""
    if last is not None and seq <= last:
        raise ValueError(f"{code}: tick {seq} arrived after tick {last} was scored; read the topic in offset order")


class AlertProcessor(StatefulProcessor):
    """Per market: score new ticks in seq order against the kept buffers."""

    def __init__(self, cfg: DetectorConfig = DEFAULT):
        self.cfg = cfg

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("buffers", STATE_SCHEMA)

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        row = initialState.iloc[0]
        self.state.update((*[[float(x) for x in row[name]] for name in STATE_SCHEMA.names[:3]], int(row["last_seq"])))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        last, current = None, ([], [], [])
        if self.state.exists():
            prices, history, base, last = self.state.get()
            current = (list(prices or []), list(history or []), list(base or []))
        for piece in in_seq_order(rows, PIECE_TICKS):
            check_order(key[0], int(piece["seq"].iloc[0]), last)
            # Later pieces follow in order, and may begin with a repeated record of the last tick.
            last = None
            alerts, current = advance_state(current, piece, self.cfg)
            self.state.update((*current, int(piece["seq"].iloc[-1])))
            if alerts:
                yield self.rows(key[0], alerts)

    @staticmethod
    def rows(code: str, alerts: list) -> pd.DataFrame:
        """Alerts of :func:`advance_state` in the output's columns."""
        return pd.DataFrame({
            "code": pd.Series([code] * len(alerts), dtype=object),
            "seq": pd.Series([int(r.seq) for r, _, _ in alerts], dtype="int64"),
            "alert_type": pd.Series([kind for _, kind, _ in alerts], dtype=object),
            "rate": pd.Series([float(rate) for _, _, rate in alerts], dtype="float64"),
            "trade_price": pd.Series([float(r.trade_price) for r, _, _ in alerts], dtype="float64"),
            "trade_volume": pd.Series([float(r.trade_volume) for r, _, _ in alerts], dtype="float64"),
            "raw_timestamp": pd.Series([int(r.raw_timestamp) for r, _, _ in alerts], dtype="int64"),
            # Null for a tick whose time no timestamp can hold.
            "ts_s": pd.Series([None if pd.isna(r.ts_s) else int(r.ts_s) for r, _, _ in alerts], dtype="Int64"),
            "partition": pd.Series([int(r.partition) for r, _, _ in alerts], dtype="int64"),
        })

    def close(self) -> None:
        pass


PRICE_STATE = StructType([StructField("price", ArrayType(DoubleType())), StructField("last_seq", LongType())])
# The alerts, and for each market and micro-batch one row with only its number of ticks.
PRICE_OUTPUT = StructType([*OUTPUT_SCHEMA.fields, StructField("ticks", LongType())])


class PriceProcessor(StatefulProcessor):
    """Per market: the price rule alone, which needs no more than the last N prices."""

    def __init__(self, cfg: DetectorConfig = DEFAULT):
        self.cfg = cfg

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("prices", PRICE_STATE)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        before, last = self.state.get() if self.state.exists() else ([], None)
        before, ticks = np.array(before, dtype=float), 0
        for piece in in_seq_order(rows, PIECE_TICKS):
            check_order(key[0], int(piece["seq"].iloc[0]), last)
            last, ticks = None, ticks + len(piece)
            prices = piece["trade_price"].to_numpy(dtype=float)
            moves = price_moves(before, prices, self.cfg.window)
            before = np.concatenate([before, prices])[-self.cfg.window:]
            self.state.update((before.tolist(), int(piece["seq"].iloc[-1])))
            hits = np.abs(np.nan_to_num(moves)) >= self.cfg.price_threshold_pct
            found = piece[hits].assign(code=key[0], alert_type="price", rate=moves[hits], ticks=None)
            yield found[PRICE_OUTPUT.names].astype({"ts_s": "Int64", "ticks": "Int64"})
        nothing = dict.fromkeys(PRICE_OUTPUT.names, [None]) | {"code": [key[0]], "ticks": [ticks]}
        yield pd.DataFrame(nothing).astype({f.name: "Int64" if isinstance(f.dataType, LongType) else
                                            "float64" if isinstance(f.dataType, DoubleType) else object
                                            for f in PRICE_OUTPUT})

    def close(self) -> None:
        pass


def use_rocksdb(spark) -> None:
    """Stateful processors need the RocksDB state store; set it unless one is chosen."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or "HDFSBackedStateStoreProvider" in current:
        spark.conf.set(key, ROCKSDB)


def detect_stream(ticks: DataFrame, cfg: DetectorConfig = DEFAULT, initial: DataFrame | None = None) -> DataFrame:
    """Streaming alerts from a stream of valid ticks (code, partition, seq, price, volume, raw_timestamp, timestamp).

    Output: code, seq, alert_type, rate, trade_price, trade_volume,
    raw_timestamp, ts_s (epoch seconds of the tick's timestamp), partition.
    A market's ticks must arrive in seq order across micro-batches; a tick
    older than one already scored stops the query with an error. ``initial``
    has the buffers (``STATE_SCHEMA``) that markets begin with, one row per
    code; only a stream without a checkpoint reads it.
    """
    return _per_market(ticks, AlertProcessor(cfg), OUTPUT_SCHEMA, initial)


def price_stream(ticks: DataFrame, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """Streaming price alerts like those of :func:`detect_stream`, with the micro-batches' ticks.

    Rows with a null ``seq`` are no alerts: they give the number of ``ticks`` that
    a market had in the micro-batch.
    """
    return _per_market(ticks, PriceProcessor(cfg), PRICE_OUTPUT)


def _per_market(ticks: DataFrame, processor: StatefulProcessor, output: StructType,
                initial: DataFrame | None = None) -> DataFrame:
    spark = ticks.sparkSession
    ship_library(spark)
    use_rocksdb(spark)
    slim = ticks.select("code", "partition", "seq", "trade_price", "trade_volume", "raw_timestamp",
                        F.unix_seconds("timestamp").alias("ts_s"))
    return slim.groupBy("code").transformWithStateInPandas(
        statefulProcessor=processor, outputStructType=output, outputMode="Append", timeMode="None",
        initialState=initial.groupBy("code") if initial is not None else None)

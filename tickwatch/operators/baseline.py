"""The volume rule's self-cleaning baseline, computed one cluster at a time.

The baseline B of a tick is the last N volumes of earlier ticks that raised
no volume alert. Whether a tick alerts depends on B, and B depends on
earlier alerts, so B is not a row frame. It is still local:

* A tick can only alert if it passes the ratio test against the plain
  trailing mean (a *candidate*); that test needs no recursion.
* If none of the N ticks before a tick is a candidate, none of them alerted
  and B equals the plain window H. The recursion restarts there.

A *cluster* is a run of candidates less than N + 1 ticks apart, together
with the N ticks after its last candidate. Clusters are independent: each
starts from B = H at its first candidate, which the windows supply. So the
sequential step runs on a small share of the ticks, in parallel across
clusters, and a hot market is split into as many tasks as it has clusters.

:func:`cluster_kernel` is that step for one cluster, in NumPy.
:func:`advance_state` is the same rule for the streaming detector, which
keeps all three buffers per market across micro-batches.
"""

from __future__ import annotations

from collections import deque

import numpy as np
import pandas as pd

from tickwatch.config import DetectorConfig


def median_of(values: np.ndarray) -> float:
    """Median; the mean of the two middle values for an even count."""
    s = np.sort(values)
    n = len(s)
    h = n // 2
    if n % 2:
        return float(s[h])
    return (float(s[h - 1]) + float(s[h])) / 2.0


def median_mad(values: np.ndarray) -> tuple[float, float]:
    med = median_of(values)
    return med, median_of(np.abs(values - med))


def modified_z(v: float, med: float, mad: float, scale: float) -> float:
    return 0.0 if mad == 0 else scale * (v - med) / mad


ALERTS = "alerts"
BASELINE = "baseline"


def cluster_kernel(cfg: DetectorConfig, mode: str):
    """A resumable step over consecutive rows of one cluster, in tick order.

    Input columns: code, tick_no, seq, trade_price, trade_volume,
    raw_timestamp, ts_s, mean_h, cand, prev_vols (set on the first row),
    group_rows (the market's tick count). Called as ``run(rows, state)``
    with ``state`` None on the cluster's first rows; returns the output rows
    and the state to pass with the cluster's next rows, so a long cluster
    is scored piece by piece with N volumes of memory.
    """
    n_win, thr, scale = cfg.window, cfg.z_threshold, cfg.z_scale

    def run(pdf: pd.DataFrame, state):
        buf = state if state is not None else deque(
            (float(x) for x in pdf["prev_vols"].iloc[0]), maxlen=n_win)
        vols = pdf["trade_volume"].to_numpy(dtype=float)
        cands = pdf["cand"].to_numpy(dtype=bool)
        n = len(pdf)
        counts = np.zeros(n, dtype=np.int32)
        meds = np.full(n, np.nan)
        mads = np.full(n, np.nan)
        zs = np.full(n, np.nan)
        alerts = np.zeros(n, dtype=bool)
        for i in range(n):
            v = vols[i]
            counts[i] = len(buf)
            if cands[i] or mode == BASELINE:
                b = np.fromiter(buf, dtype=float, count=len(buf))
                med, mad = median_mad(b)
                z = modified_z(v, med, mad, scale)
                meds[i], mads[i], zs[i] = med, mad, z
                alerts[i] = bool(cands[i]) and len(buf) == n_win and abs(z) >= thr
            if not alerts[i]:
                buf.append(v)
        if mode == ALERTS:
            hit = pdf[alerts]
            return pd.DataFrame({
                "code": hit["code"], "seq": hit["seq"], "rate": zs[alerts],
                "trade_price": hit["trade_price"], "trade_volume": hit["trade_volume"],
                "raw_timestamp": hit["raw_timestamp"], "ts_s": hit["ts_s"]}), buf
        full = counts == n_win
        zpass = full & (np.abs(np.nan_to_num(zs, nan=0.0)) >= thr)
        return pd.DataFrame({
            "code": pdf["code"], "seq": pdf["seq"], "b_count": counts,
            "b_median": meds, "b_mad": mads, "z": np.where(full, zs, np.nan),
            "mean_h": pdf["mean_h"], "z_pass": zpass, "ratio_pass": cands,
            "volume_alert": alerts}), buf

    return run


def candidate_kernel(cfg: DetectorConfig):
    """Volume alerts of one cluster from its candidates alone, resumable like :func:`cluster_kernel`.

    Every candidate carries its previous N volumes, and candidates of a
    cluster are at most N ticks apart, so the volumes of the ticks between
    two candidates are the tail of the later one's list. The step replays
    the baseline over them; only candidates are shipped, a small share of
    the ticks. The state is the baseline and the last tick replayed.
    """
    n_win, thr, scale = cfg.window, cfg.z_threshold, cfg.z_scale

    def run(pdf: pd.DataFrame, state):
        ticks = pdf["tick_no"].to_numpy(dtype=np.int64)
        vols = pdf["trade_volume"].to_numpy(dtype=float)
        if state is None:
            buf = deque((float(x) for x in pdf["prev_vols"].iloc[0]), maxlen=n_win)
            done = int(ticks[0]) - 1
        else:
            buf, done = state
        hits, rates = [], []
        for i, (t, v, prev) in enumerate(zip(ticks, vols, pdf["prev_vols"])):
            t = int(t)
            gap = t - 1 - done
            if gap >= n_win:
                raise ValueError(f"candidates {done} and {t} are over {n_win} ticks apart in one cluster")
            if gap > 0:
                # Ticks between two candidates raised no alert: their volumes join the baseline.
                buf.extend(float(x) for x in prev[n_win - gap:])
            med, mad = median_mad(np.fromiter(buf, dtype=float, count=n_win))
            z = modified_z(float(v), med, mad, scale)
            if abs(z) >= thr:
                hits.append(i)
                rates.append(z)
            else:
                buf.append(float(v))
            done = t
        hit = pdf.iloc[hits]
        return pd.DataFrame({
            "code": hit["code"], "seq": hit["seq"], "rate": np.asarray(rates, dtype=float),
            "trade_price": hit["trade_price"], "trade_volume": hit["trade_volume"],
            "raw_timestamp": hit["raw_timestamp"], "ts_s": hit["ts_s"]}), (buf, done)

    return run


ALERT_KERNEL_SCHEMA = ("code string, seq long, rate double, trade_price double, "
                       "trade_volume double, raw_timestamp long, ts_s long")
BASELINE_KERNEL_SCHEMA = ("code string, seq long, b_count int, b_median double, b_mad double, "
                          "z double, mean_h double, z_pass boolean, ratio_pass boolean, "
                          "volume_alert boolean")


def advance_state(state: tuple[list[float], list[float], list[float]],
                  rows: pd.DataFrame, cfg: DetectorConfig):
    """Score one market's new ticks in order, from its buffers; return alerts and new buffers.

    ``state`` is (prices, volume_history, volume_baseline), oldest first.
    ``rows`` holds seq, trade_price, trade_volume and the pass-through
    columns, sorted by seq. Alerts are dicts in output order: for one tick
    the volume alert comes before the price alert.
    """
    n_win = cfg.window
    prices, history, baseline = (np.array(x, dtype=float) for x in state)
    new_prices, vols = (rows[c].to_numpy(dtype=float) for c in ("trade_price", "trade_volume"))
    moves = price_moves(prices, new_prices, n_win)
    out = [(i, 1, "price", float(moves[i])) for i in np.flatnonzero(np.abs(moves) >= cfg.price_threshold_pct)]
    # Only ticks that pass the ratio test need the baseline; the volumes between them join it as they are.
    done = 0
    for i in np.flatnonzero(vols >= trailing_means(history, vols, n_win) * cfg.volume_ratio):
        baseline = np.concatenate([baseline, vols[done:i]])[-n_win:]
        done = i
        if len(baseline) == n_win:
            z = modified_z(float(vols[i]), *median_mad(baseline), cfg.z_scale)
            if abs(z) >= cfg.z_threshold:
                out.append((i, 0, "volume", z))
                done = i + 1
    out.sort()
    ticks = rows.iloc[[i for i, *_ in out]].itertuples(index=False)
    buffers = ((prices, new_prices), (history, vols), (baseline, vols[done:]))
    return ([(r, kind, rate) for r, (_, _, kind, rate) in zip(ticks, out)],
            tuple(np.concatenate(b)[-n_win:].tolist() for b in buffers))


def trailing_means(before: np.ndarray, values: np.ndarray, window: int) -> np.ndarray:
    """The mean of the ``window`` values before each value; NaN where fewer precede.

    ``before`` holds the latest earlier values, oldest first.
    """
    out = np.full(len(values), np.nan)
    series = np.concatenate([before, values])
    if len(values) and len(series) > window:
        # A running sum adds oldest first, as the windows of the batch rule do.
        means = np.cumsum(np.lib.stride_tricks.sliding_window_view(series[:-1], window), axis=1)[:, -1] / window
        means = means[max(0, len(before) - window):]
        out[len(values) - len(means):] = means
    return out


def price_moves(before: np.ndarray, prices: np.ndarray, window: int) -> np.ndarray:
    """Each price's percent distance from the mean of the ``window`` prices before it.

    ``before`` holds the latest earlier prices, oldest first. NaN where fewer
    than ``window`` prices precede or their mean is 0.
    """
    means = trailing_means(before, prices, window)
    means[means == 0] = np.nan
    return (prices - means) / means * 100.0


def per_partition(kernel, keys: tuple[str, ...] = ("code", "cluster")):
    """Run a resumable ``kernel`` over each group of a partition sorted by ``keys``, for ``mapInPandas``.

    Arrow batches cut groups at arbitrary rows. The state of the last group
    of a batch is carried into the next batch, which continues that group,
    so memory stays bounded by one batch plus one state however long a
    group is. One Python call per batch instead of one per group keeps
    per-group overhead small when clusters are many and short.
    """
    cols = list(keys)

    def run(batches):
        carried_key, carried_state = None, None
        for pdf in batches:
            if pdf.empty:
                continue
            outs = []
            for key, g in pdf.groupby(cols, sort=False):
                state = carried_state if key == carried_key else None
                out, carried_state = kernel(g, state)
                carried_key = key
                if len(out):
                    outs.append(out)
            if outs:
                yield pd.concat(outs, ignore_index=True)

    return run

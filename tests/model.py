"""A small sequential model of the alert rules, used only to check the Spark jobs.

Written from the rule definitions: per market in arrival order, P and H are
the previous N prices and volumes, B the last N volumes of earlier ticks
without a volume alert.
"""

from __future__ import annotations

import json
import math
import statistics
from collections import defaultdict


def valid_tick(text):
    """The tick fields of a compact record value, or None when it is unusable."""
    if text is None:
        return None
    try:
        o = json.loads(text)
    except ValueError:
        return None
    if not isinstance(o, dict):
        return None
    code, p, v = o.get("code"), o.get("trade_price"), o.get("trade_volume")
    raw, ts = o.get("raw_timestamp"), o.get("timestamp")
    if not isinstance(code, str):
        return None
    for x in (p, v):
        if isinstance(x, bool) or not isinstance(x, (int, float)) or not math.isfinite(x):
            return None
    for x in (raw, ts):
        if isinstance(x, bool) or not isinstance(x, int):
            return None
    return code, float(p), float(v), raw, ts


def seq_mean(xs):
    total = 0.0
    for x in xs:
        total += x
    return total / len(xs)


def detect(ticks, n=50, z_thr=5.0, ratio=10.0, pct_thr=1.5, exact_mean=False):
    """ticks: iterable of (code, seq, price, volume). Returns {(code, seq, kind): rate}."""
    mean = statistics.fmean if exact_mean else seq_mean
    by = defaultdict(list)
    for code, seq, p, v in ticks:
        by[code].append((seq, p, v))
    out = {}
    for code, rows in by.items():
        rows.sort()
        P, H, B = [], [], []
        for seq, p, v in rows:
            alerted = False
            if len(B) >= n:
                m = statistics.median(B)
                mad = statistics.median([abs(b - m) for b in B])
                z = 0.0 if mad == 0 else 0.6745 * (v - m) / mad
                if abs(z) >= z_thr and v >= mean(H) * ratio:
                    alerted = True
                    out[(code, seq, "volume")] = z
            if not alerted:
                B = (B + [v])[-n:]
            H = (H + [v])[-n:]
            if len(P) >= n:
                mp = mean(P)
                if mp != 0:
                    r = (p - mp) / mp * 100
                    if abs(r) >= pct_thr:
                        out[(code, seq, "price")] = r
            P = (P + [p])[-n:]
    return out


def reject_reason(text, required, finite=("trade_price", "trade_volume")):
    """The first reason a payload cannot be used, or None; types as Python's json reads them."""
    if text is None:
        return "malformed"
    try:
        o = json.loads(text)
    except ValueError:
        return "malformed"
    if not isinstance(o, dict):
        return "malformed"
    for k, kinds in required.items():
        v = o.get(k)
        if v is not None and (isinstance(v, bool) or not isinstance(v, kinds)):
            return "malformed"
    if any(o.get(k) is None for k in required):
        return "missing_field"
    if any(not math.isfinite(o[k]) for k in finite):
        return "not_finite"
    return None


NUMBER = (int, float)
FRAME_REQUIRED = {"code": (str,), "trade_price": NUMBER, "trade_volume": NUMBER, "timestamp": (int,)}
TICK_REQUIRED = {"code": (str,), "trade_price": NUMBER, "trade_volume": NUMBER,
                 "raw_timestamp": (int,), "timestamp": (int,)}

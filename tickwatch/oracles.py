"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can state.

Each query's SQL lives in ``tickwatch/sql/<query>.sql``. Queries over valid
ticks are prefixed with ``valid_ticks.sql``, the decoding rule in SQL. The
tests compare the Spark jobs with these at small scale; they are not used by
the jobs themselves.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")

OVER_VALID_TICKS = ("decode_tick_records", "symbol_filter", "sequence_ticks", "warmup_progress",
                    "trailing_price_mean", "trailing_volume_mean", "trailing_volume_median_mad",
                    "price_alerts", "tick_event_times", "trailing_values", "rolling_modified_z")
OVER_VALID_FRAMES = ("frames_to_ticks", "partition_routing")
STANDALONE = ("delivery_counts", "delivery_milestones")
# Queries whose SQL continues the valid-ticks WITH clause with more CTEs.
OVER_VALID_TICKS_WITH_CTES = ("volume_alerts",)


def _read(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as f:
        return f.read().strip()


def oracle_queries() -> dict[str, str]:
    prefix = _read("valid_ticks")
    out = {name: f"{prefix}\n{_read(name)}" for name in OVER_VALID_TICKS}
    out.update({name: _read(name) for name in STANDALONE})
    frames = _read("valid_frames")
    out.update({name: f"{frames}\n{_read(name)}" for name in OVER_VALID_FRAMES})
    for name in OVER_VALID_TICKS_WITH_CTES:
        out[name] = f"{prefix}\n{_read(name)}"
    # Both rules: the volume alerts of the recursive CTE and the price alerts.
    out["detect_alerts"] = f"{prefix}\n{_read('volume_alerts')}\nUNION ALL\n{_read('price_alerts')}"
    out["detect_alerts_with_config"] = out["detect_alerts"]
    return out

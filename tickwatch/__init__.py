"""tickwatch: anomaly detection over exchange ticker feeds on Spark.

Ticks arrive as landed JSON frames or as topic records. The library decodes
and validates them, numbers each market's ticks in arrival order, computes
trailing statistics over the previous N ticks, and raises two alerts per
market: a price alert (move against the trailing mean) and a volume alert
(robust modified z-score against a baseline that leaves earlier spikes out,
plus a ratio test against the trailing mean). The same rules run as batch
jobs over tables and as Structured Streaming queries with per-market state.
"""

from tickwatch.config import DetectorConfig

__all__ = ["DetectorConfig"]

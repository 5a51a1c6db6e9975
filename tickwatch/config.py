"""Detector settings."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class DetectorConfig:
    """Parameters of the two alert rules.

    window: number of earlier ticks in each trailing buffer (N).
    z_threshold: minimum absolute modified z-score for a volume alert.
    volume_ratio: a volume alert also needs volume >= ratio * mean of the
        previous N volumes.
    price_threshold_pct: minimum absolute percent distance from the mean of
        the previous N prices for a price alert.
    z_scale: constant of the modified z-score (Iglewicz and Hoaglin).
    """

    window: int = 50
    z_threshold: float = 5.0
    volume_ratio: float = 10.0
    price_threshold_pct: float = 1.5
    z_scale: float = 0.6745

    def __post_init__(self) -> None:
        if self.window < 1:
            raise ValueError("window must be at least 1")


DEFAULT = DetectorConfig()

# Markets the feed subscribes to by default.
DEFAULT_SYMBOLS = ("KRW-BTC", "KRW-ETH", "KRW-XRP", "KRW-SOL")

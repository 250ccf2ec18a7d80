"""Business rules: the thresholds, windows, weights and labels that results depend on."""

from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

# Start dates for ingestion and for the history considered reliable enough for strategy jobs.
INGEST_START = date(2010, 1, 1)
CUTOFF_DATE = date(2014, 1, 1)

# Decimal places for published prices, monetary amounts and ratios.
PRICE_DECIMALS = 4
MONEY_DECIMALS = 2
RATIO_DECIMALS = 6

# Long moving average window and one-month forward return horizon, in trading sessions.
SMA_WINDOW = 200
OUTCOME_HORIZON = 21

# Data quality statuses for a ticker's price history.
CLEAN = "clean"
USABLE = "usable_with_warnings"
UNRELIABLE = "unreliable"

# Market regime labels.
RISK_ON = "Risk-On"
RISK_OFF = "Risk-Off"
UNAVAILABLE = "REGIME_UNAVAILABLE"


def require_positive(**settings: float) -> None:
    """Raise ``ValueError`` listing any settings that are not positive."""
    invalid_settings = [
        f"{name}={value!r}" for name, value in settings.items() if not value > 0
    ]
    if invalid_settings:
        raise ValueError(f"must be above zero: {', '.join(invalid_settings)}")


@dataclass(frozen=True)
class JumpRules:
    """Thresholds for detecting price jumps, clustering them and marking a ticker unreliable."""

    threshold: float = 0.15
    cluster_gap: int = 5
    unreliable_jumps: int = 5

    def __post_init__(self) -> None:
        require_positive(**vars(self))


class ScoreWeights(NamedTuple):
    """Weights of the factor percentiles. The score sums the terms in field order."""

    rs_126d: float = 0.4
    rs_63d: float = 0.3
    volume_expansion: float = 0.2
    distance_52w_high: float = 0.1


@dataclass(frozen=True)
class MomentumRules:
    """Liquidity filter and momentum score settings. Window sizes do not affect column names."""

    liquidity_threshold: float = 20_000_000
    liquidity_window: int = 20
    short_lookback: int = 63
    long_lookback: int = 126
    volume_window: int = 20
    high_window: int = 252
    weights: ScoreWeights = ScoreWeights()

    def __post_init__(self) -> None:
        require_positive(
            liquidity_window=self.liquidity_window,
            short_lookback=self.short_lookback,
            long_lookback=self.long_lookback,
            volume_window=self.volume_window,
            high_window=self.high_window,
        )

    @property
    def lookback(self) -> int:
        """Number of preceding sessions needed to compute a session's factors."""
        max_window = max(self.liquidity_window, self.volume_window, self.high_window)
        return max(max_window - 1, self.short_lookback, self.long_lookback)


@dataclass(frozen=True)
class RegimeRules:
    """Settings for the equal-weight index, trend windows and Risk-On breadth threshold."""

    index_base: float = 100.0
    index_window: int = 200
    sma_window: int = SMA_WINDOW
    breadth_threshold: float = 0.55

    def __post_init__(self) -> None:
        require_positive(
            index_base=self.index_base,
            index_window=self.index_window,
            sma_window=self.sma_window,
        )

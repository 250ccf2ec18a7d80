"""Per-ticker momentum factors and the daily ranking of liquid tickers.

Computing the factors takes one shuffle by ticker, and ranking takes one by date. Dates too large
for a single task, as happens with a large universe, are range-partitioned by value for ranking.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from barwright.functions.numeric import (
    change,
    finite_or_null,
    safe_divide,
    round_columns,
)
from barwright.functions.parsing import (
    parse_boolean,
    as_number,
    normalize_ticker,
    extract_market_suffix,
)
from barwright.operators.jumps import ticker_quality
from barwright.operators.liquidity import with_amounts, with_liquidity
from barwright.operators.prices import (
    coerce_prices,
    get_row_id_columns,
    get_row_key_columns,
    sessions,
    build_ticker_series,
)
from barwright.plans.joins import lookup_join
from barwright.plans.ordering import (
    PARTITION_ID,
    get_partition_id_columns,
    repartition_by_date_range,
)
from barwright.plans.ranks import (
    GROUP_ROWS,
    get_top_n_per_group,
    with_average_ranks,
    with_row_numbers,
)
from barwright.plans.series import POSITION, RollingMax, RollingSum, Series
from barwright.plans.sizing import Groups, measure_groups
from barwright.rules import (
    RATIO_DECIMALS,
    UNRELIABLE,
    JumpRules,
    MomentumRules,
    ScoreWeights,
)

FACTORS = ("rs_63d", "rs_126d", "volume_expansion", "distance_52w_high")

_BAR_COLUMNS = ("close", "volume")


def compute_momentum_features(
    prices: DataFrame, rules: MomentumRules = MomentumRules(), horizon: int = 0
) -> DataFrame:
    """Compute liquidity and unrounded factors per session, null until their windows are full.

    ``base_date`` is the start of the long lookback and ``is_newest`` flags a ticker's last session.
    If ``horizon`` is set, ``forward_return`` is the return over that many subsequent sessions (null
    if not finite), and ``outcome_date`` is the date it becomes known.
    """
    sessions_df = sessions(
        prices, *get_partition_id_columns(prices), required=["volume"]
    )
    series = build_ticker_series(
        sessions_df, rules.lookback, after=max(horizon, 1), derive=with_amounts
    )
    series = series.with_columns(
        base_date=series.lag("date", rules.long_lookback), is_newest=series.is_last()
    )
    if horizon:
        series = (
            series.with_columns(
                later_close=series.lead("close", horizon),
                outcome_date=series.lead("date", horizon),
            )
            .with_columns(forward_return=change("later_close", "close"))
            .with_columns(forward_return=finite_or_null("forward_return"))
        )
    temp_columns = (
        "cents",
        "window_cents",
        "short_base",
        "long_base",
        "window_volume",
        "highest",
    )
    return (
        with_momentum(series, rules)
        .result()
        .drop(*temp_columns, "later_close", POSITION)
    )


def with_momentum(series: Series, rules: MomentumRules) -> Series:
    """Add liquidity columns and unrounded factors to any series of traded sessions."""
    series = series.with_columns(**_lookback_closes(series, rules))
    return _with_factors(
        with_liquidity(series, rules, **_rolling_aggregates(rules)), rules
    )


def _lookback_closes(series: Series, rules: MomentumRules) -> dict[str, Column]:
    return {
        "short_base": series.lag("close", rules.short_lookback),
        "long_base": series.lag("close", rules.long_lookback),
    }


def _rolling_aggregates(rules: MomentumRules) -> dict[str, RollingSum | RollingMax]:
    return {
        "window_volume": RollingSum("volume", rules.volume_window),
        "highest": RollingMax("close", rules.high_window),
    }


def _with_factors(series: Series, rules: MomentumRules) -> Series:
    return series.with_columns(
        rs_63d=change("close", "short_base"),
        rs_126d=change("close", "long_base"),
        volume_expansion=safe_divide(
            "volume", f"window_volume / {rules.volume_window}"
        ),
        distance_52w_high=change("close", "highest"),
    )


def is_eligible() -> Column:
    """Return whether a session is eligible for ranking: it is liquid and has all four factors."""
    return col("liquid") & expr(
        " and ".join(f"nanvl({f}, null) is not null" for f in FACTORS)
    )


def filter_eligible(features: DataFrame) -> DataFrame:
    return features.where(is_eligible())


def weighted_score(weights: ScoreWeights) -> Column:
    """Return the weighted sum of factor percentiles. Term order affects floating-point rounding."""
    terms = (
        f"{factor}_pct * {weight}d" for factor, weight in weights._asdict().items()
    )
    return expr(" + ".join(terms))


@dataclass(frozen=True)
class Contest:
    """Eligible sessions with factor percentiles and scores, and the groups to rank them within."""

    rows: DataFrame
    groups: Groups

    @classmethod
    def among(
        cls,
        features: DataFrame,
        groups: Groups,
        weights: ScoreWeights,
        *extra_columns: str,
    ) -> "Contest":
        """Score the eligible ``features`` within ``groups``, passing ``extra_columns`` through."""
        columns = dict.fromkeys(
            (*get_row_key_columns(features), *groups.keys, *FACTORS, *extra_columns)
        )
        percentiles = {f"{factor}_pct": factor for factor in FACTORS}
        eligible_df = filter_eligible(features).select(*columns)
        if groups.fit:
            eligible_df, groups = groups.deal_evenly(eligible_df)
        df = with_average_ranks(eligible_df, groups, percentiles)
        df = df.withColumns(
            {name: expr(f"{name} / {GROUP_ROWS}") for name in percentiles}
        )
        return cls(df.withColumn("score", weighted_score(weights)), groups)

    @classmethod
    def daily(
        cls,
        prices: DataFrame,
        rules: MomentumRules,
        *extra_columns: str,
        horizon: int = 0,
    ) -> "Contest":
        """Score all eligible tickers cross-sectionally on each date."""
        features = compute_momentum_features(prices, rules, horizon)
        return cls.among(
            features, measure_date_groups(prices), rules.weights, *extra_columns
        )

    def keeping(self, *columns: str) -> "Contest":
        """Select only the keys, the score and ``columns`` to shrink the next shuffle."""
        selected_columns = dict.fromkeys(
            (*get_row_key_columns(self.rows), *self.groups.keys, "score", *columns)
        )
        return replace(self, rows=self.rows.select(*selected_columns))

    def order(self, score: Column) -> list[Column | str]:
        """Return sort keys: score descending, with ties broken by ticker, then row ID."""
        return [-score, "ticker", *get_row_id_columns(self.rows)]

    def ranked(self, top: int | None = None) -> DataFrame:
        """Add a 1-based ``rank`` within each group, keeping only the first ``top`` if given."""
        sort_keys = self.order(col("score"))
        if top is None:
            return with_row_numbers(self.rows, self.groups, {"rank": sort_keys})
        return get_top_n_per_group(self.rows, self.groups, sort_keys, top, "rank")


def measure_date_groups(prices: DataFrame) -> Groups:
    """Measure the size of each daily cross-section."""
    return measure_groups(prices.where("date is not null"), "date")


def compute_momentum_factors(
    prices: DataFrame, rules: MomentumRules = MomentumRules()
) -> DataFrame:
    """Compute the four unrounded factors for every session, regardless of liquidity."""
    return compute_momentum_features(prices, rules).select(
        *get_row_key_columns(prices), "close", *FACTORS
    )


def compute_factor_percentiles(
    prices: DataFrame, rules: MomentumRules = MomentumRules()
) -> DataFrame:
    """Compute each factor's percentile: its average rank on the date divided by the eligible count."""
    return Contest.daily(prices, rules).rows.select(
        *get_row_key_columns(prices),
        col(GROUP_ROWS).alias("eligible_count"),
        *(f"{factor}_pct" for factor in FACTORS),
    )


def rank_features(
    features: DataFrame,
    date_groups: Groups,
    rules: MomentumRules = MomentumRules(),
    top: int | None = None,
) -> DataFrame:
    """Rank the output of :func:`compute_momentum_features`. Values are rounded after ranking."""
    extra_columns = ("close", "avg_traded_value_20d", "liquid")
    scored = Contest.among(
        features, date_groups, rules.weights, *extra_columns
    ).keeping(*extra_columns, *FACTORS)
    ratios = round_columns(RATIO_DECIMALS, *FACTORS, "score")
    partition_columns = get_partition_id_columns(scored.rows)
    return scored.ranked(top).select(
        *get_row_key_columns(features),
        *extra_columns,
        *ratios,
        "rank",
        *partition_columns,
    )


def rank_for_writing(
    eligible_df: DataFrame, date_counts: DataFrame, rules: MomentumRules
) -> DataFrame:
    """Rank eligible sessions, given the row ``count`` of each date.

    If every date fits in one task, rows are partitioned by date range before ranking so they can be
    written without another shuffle, and the result includes their ``PARTITION_ID``.
    """
    date_groups = measure_groups(eligible_df, "date", sizes=date_counts)
    if not date_groups.fit:
        return rank_features(eligible_df, date_groups, rules)
    return rank_features(
        repartition_by_date_range(eligible_df, date_counts),
        Groups((PARTITION_ID, "date")),
        rules,
    )


def compute_momentum_ranking(
    prices: DataFrame, rules: MomentumRules = MomentumRules(), top: int | None = None
) -> DataFrame:
    """Rank the liquid tickers by momentum on every date, keeping the first ``top`` if given."""
    return rank_features(
        compute_momentum_features(prices, rules),
        measure_date_groups(prices),
        rules,
        top,
    )


def rank_liquidity_table(
    liquidity_df: DataFrame, rules: MomentumRules = MomentumRules()
) -> DataFrame:
    """Rank a stored or edited liquidity table, reusing its ``liquid`` flag and average traded value."""
    liquidity_columns = {
        "liquid": parse_boolean("liquid"),
        "avg_traded_value_20d": as_number(liquidity_df, "avg_traded_value_20d"),
    }
    valid_df = coerce_prices(liquidity_df.withColumns(liquidity_columns)).dropna(
        subset=["date", "ticker", *_BAR_COLUMNS]
    )
    series = build_ticker_series(
        valid_df.select(
            *get_row_key_columns(liquidity_df), *_BAR_COLUMNS, *liquidity_columns
        ),
        rules.lookback,
    )
    series = series.with_columns(**_lookback_closes(series, rules)).with_rolling(
        **_rolling_aggregates(rules)
    )
    return rank_features(
        _with_factors(series, rules).result(), measure_date_groups(valid_df), rules
    )


def rank_by_market(
    prices: DataFrame, rules: MomentumRules = MomentumRules()
) -> DataFrame:
    """Score and rank tickers independently within each market."""
    features = compute_momentum_features(prices, rules).withColumn(
        "market", extract_market_suffix()
    )
    groups = measure_groups(
        prices.withColumn("market", extract_market_suffix()), "market", "date"
    )
    ranked_df = Contest.among(features, groups, rules.weights).keeping().ranked()
    score = round_columns(RATIO_DECIMALS, "score")
    return ranked_df.select(
        *get_row_id_columns(prices), "market", "date", "ticker", *score, "rank"
    )


def compute_quality_gated_ranking(
    prices: DataFrame,
    rules: MomentumRules = MomentumRules(),
    jump_rules: JumpRules = JumpRules(),
) -> DataFrame:
    """Rank tickers after excluding those the adjustment audit flags as unreliable."""
    quality_df = ticker_quality(prices, jump_rules).select("ticker", "quality_status")
    eligible_df = lookup_join(
        filter_eligible(compute_momentum_features(prices, rules)),
        quality_df.where(col("quality_status") != UNRELIABLE),
        "ticker",
        "inner",
        sized_like=prices.select(normalize_ticker().alias("ticker")),
    )
    scored = Contest.among(
        eligible_df, measure_date_groups(prices), rules.weights, "quality_status"
    )
    ranked_df = scored.keeping("quality_status").ranked()
    score = round_columns(RATIO_DECIMALS, "score")
    return ranked_df.select(
        *get_row_key_columns(prices), "quality_status", *score, "rank"
    )

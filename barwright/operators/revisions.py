"""Latest versions, revision history and upserts for refetched and corrected bars.

Deliveries are deduplicated with an aggregation rather than a window, so partial aggregation reduces
a frequently fetched ticker to one row per date in each task before the shuffle.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    datediff,
    first,
    greatest,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    struct,
    trunc,
    when,
)

from barwright.functions.numeric import round_scaled
from barwright.functions.parsing import as_date, normalize_ticker
from barwright.operators.ingest import clean_bars
from barwright.operators.prices import (
    coerce_prices,
    get_row_id_columns,
    get_row_key_columns,
    sessions,
    build_ticker_series,
)
from barwright.plans.scratch import materialize
from barwright.plans.series import Series
from barwright.plans.sizing import Groups, measure_groups
from barwright.rules import INGEST_START, PRICE_DECIMALS, JumpRules
from barwright.sources.schemas import BAR_FIELDS

BAR_KEY = ["date", "ticker"]
DELIVERY_ORDER = ["fetched_at", "bar_id"]

# SQL for the UTC date on which a bar was fetched, independent of the session time zone.
FETCH_DAY = "date_from_unix_date(int(floor(unix_seconds(fetched_at) / 86400)))"


def get_latest_delivery(
    deliveries: DataFrame, *extra_keys: str, **aggregates: Column
) -> DataFrame:
    """Return the latest delivery and any ``aggregates`` per ticker, date and ``extra_keys``."""
    excluded_cols = {*extra_keys, *BAR_KEY, *DELIVERY_ORDER, *aggregates}
    value_cols = [name for name in deliveries.columns if name not in excluded_cols]
    latest = F.max(struct(*DELIVERY_ORDER, *value_cols)).alias("newest")
    latest_fields = (f"newest.{name}" for name in (*value_cols, "bar_id", "fetched_at"))
    return (
        deliveries.groupBy(*extra_keys, "ticker", "date")
        .agg(latest, *(expr.alias(name) for name, expr in aggregates.items()))
        .select(*extra_keys, *BAR_KEY, *latest_fields, *aggregates)
    )


def get_latest_with_first_fetch(deliveries: DataFrame) -> DataFrame:
    """Return the result of :func:`get_latest_delivery` with each key's first fetch time."""
    return get_latest_delivery(deliveries, first_fetched_at=F.min("fetched_at"))


def resolve_bar_revisions(
    candidates: DataFrame, value_cols: Sequence[str], *extra_keys: str
) -> DataFrame:
    """Like :func:`get_latest_with_first_fetch`, but include each key's single ``is_stored`` row.

    A null ``first_fetched_at`` defaults to ``fetched_at``. ``is_revised`` flags rows that are new
    or differ from the stored row, and ``has_new_values`` flags those whose value columns differ.
    An older delivery can only update the first fetch time.
    """
    bar = struct(*DELIVERY_ORDER, *value_cols)
    first_fetch = coalesce("first_fetched_at", "fetched_at")
    is_refetch = " and ".join(f"newest.{name} <=> stored.{name}" for name in value_cols)
    return (
        candidates.groupBy(*extra_keys, "ticker", "date")
        .agg(
            F.max(bar).alias("newest"),
            F.min(first_fetch).alias("first_fetched_at"),
            F.max(when(col("is_stored"), bar)).alias("stored"),
            F.min(when(col("is_stored"), first_fetch)).alias("stored_first"),
        )
        .selectExpr(
            *BAR_KEY,
            *(f"newest.{name}" for name in (*value_cols, "bar_id", "fetched_at")),
            "first_fetched_at",
            "not (newest <=> stored and first_fetched_at <=> stored_first) as is_revised",
            f"not ({is_refetch}) as has_new_values",
        )
    )


def get_latest_bars(
    bars: DataFrame,
    universe: DataFrame,
    start: date = INGEST_START,
    end: date | None = None,
    keep_adjusted_close: bool = False,
) -> DataFrame:
    """Return the latest complete bar per date and ticker, ignoring incomplete refetches."""
    return get_latest_delivery(
        clean_bars(bars, universe, start, end, keep_adjusted_close)
    )


def build_bar_versions(
    bars: DataFrame,
    universe: DataFrame,
    start: date = INGEST_START,
    end: date | None = None,
) -> DataFrame:
    """Build each bar's version history with validity intervals (SCD Type 2)."""
    keys = bars.select(
        as_date(bars).alias("date"), normalize_ticker().alias("ticker")
    ).dropna()
    groups = measure_groups(keys, *BAR_KEY)
    deliveries = clean_bars(bars, universe, start, end).drop("traded_value")
    if not groups.fit:
        # Splitting oversized groups reads the input twice, so avoid repeating the costly parsing.
        deliveries = materialize(deliveries)
    series = Series.of(deliveries, groups, DELIVERY_ORDER, before=1, after=1)
    series = series.with_columns(
        next_fetch=series.lead("fetched_at"),
        **{f"last_{name}": series.lag(name) for name in ("bar_id", *BAR_FIELDS)},
    )
    is_revised = F.expr(
        " or ".join(f"not {name} <=> last_{name}" for name in BAR_FIELDS)
    )
    return (
        series.with_columns(revised=is_revised)
        .number_runs("version", starts="revised")
        .groupBy(*BAR_KEY, "version")
        .agg(
            *(F.max(name).alias(name) for name in BAR_FIELDS),
            F.expr("count_if(not bar_id <=> last_bar_id) as delivery_count"),
            F.min("fetched_at").alias("valid_from"),
            F.expr(
                "if(count(next_fetch) = count(*), max(next_fetch), null) as valid_to"
            ),
        )
    )


def get_closes_as_of(
    deliveries: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Return each ticker's latest known close as of each month start, with its final value.

    A delivery is known from the first month start after its fetch. The latest known delivery is
    forward-filled across months, which avoids joining each delivery to every month.
    """
    first_as_of = lit(first_month.replace(day=1))
    last_as_of = lit(last_month.replace(day=1))
    known_from = greatest(add_months(trunc(F.expr(FETCH_DAY), "month"), 1), first_as_of)
    candidates = (
        deliveries.groupBy("ticker", "date", known_from.alias("known_from"))
        .agg(F.max(struct(*DELIVERY_ORDER, "close")).alias("bar"))
        .repartition("ticker")
        .withColumn(
            "final_close", F.max("bar").over(Window.partitionBy(BAR_KEY))["close"]
        )
        .where(col("known_from") <= last_as_of)
        .groupBy("ticker", "known_from")
        .agg(F.max(struct("date", "bar", "final_close")).alias("offer"))
    )
    ticker_window = Window.partitionBy("ticker").orderBy("known_from")
    known_until = coalesce(
        add_months(lead("known_from").over(ticker_window), -1), last_as_of
    )
    return candidates.withColumns(
        {"best": F.max("offer").over(ticker_window), "known_until": known_until}
    ).selectExpr(
        "explode(sequence(known_from, known_until, interval 1 month)) as as_of",
        "ticker",
        "best.bar.bar_id",
        "best.date",
        "best.bar.close",
        "best.final_close",
    )


def compute_delivery_latency(
    deliveries: DataFrame, ticker_groups: Groups | None = None
) -> DataFrame:
    """Summarize the delays to first arrival and to the last close correction per trading month.

    Reverted corrections still count. The result shows how long to wait before publishing a date's
    ranking. Pass precomputed ``ticker_groups`` to skip the scan that measures group sizes.
    """
    bar_delays = (ticker_groups or measure_groups(deliveries, "ticker")).reduce(
        deliveries, _compute_bar_delays
    )
    return bar_delays.groupBy(trunc("date", "month").alias("month")).agg(
        count("*").alias("bar_count"),
        F.expr("count_if(arrived > 0) as late_bars"),
        F.max("arrived").alias("max_days_late"),
        count("corrected").alias("corrected_bars"),
        F.max("corrected").alias("max_days_to_correction"),
    )


def _compute_bar_delays(deliveries: DataFrame) -> DataFrame:
    """Compute the days until each bar first ``arrived`` and until it was last ``corrected``."""
    delivery = struct(*DELIVERY_ORDER, "close")
    delay = datediff(F.expr(FETCH_DAY), "date").cast("long").alias("delay")
    daily_fetches = deliveries.groupBy(*BAR_KEY, delay).agg(
        F.min(delivery)["close"].alias("first_close"),
        F.max(delivery)["close"].alias("last_close"),
        (F.min("close") != F.max("close")).alias("changed"),
    )
    previous_close = lag("last_close").over(
        Window.partitionBy(BAR_KEY).orderBy("delay")
    )
    return (
        daily_fetches.withColumn(
            "changed", col("changed") | (col("first_close") != previous_close)
        )
        .groupBy(BAR_KEY)
        .agg(
            F.min("delay").alias("arrived"),
            F.expr("max(if(changed, delay, null)) as corrected"),
        )
    )


def find_adjustment_factor_changes(
    latest_bars: DataFrame, tolerance: float = 0.005, rules: JumpRules = JumpRules()
) -> DataFrame:
    """Find bars where the adjustment factor (adjusted close / close) changes beyond ``tolerance``.

    ``explains_jump`` is true if the raw close jumps while the adjusted close does not.
    """
    valid_bars = latest_bars.where("close > 0 and adjusted_close > 0").drop("bar_id")
    series = build_ticker_series(
        valid_bars.withColumn("factor", F.expr("adjusted_close / close"))
    )
    returns = series.with_columns(
        previous_factor=series.lag("factor"),
        raw_return=col("close") / series.lag("close") - 1,
        adjusted_return=col("adjusted_close") / series.lag("adjusted_close") - 1,
    ).result()
    threshold = rules.threshold
    explains_jump = (F.abs("raw_return") > threshold) & (
        F.abs("adjusted_return") <= threshold
    )
    return returns.where(
        F.expr("abs(factor / previous_factor - 1)") > tolerance
    ).select(
        *BAR_KEY,
        "previous_factor",
        "factor",
        "raw_return",
        "adjusted_return",
        explains_jump.alias("explains_jump"),
    )


def deduplicate_prices(prices: DataFrame) -> DataFrame:
    """Cast stored prices and deduplicate them by date and ticker, keeping the last line."""
    typed_prices = coerce_prices(prices).dropna(subset=BAR_KEY)
    if not get_row_id_columns(typed_prices):
        return typed_prices
    value_cols = [
        name
        for name in typed_prices.columns
        if name not in get_row_key_columns(typed_prices)
    ]
    last_row = max_by(struct(*value_cols), *get_row_id_columns(typed_prices)).alias(
        "last"
    )
    return (
        typed_prices.groupBy("ticker", "date").agg(last_row).select(*BAR_KEY, "last.*")
    )


def merge_bars(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert the latest bars into stored prices, recording each key's outcome in ``action``.

    An unmatched stored row is marked ``kept``, regardless of its previous action. Keys are unique
    in both tables, so a ticker's row count is bounded by the number of dates. Each ticker's output
    rows are colocated and sorted, which makes downstream passes over the series cheap.
    """
    value_cols = [name for name in stored.columns if name not in (*BAR_KEY, "action")]
    old = stored.select(*BAR_KEY, struct(*value_cols).alias("old"))
    new = incoming.select(*BAR_KEY, struct(*value_cols).alias("new"))
    action = (
        when(isnull("new"), "kept")
        .when(isnull("old"), "inserted")
        .otherwise("replaced")
    )
    return (
        old.unionByName(new, allowMissingColumns=True)
        .repartition("ticker")
        .groupBy("ticker", "date")
        .agg(*(first(side, ignorenulls=True).alias(side) for side in ("old", "new")))
        .withColumn("merged", coalesce("new", "old"))
        .select(*BAR_KEY, "merged.*", action.alias("action"))
    )


def reconcile_closes(
    prices: DataFrame, latest_bars: DataFrame, start: date, end: date
) -> DataFrame:
    """Reconcile stored and provider closes per ticker from ``start`` to ``end``, inclusive."""
    in_range = col("date").between(start, end)
    stored = deduplicate_prices(sessions(prices).where(in_range)).select(
        *BAR_KEY, round_scaled("close", PRICE_DECIMALS).alias("stored")
    )
    delivered = latest_bars.where(in_range).select(
        *BAR_KEY, col("close").alias("delivered")
    )
    return (
        stored.join(delivered, BAR_KEY, "full")
        .groupBy("ticker")
        .agg(
            F.expr("count_if(stored = delivered) as matching"),
            F.expr("count_if(stored != delivered) as differing"),
            F.expr("count_if(delivered is null) as only_stored"),
            F.expr("count_if(stored is null) as only_delivered"),
            F.expr("max(abs(stored - delivered)) as max_difference"),
        )
    )

"""Market regime diagnostics: durations, transition counts and sensitivity to alternative rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lag,
    last,
    lit,
    max_by,
    min_by,
    row_number,
    when,
    year,
)

from barwright.functions.numeric import round_exact
from barwright.functions.parsing import as_count, as_date, parse_boolean, as_number
from barwright.operators.market import is_risk_on
from barwright.plans.rows import create_placeholder_row
from barwright.plans.series import POSITION, Series
from barwright.plans.sizing import Groups, measure_groups
from barwright.rules import RATIO_DECIMALS, RISK_OFF, RISK_ON

# A period of at most this many dates is a whipsaw rather than a regime.
VERY_SHORT_PERIOD_DAYS = 3

_DURATION_DECIMALS = 2


def filter_valid_regime_rows(regime_df: DataFrame) -> DataFrame:
    """Return typed post-warm-up rows with a date, a breadth and an exactly matching regime label."""
    row_id_columns = (
        [as_count(regime_df, "line_id").alias("line_id")]
        if "line_id" in regime_df.columns
        else []
    )
    valid_df = regime_df.where(
        parse_boolean("regime_valid") & col("regime").isin(RISK_ON, RISK_OFF)
    )
    return valid_df.select(
        *row_id_columns,
        as_date(regime_df).alias("date"),
        parse_boolean("above_tasi_sma200").alias("above_tasi_sma200"),
        as_number(regime_df, "breadth").alias("breadth"),
        "regime",
    ).dropna(subset=["date", "breadth"])


def with_period_ids(regime_df: DataFrame) -> DataFrame:
    """Assign a 1-based ``period_id`` to each run of consecutive rows with the same regime.

    Without ``line_id``, there is one row per date. With it, a date may have any number of rows, so
    the timeline is partitioned like any other long series.
    """
    timeline_df = regime_df.withColumn("timeline", lit(0))
    groups = Groups(("timeline",))
    sort_keys = ["date"]
    if "line_id" in regime_df.columns:
        groups = measure_groups(timeline_df, "timeline")
        sort_keys = ["date", "line_id"]
    series = Series.of(timeline_df, groups, sort_keys, before=1)
    series = series.with_columns(flips=~col("regime").eqNullSafe(series.lag("regime")))
    return series.number_runs("period_id", starts="flips").drop("timeline", "flips")


def regime_periods(regime_df: DataFrame) -> DataFrame:
    """Return one row per regime period, with its length in rows and start and end market state."""
    boundary_aggs = {"start": min_by, "end": max_by}
    periods = (
        with_period_ids(filter_valid_regime_rows(regime_df))
        .withColumn("breadth", round_exact("breadth", RATIO_DECIMALS))
        .groupBy("period_id", "regime")
    )
    return periods.agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        count("*").alias("duration_days"),
        *(
            agg_func(name, POSITION).alias(f"{boundary}_{name}")
            for name in ("breadth", "above_tasi_sma200")
            for boundary, agg_func in boundary_aggs.items()
        ),
    )


def count_transitions_by_year(periods: DataFrame) -> DataFrame:
    """Count transitions per calendar year. ``is_busiest`` flags the peak year (earliest on ties)."""
    yearly_counts = (
        periods.where("period_id > 1")
        .groupBy(year("start_date").cast("long").alias("year"))
        .agg(count("*").alias("transition_count"))
    )
    rank = row_number().over(Window.orderBy(desc("transition_count"), "year"))
    return yearly_counts.withColumn("is_busiest", rank == 1)


def regime_diagnostics(periods: DataFrame) -> DataFrame:
    """Summarize period durations in exactly one row. Statistics for an absent regime are null."""
    # Pre-aggregate periods by duration to keep the input to the exact median small.
    transition_year = expr("if(period_id > 1, bigint(year(start_date)), null)").alias(
        "year"
    )
    duration_counts = (
        periods.groupBy("regime", "duration_days", transition_year)
        .agg(count("*").alias("periods"))
        .withColumn("flips", F.sum("periods").over(Window.partitionBy("year")))
    )

    def sum_expr(value: str, condition: str = "true") -> str:
        return f"coalesce(sum({value}) filter (where {condition}), 0)"

    regime_filters = {
        "risk_on": f"regime = '{RISK_ON}'",
        "risk_off": f"regime = '{RISK_OFF}'",
    }
    days_expr = "duration_days * periods"
    statistic_templates = {
        "avg": f"try_divide({sum_expr(days_expr, '{0}')}, {sum_expr('periods', '{0}')})",
        "median": "percentile(duration_days, 0.5, periods) filter (where {0})",
        "shortest": "min(duration_days) filter (where {0})",
        "longest": "max(duration_days) filter (where {0})",
    }
    summary = duration_counts.selectExpr(
        f"{sum_expr(days_expr)} as valid_days",
        *(
            f"{sum_expr(days_expr, condition)} as {label}_days"
            for label, condition in regime_filters.items()
        ),
        f"{sum_expr('periods', 'year is not null')} as transition_count",
        *(
            f"{template.format(condition)} as {statistic}_{label}_duration"
            for statistic, template in statistic_templates.items()
            for label, condition in regime_filters.items()
        ),
        "min_by(year, struct(-flips, year)) filter (where year is not null)"
        " as year_with_most_transitions",
        f"{sum_expr('periods', f'duration_days <= {VERY_SHORT_PERIOD_DAYS}')} as very_short_regime_count_1_3_days",
    )
    avg_columns = (f"avg_{label}_duration" for label in regime_filters)
    return summary.withColumns(
        {name: round_exact(name, _DURATION_DECIMALS) for name in avg_columns}
    )


def buffered_regime(
    regime_df: DataFrame, exit_at: float = 0.5, enter_above: float = 0.6
) -> DataFrame:
    """Apply hysteresis: carry the regime forward while breadth is between the two thresholds."""
    if exit_at > enter_above:
        raise ValueError("exit_at may not exceed enter_above")
    date_window = Window.orderBy("date")
    prev_invalid = ~lag("regime_valid", 1, False).over(date_window)
    regime_signal = (
        when(~col("regime_valid"), col("regime"))
        .when(~is_risk_on(exit_at), RISK_OFF)
        .when(is_risk_on(enter_above), RISK_ON)
        .when(prev_invalid, col("regime"))
    )
    forward_filled = (
        last("decided", ignorenulls=True).over(date_window).alias("buffered_regime")
    )
    return regime_df.withColumn("decided", regime_signal).select(
        "date", "breadth", "regime", forward_filled
    )


def sweep_breadth_thresholds(
    regime_df: DataFrame, threshold_pcts: Sequence[int] = (40, 45, 50, 55, 60, 65, 70)
) -> DataFrame:
    """Count Risk-On days and regime transitions for each breadth threshold."""
    threshold_pct = explode(lit(sorted(set(threshold_pcts)))).alias("threshold_pct")
    date_window = Window.partitionBy("threshold_pct").orderBy("date")
    is_transition = col("risk_on") != lag("risk_on").over(date_window)
    periods = (
        regime_df.where("regime_valid")
        .select("*", threshold_pct)
        .withColumn("risk_on", is_risk_on(col("threshold_pct") / 100))
        .withColumn("period", count_if(is_transition).over(date_window))
        .groupBy("threshold_pct", "period", "risk_on")
        .agg(count("*").alias("days"))
    )
    all_thresholds = create_placeholder_row(regime_df.sparkSession).select(
        threshold_pct
    )
    return (
        periods.unionByName(all_thresholds, allowMissingColumns=True)
        .groupBy("threshold_pct")
        .agg(
            expr("sum(if(risk_on, days, 0)) as risk_on_days"),
            expr("sum(if(not risk_on, days, 0)) as risk_off_days"),
            expr("count_if(period > 0) as transition_count"),
            expr(f"count_if(days <= {VERY_SHORT_PERIOD_DAYS}) as very_short_count"),
        )
    )

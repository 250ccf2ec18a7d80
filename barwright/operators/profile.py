"""Price table profiling: all per-ticker metrics used by the audits, computed in a single scan."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from barwright.operators.prices import coerce_prices
from barwright.operators.violations import RANGE_VIOLATIONS, SIGN_VIOLATIONS
from barwright.plans.scratch import materialize
from barwright.plans.sizing import Groups, measure_groups
from barwright.sources.schemas import PRICE_COLUMNS, PRICE_FIELDS

VIOLATIONS = SIGN_VIOLATIONS | RANGE_VIOLATIONS

_KEY_NOT_NULL = "date is not null and ticker is not null"


@dataclass(frozen=True)
class Profile:
    """Aggregates per ticker (including null) and, in rows flagged ``is_day``, per ``day``.

    ``columns`` lists the columns whose missing values were counted.
    """

    rows: DataFrame
    columns: Sequence[str]

    @classmethod
    def of(cls, prices: DataFrame, ticker_groups: Groups | None = None) -> "Profile":
        return cls.of_typed(coerce_prices(prices), PRICE_COLUMNS, ticker_groups)

    @classmethod
    def of_typed(
        cls,
        typed_df: DataFrame,
        columns: Sequence[str],
        ticker_groups: Groups | None = None,
    ) -> "Profile":
        """Aggregate by (ticker, date) to count duplicates, then roll up per ticker and per day.

        Whole tickers go to tasks of bounded size; ``ticker_groups`` is measured if not provided.
        Oversized tickers are pre-aggregated before the shuffle, avoiding skew by ticker, date or key.
        """
        null_checks = {f"missing_{name}": f"{name} is null" for name in columns}
        min_max_specs = [
            (func, name) for name in PRICE_FIELDS for func in ("min", "max")
        ]
        per_key_aggs = (
            "count(*) as copies",
            *(
                f"count_if({condition}) as {name}"
                for name, condition in (null_checks | VIOLATIONS).items()
            ),
            *(f"{func}({name}) as {func}_{name}" for func, name in min_max_specs),
        )
        summary_aggs = (
            "grouping(ticker) = 1 as is_day",
            "sum(copies) as row_count",
            "count(date) as date_count",
            "min(date) as first_date",
            "max(date) as last_date",
            *_total_with_date_range(
                "sessions", f"if({_KEY_NOT_NULL}, copies - missing_close, 0)"
            ),
            f"sum(if({_KEY_NOT_NULL}, close_outside_high_low, 0)) as sessions_outside",
            *_total_with_date_range("repeated_rows", "if(copies > 1, copies, 0)"),
            *(
                expr
                for name in VIOLATIONS
                for expr in _total_with_date_range(name, name)
            ),
            *(f"sum({name}) as {name}" for name in null_checks),
            *(
                f"{func}({func}_{name}) as {func}_{name}"
                for func, name in min_max_specs
            ),
        )
        required_columns = ("ticker", "date", *PRICE_FIELDS)
        non_null_flags = (
            f"nvl2({name}, true, null) as {name}"
            for name in columns
            if name not in required_columns
        )
        per_key_df = (ticker_groups or measure_groups(typed_df, "ticker")).reduce(
            typed_df.selectExpr(*required_columns, *non_null_flags),
            lambda df: df.groupBy("ticker", "date").agg(*map(F.expr, per_key_aggs)),
        )
        grouped = per_key_df.withColumn("day", col("date")).groupingSets(
            [["ticker"], ["day"]], "ticker", "day"
        )
        return cls(grouped.agg(*map(F.expr, summary_aggs)), columns)

    def stored(self) -> "Profile":
        """Materialize the profile so downstream consumers do not rescan the prices."""
        return replace(self, rows=materialize(self.rows))

    @property
    def tickers(self) -> DataFrame:
        """Per-ticker price ranges and row, date, session, duplicate, null and violation counts.

        Each session, duplicate or violation count ``x`` has an ``x_first_date`` and ``x_last_date``.
        """
        return self.rows.where("not is_day").drop("day", "is_day")

    @property
    def coverage(self) -> DataFrame:
        """The session statistics used to determine each ticker's quality status."""
        return self.tickers.where("sessions > 0").selectExpr(
            "ticker",
            "sessions as row_count",
            "sessions_outside as outside",
            "sessions_first_date as first_date",
            "sessions_last_date as last_date",
        )


def _total_with_date_range(name: str, count_expr: str) -> tuple[str, str, str]:
    date_expr = f"if({count_expr} > 0, date, null)"
    return (
        f"sum({count_expr}) as {name}",
        f"min({date_expr}) as {name}_first_date",
        f"max({date_expr}) as {name}_last_date",
    )

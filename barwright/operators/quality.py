"""The data quality report: one row per check, including checks that find no issues."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    expr,
    grouping,
    inline,
    isnotnull,
    lit,
    nvl2,
    when,
)

from barwright.functions.numeric import round_exact
from barwright.operators.ingest import coerce_bars
from barwright.operators.jumps import suspicious_moves
from barwright.operators.profile import Profile
from barwright.operators.violations import RANGE_VIOLATIONS, SIGN_VIOLATIONS
from barwright.plans.rows import create_placeholder_row, with_columns_evaluated_once
from barwright.rules import RATIO_DECIMALS, JumpRules
from barwright.sources.schemas import PRICE_COLUMNS, PRICE_FIELDS

# The report schema, and a mapping from each check to its section, in display order.
REPORT_SCHEMA = (
    "section string, check string, ticker string, column string, issue_count bigint,"
    " trading_day_count bigint, first_date date, last_date date, min_value double,"
    " max_value double, notes string"
)
SECTION_OF_CHECK = {
    "dataset_rows": "summary",
    "trading_day_count": "coverage",
    "missing_values": "missing_values",
    "price_less_or_equal_zero": "price_integrity",
    "high_less_than_low": "price_integrity",
    "open_outside_high_low": "price_integrity",
    "close_outside_high_low": "price_integrity",
    "duplicate_date_ticker": "duplicates",
    "suspicious_daily_return": "returns",
    "suspicious_daily_return_by_ticker": "returns",
}

FEED_COLUMNS = ("date", "ticker", *PRICE_FIELDS, "adj_close", "volume")

_REPORT_COLUMN_TYPES = dict(column.split() for column in REPORT_SCHEMA.split(","))


def quality_report(prices: DataFrame, rules: JumpRules = JumpRules()) -> DataFrame:
    """Build the data quality report for stored prices."""
    return build_report_from_profile(
        Profile.of(prices), suspicious_moves(prices, rules), rules
    )


def build_feed_quality_report(
    bars: DataFrame, rules: JumpRules = JumpRules()
) -> DataFrame:
    """Build the report for the raw feed before cleaning, treating each record as a session."""
    typed_df = coerce_bars(bars).withColumnRenamed("adjusted_close", "adj_close")
    parsed_df = with_columns_evaluated_once(
        typed_df, {name: col(name) for name in ("date", "close")}
    )
    moves = suspicious_moves(parsed_df.withColumnRenamed("bar_id", "line_id"), rules)
    return build_report_from_profile(
        Profile.of_typed(typed_df, FEED_COLUMNS), moves, rules
    )


def report_sort_keys() -> list[Column]:
    """Return the sort keys that put a report in display order."""
    check_order = array_position(lit(list(SECTION_OF_CHECK)), col("check"))
    return [
        check_order,
        col("ticker"),
        array_position(lit(list(PRICE_COLUMNS)), col("column")),
    ]


def build_report_from_profile(
    profile: Profile, moves: DataFrame, rules: JumpRules
) -> DataFrame:
    """Build the report from an existing profile and the table's suspicious ``moves``."""
    return _build_profile_findings(profile).unionByName(
        _build_move_findings(moves, rules)
    )


def _build_finding(check: str, **field_exprs: str) -> Column:
    """Build a report row as a struct from SQL expressions. Omitted fields are null."""
    field_exprs |= {"section": f"'{SECTION_OF_CHECK[check]}'", "check": f"'{check}'"}
    fields = (
        f"'{name}', cast({field_exprs.get(name, 'null')} as {dtype})"
        for name, dtype in _REPORT_COLUMN_TYPES.items()
    )
    return expr(f"named_struct({', '.join(fields)})")


def _date_range_exprs(prefix: str = "") -> dict[str, str]:
    return {
        "first_date": f"min({prefix}first_date)",
        "last_date": f"max({prefix}last_date)",
    }


def _sum_or_zero(column: str) -> str:
    return f"coalesce(sum({column}), 0)"


def _violation_summary_exprs(violation: str) -> dict[str, str]:
    return {"issue_count": _sum_or_zero(violation)} | _date_range_exprs(f"{violation}_")


def _build_table_findings(columns: Sequence[str]) -> Column:
    """Build the table-level findings as an aggregate expression over the profile."""
    summary = _build_finding(
        "dataset_rows",
        issue_count=_sum_or_zero("row_count"),
        trading_day_count="count(day)",
        notes="concat('unique_tickers=', count(ticker))",
        **_date_range_exprs(),
    )
    null_findings = (
        _build_finding(
            "missing_values",
            column=f"'{name}'",
            issue_count=_sum_or_zero(f"missing_{name}"),
        )
        for name in columns
    )
    sign_findings = (
        _build_finding(
            "price_less_or_equal_zero",
            column=f"'{name}'",
            min_value=f"min(min_{name})",
            max_value=f"max(max_{name})",
            **_violation_summary_exprs(violation),
        )
        for name, violation in zip(PRICE_FIELDS, SIGN_VIOLATIONS)
    )
    range_findings = (
        _build_finding(check, **_violation_summary_exprs(check))
        for check in RANGE_VIOLATIONS
    )
    duplicate_finding = _build_finding(
        "duplicate_date_ticker", **_violation_summary_exprs("repeated_rows")
    )
    return array(
        summary, *null_findings, *sign_findings, *range_findings, duplicate_finding
    )


def _build_profile_findings(profile: Profile) -> DataFrame:
    coverage = _build_finding(
        "trading_day_count",
        ticker="scope",
        issue_count="0",
        trading_day_count="max(date_count)",
        **_date_range_exprs(),
    )
    findings = nvl2("scope", array(coverage), _build_table_findings(profile.columns))
    # Per-day rows are only used to count days; null their totals to avoid double counting.
    ticker_totals = (
        f"if(is_day, null, {name}) as {name}" for name in profile.tickers.columns
    )
    # Aggregate each ticker in its own scope and in the null scope, which represents the whole table.
    scopes = expr("explode(array_distinct(array(ticker, null)))")
    rounded_min_max = {
        name: round_exact(name, RATIO_DECIMALS) for name in ("min_value", "max_value")
    }
    return (
        profile.rows.selectExpr("day", *ticker_totals)
        .unionByName(
            create_placeholder_row(profile.rows.sparkSession), allowMissingColumns=True
        )
        .withColumn("scope", scopes)
        .groupBy("scope")
        .agg(findings.alias("findings"))
        .select(inline("findings"))
        .withColumns(rounded_min_max)
    )


def _build_move_findings(moves: DataFrame, rules: JumpRules) -> DataFrame:
    field_exprs = {
        "issue_count": "count(daily_return)",
        "first_date": "min(date)",
        "last_date": "max(date)",
        "min_value": "min(daily_return)",
        "max_value": "max(daily_return)",
        "notes": f"'threshold=+/-{rules.threshold:.2%}'",
    }
    overall = _build_finding("suspicious_daily_return", **field_exprs)
    by_ticker = _build_finding(
        "suspicious_daily_return_by_ticker", ticker="ticker", **field_exprs
    )
    finding = when(grouping("ticker") == 1, overall).when(
        isnotnull("ticker"), by_ticker
    )
    return (
        moves.unionByName(
            create_placeholder_row(moves.sparkSession), allowMissingColumns=True
        )
        .rollup("ticker")
        .agg(finding.alias("finding"))
        .where("finding is not null")
        .select("finding.*")
    )

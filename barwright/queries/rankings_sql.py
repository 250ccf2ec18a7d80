"""DuckDB SQL for the momentum ranking queries."""

from barwright.queries.audits_sql import ADJUSTMENT_AUDIT, ticker_quality_sql
from barwright.queries.common_sql import (
    TRIMMED_PRICES,
    TICKER_NAMES,
    day,
    number,
    rounded,
    count_where,
)
from barwright.queries.indicators_sql import factors

FACTORS = ("rs_63d", "rs_126d", "volume_expansion", "distance_52w_high")
MARKET = "upper(trim(regexp_extract(ticker, '[.]([^.]*)$', 1), ' '))"


def average_rank(column: str, group: str = "date") -> str:
    tie_count = f"count(*) OVER (PARTITION BY {group}, {column})"
    return f"(rank() OVER (PARTITION BY {group} ORDER BY {column}) + ({tie_count} - 1) / 2e0)"


def ranked(source: str = TRIMMED_PRICES, group: str = "date") -> str:
    """Build a subquery that ranks eligible sessions, with unrounded percentiles and scores."""
    return _ranked_features_sql(factors(source), group)


def _ranked_features_sql(features: str, group: str = "date") -> str:
    group_size = f"count(*) OVER (PARTITION BY {group})"
    percentiles = ", ".join(
        f"{average_rank(name, group)} / {group_size} AS {name}_pct" for name in FACTORS
    )
    return f"""(
        SELECT *, row_number()
            OVER (PARTITION BY {group} ORDER BY score DESC, ticker, line_id) AS rank
        FROM (
            SELECT *, 4e-1 * rs_126d_pct + 3e-1 * rs_63d_pct + 2e-1 * volume_expansion_pct
                + 1e-1 * distance_52w_high_pct AS score
            FROM (
                SELECT *, {group_size} AS eligible_count, {percentiles} FROM {features}
                WHERE liquid AND {" AND ".join(f"{name} IS NOT NULL" for name in FACTORS)})))"""


def ranking_sql(source: str) -> str:
    return ranking_from_features_sql(factors(source))


def ranking_from_features_sql(features: str) -> str:
    rounded_columns = ", ".join(
        f"{rounded(name, 6)} AS {name}" for name in (*FACTORS, "score")
    )
    return f"""
        SELECT line_id, date, ticker, close, avg_traded_value_20d, liquid, {rounded_columns}, rank
        FROM {_ranked_features_sql(features)}"""


MOMENTUM_RANKING = ranking_sql(TRIMMED_PRICES)

TOP3_REVIEW = f"""
    SELECT date, max(ticker) FILTER (WHERE rank = 1) AS rank_1_ticker,
        max(ticker) FILTER (WHERE rank = 2) AS rank_2_ticker,
        max(ticker) FILTER (WHERE rank = 3) AS rank_3_ticker
    FROM {ranked()} GROUP BY date"""

FACTOR_PERCENTILES = f"""
    SELECT line_id, date, ticker, eligible_count, {", ".join(f"{name}_pct" for name in FACTORS)}
    FROM {ranked()}"""

RANKING_BY_MARKET = f"""
    SELECT line_id, {MARKET} AS market, date, ticker, {rounded("score", 6)} AS score, rank
    FROM {ranked(group=f"date, {MARKET}")}"""

_TRUSTED_PRICES = f"""(
    SELECT * FROM {TRIMMED_PRICES}
    WHERE upper(ticker) IN (SELECT ticker FROM grades WHERE quality_status <> 'unreliable'))"""

QUALITY_GATED_RANKING = f"""
    WITH grades AS ({ticker_quality_sql(TRIMMED_PRICES)})
    SELECT line_id, date, ticker, quality_status, {rounded("score", 6)} AS score, rank
    FROM {ranked(_TRUSTED_PRICES)} JOIN grades USING (ticker)"""

NAMED_LEADERS = f"""
    SELECT date, rank, ticker, name, score
    FROM ({MOMENTUM_RANKING}) LEFT JOIN {TICKER_NAMES} USING (ticker) WHERE rank <= 10"""

LEADER_STREAKS = f"""
    WITH days AS (
        SELECT ticker, date, min(rank) AS best, dense_rank() OVER (ORDER BY date) AS day_no
        FROM {ranked()} GROUP BY ticker, date)
    SELECT ticker, min(date) AS start_date, max(date) AS end_date, count(*) AS streak_days,
        min(best) AS best_rank
    FROM (
        SELECT *, day_no - row_number() OVER (PARTITION BY ticker ORDER BY date) AS run
        FROM days WHERE best <= 3)
    GROUP BY ticker, run"""

LEADER_CONCENTRATION = f"""
    WITH slots AS (
        SELECT CAST(date_trunc('month', date) AS DATE) AS month, ticker, count(*) AS held
        FROM {ranked()} WHERE rank <= 3 GROUP BY ALL)
    SELECT month, CAST(sum(held) AS BIGINT) AS slot_count, count(*) AS leader_count,
        first(ticker ORDER BY held DESC, ticker) AS top_ticker, max(part) AS top_share,
        sum(part * part) AS concentration
    FROM (SELECT *, held / sum(held) OVER (PARTITION BY month) AS part FROM slots) GROUP BY month"""

LEADER_TURNOVER = f"""
    WITH tops AS MATERIALIZED (SELECT DISTINCT date, ticker FROM {ranked()} WHERE rank <= 10),
    steps AS (
        SELECT date, count(*) AS size, lag(date) OVER (ORDER BY date) AS previous_date,
            lag(count(*)) OVER (ORDER BY date) AS previous_size
        FROM tops GROUP BY date),
    compared AS (
        SELECT *, (SELECT count(*) FROM tops a JOIN tops b USING (ticker)
            WHERE a.date = steps.date AND b.date = steps.previous_date) AS stayed
        FROM steps WHERE previous_date IS NOT NULL)
    SELECT date, previous_date, size - stayed AS entered, previous_size - stayed AS exited, stayed,
        (size - stayed) / size AS turnover
    FROM compared"""

LEADER_JUMP_EXPOSURE = f"""
    SELECT r.date, r.rank, r.ticker, r.base_date, count(j.date) AS jump_count,
        {count_where("contains(suspected_reason, 'likely_adjustment_issue')")} AS likely_error_count,
        max(j.date) AS last_jump_date
    FROM {ranked()} r LEFT JOIN ({ADJUSTMENT_AUDIT}) j
        ON j.ticker = r.ticker AND j.date > r.base_date AND j.date <= r.date
    WHERE r.rank <= 10 GROUP BY ALL"""

IMPORTED_RANKS = f"""
    SELECT * FROM (
        SELECT {day("date")} AS date, upper(ticker) AS ticker,
            CAST(trunc({number("rank")}) AS BIGINT) AS rank
        FROM rank_archive)
    WHERE date IS NOT NULL AND ticker IS NOT NULL AND rank IS NOT NULL"""

RANKING_STABILITY = f"""
    SELECT ticker, {count_where("rank <= 3")} AS days_in_top3, {count_where("rank <= 5")} AS days_in_top5,
        {count_where("rank <= 10")} AS days_in_top10,
        min(date) FILTER (WHERE rank <= 3) AS first_top3_date,
        max(date) FILTER (WHERE rank <= 3) AS last_top3_date
    FROM ({IMPORTED_RANKS}) GROUP BY ticker"""

RANK_CONFLICTS = f"""
    SELECT date, count(*) AS row_count,
        count(DISTINCT rank) FILTER (WHERE same_rank > 1) AS repeated_ranks,
        count(DISTINCT ticker) FILTER (WHERE same_ticker > 1) AS repeated_tickers,
        {count_where("rank < 1")} AS ranks_below_one,
        NOT bool_or(rank IN (1, 2, 3) AND same_rank > 1) AS reviewable
    FROM (
        SELECT *, count(*) OVER (PARTITION BY date, rank) AS same_rank,
            count(*) OVER (PARTITION BY date, ticker) AS same_ticker
        FROM ({IMPORTED_RANKS}))
    GROUP BY date"""

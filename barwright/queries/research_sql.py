"""DuckDB SQL for the research queries that have exact results."""

from barwright.queries.common_sql import TRIMMED_PRICES, returns, count_where
from barwright.queries.rankings_sql import FACTORS, average_rank, ranked
from barwright.queries.regimes_sql import MARKET_REGIME

WEIGHT_SWEEP = f"""
    WITH variants(variant, a, b, c, d) AS (VALUES
        ('default', 4e-1, 3e-1, 2e-1, 1e-1), ('equal', 25e-2, 25e-2, 25e-2, 25e-2),
        ('six_month', 1e0, 0e0, 0e0, 0e0), ('three_month', 0e0, 1e0, 0e0, 0e0),
        ('no_volume', 5e-1, 375e-3, 0e0, 125e-3))
    SELECT variant, date, arg_min(ticker, other) AS leader_ticker,
        {count_where("rank <= 10 AND other <= 10")} AS shared_top10,
        avg(abs(rank - other)) AS mean_rank_shift
    FROM (
        SELECT *, row_number() OVER (PARTITION BY variant, date ORDER BY a * rs_126d_pct
            + b * rs_63d_pct + c * volume_expansion_pct + d * distance_52w_high_pct DESC,
            ticker, line_id) AS other
        FROM {ranked()}, variants)
    GROUP BY ALL"""

FORWARD_CORRELATION = f"""
    WITH signals AS (
        UNPIVOT (SELECT * FROM {ranked()} WHERE forward_return IS NOT NULL)
        ON {", ".join(FACTORS)}, score INTO NAME signal VALUE strength)
    SELECT date, signal, count(*) AS row_count,
        CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS rank_correlation
    FROM (
        SELECT date, signal, {average_rank("strength", "date, signal")} AS x,
            {average_rank("forward_return", "date, signal")} AS y
        FROM signals)
    GROUP BY date, signal HAVING count(*) >= 3"""

QUINTILE_RETURNS = f"""
    SELECT regime, CAST(5 * (rank - 1) // eligible_count + 1 AS INTEGER) AS quintile,
        count(*) AS row_count, avg(forward_return) AS mean_return,
        median(forward_return) AS median_return,
        {count_where("forward_return > 0")} / count(*) AS positive_share
    FROM {ranked()} JOIN ({MARKET_REGIME}) USING (date)
    WHERE forward_return IS NOT NULL GROUP BY 1, 2"""

MARKET_BETA = f"""
    WITH pairs AS (
        SELECT ticker, plain_return AS y, avg(plain_return) OVER (PARTITION BY date) AS x
        FROM {returns(TRIMMED_PRICES)})
    SELECT ticker, count(*) AS pair_count,
        CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS alpha,
        CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS beta,
        CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) ** 2 END AS r_squared
    FROM pairs WHERE abs(y) <= 15e-2 GROUP BY ticker HAVING count(*) >= 60"""

RANK_MIGRATION = f"""
    WITH months AS (
        SELECT ticker, 12 * year(date) + month(date) AS month_no,
            first(CAST(5 * (rank - 1) // eligible_count + 1 AS INTEGER) ORDER BY date DESC, rank)
                AS quintile
        FROM {ranked()} GROUP BY 1, 2)
    SELECT a.quintile AS from_quintile, b.quintile AS to_quintile, count(*) AS move_count,
        count(*) / sum(count(*)) OVER (PARTITION BY a.quintile) AS move_share
    FROM months a JOIN months b ON a.ticker = b.ticker AND a.month_no + 1 = b.month_no
    GROUP BY 1, 2"""

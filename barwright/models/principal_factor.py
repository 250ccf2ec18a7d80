"""The principal factor of ticker returns, as a check on the equal-weight index.

The return matrix can have any number of tickers but a bounded number of dates. Its leading singular
vector is therefore computed from a small date-by-date Gram matrix, which Spark aggregates across
tickers. Each ticker is then projected onto that vector.
"""

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    count,
    expr,
    lit,
    row_number,
    sort_array,
    struct,
    zip_with,
)

from barwright.functions.numeric import double_array_literal
from barwright.functions.parsing import as_date
from barwright.operators.prices import compute_daily_returns, is_non_jump_return
from barwright.plans.scratch import materialize


def principal_market_factor(prices: DataFrame) -> DataFrame:
    """Return ticker loadings from the leading right singular vector of non-jump daily returns."""
    ticker_returns = materialize(_build_return_vectors(prices))
    vectors = ticker_returns.select(array_to_vector(col("returns")).alias("returns"))
    ticker_count, has_nonzero_returns = ticker_returns.selectExpr(
        "count(*)", "bool_or(moves)"
    ).first()
    if not has_nonzero_returns:
        # If all returns are zero, any unit vector is a leading singular vector.
        uniform_loading = lit(max(ticker_count, 1) ** -0.5)
        return ticker_returns.select(
            "ticker", "return_count", uniform_loading.alias("loading")
        )

    gram = RowMatrix(MLUtils.convertVectorColumnsFromML(vectors)).computeGramianMatrix()
    eigenvector = double_array_literal(
        np.linalg.eigh(gram.toArray()).eigenvectors[:, -1]
    )
    products = zip_with("returns", eigenvector, lambda value, weight: value * weight)
    projected = ticker_returns.withColumn(
        "loading", aggregate(products, lit(0.0), lambda a, b: a + b)
    )
    loading_sum, sum_squares = projected.selectExpr(
        "sum(loading)", "sum(loading * loading)"
    ).first()
    loading = col("loading") / float(np.copysign(np.sqrt(sum_squares), loading_sum))
    return projected.select("ticker", "return_count", loading.alias("loading"))


def _build_return_vectors(prices: DataFrame) -> DataFrame:
    """Build a dense array per ticker with the sum of its non-jump returns on each input date."""
    dates = prices.select(as_date(prices).alias("date")).dropna().distinct()
    date_window = Window.orderBy("date")
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    calendar = dates.withColumns(
        {
            "day": row_number().over(date_window),
            "days": count("*").over(full_window).cast("int"),
        }
    )
    gap_sql = "cell.day - coalesce(get(cells, place - 1).day, 0) - 1"
    padded_sql = f"transform(cells, (cell, place) -> array_repeat(0d, {gap_sql}) || array(cell.value))"
    return (
        compute_daily_returns(prices)
        .where(is_non_jump_return("daily_return"))
        .groupBy("ticker", "date")
        .agg(F.sum("daily_return").alias("value"), count("*").alias("used"))
        .join(broadcast(calendar), "date")
        .groupBy("ticker", "days")
        .agg(
            F.sum("used").alias("return_count"),
            expr("bool_or(value != 0) as moves"),
            sort_array(collect_list(struct("day", "value"))).alias("cells"),
        )
        .selectExpr(
            "ticker",
            "return_count",
            "moves",
            f"flatten({padded_sql}) || array_repeat(0d, days - element_at(cells, -1).day) as returns",
        )
    )

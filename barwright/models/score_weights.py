"""Score weights learned from past outcomes, for comparison with the configured weights."""

from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    trunc,
    when,
)

from barwright.operators.momentum import Contest
from barwright.rules import OUTCOME_HORIZON, MomentumRules, ScoreWeights

_SCHEMA = pa.schema(
    [
        ("quarter_start", pa.date32()),
        ("training_rows", pa.int64()),
        ("intercept", pa.float64()),
    ]
    + [(f"weight_{factor}", pa.float64()) for factor in ScoreWeights._fields]
)


def fit_score_weights(
    prices: DataFrame,
    rules: MomentumRules = MomentumRules(),
    horizon: int = OUTCOME_HORIZON,
    outcome_limit: float = 0.5,
    min_rows: int = 100,
) -> DataFrame:
    """Fit a quarterly least-squares regression of forward return on the four factor percentiles.

    Each quarter trains only on outcomes that were known before it began. Spark sums the pairwise
    products of the variables, grouped by the quarter in which the outcome became known. Each fit
    then solves the 5x5 normal equations built from the sums of earlier quarters.
    """
    limit = lit(outcome_limit)
    # Centering the percentiles keeps the normal equations well conditioned.
    variables = {
        "unit": lit(1.0),
        **{factor: col(f"{factor}_pct") - 0.5 for factor in ScoreWeights._fields},
        "outcome": greatest(least("forward_return", limit), -limit),
    }
    products_sql = ", ".join(
        f"sum({a} * {b})" for a, b in combinations_with_replacement(variables, 2)
    )
    ranking = Contest.daily(
        prices, rules, "forward_return", "outcome_date", horizon=horizon
    )
    outcome_quarter = when(
        isnotnull("forward_return"), trunc("outcome_date", "quarter")
    )
    quarterly_sums = (
        ranking.rows.withColumns(variables)
        .groupBy(outcome_quarter.alias("known_in"))
        .agg(
            expr(f"array({products_sql})").alias("products"),
            collect_set(trunc("date", "quarter")).alias("quarters"),
        )
        .collect()
    )

    fits = []
    for quarter in sorted(
        {quarter for row in quarterly_sums for quarter in row.quarters}
    ):
        prior_sums = [
            row.products
            for row in quarterly_sums
            if row.known_in and row.known_in < quarter
        ]
        moments = np.zeros((len(variables), len(variables)))
        moments[np.triu_indices(len(variables))] = np.sum(prior_sums, axis=0)
        moments += np.triu(moments, 1).T
        training_rows = round(moments[0, 0])
        if training_rows >= min_rows:
            intercept, *weights = np.linalg.lstsq(
                moments[:-1, :-1], moments[:-1, -1], rcond=1e-11
            )[0]
            fit = (quarter, training_rows, intercept - 0.5 * sum(weights), *weights)
            fits.append(dict(zip(_SCHEMA.names, fit)))
    return prices.sparkSession.createDataFrame(pa.Table.from_pylist(fits, _SCHEMA))

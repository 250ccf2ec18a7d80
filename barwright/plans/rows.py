"""DataFrame helpers for controlling how Spark evaluates a query."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, struct


def with_columns_evaluated_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Like ``withColumns``, but later filters do not re-evaluate the expressions.

    Spark inlines a projected expression into every predicate that references it, repeating
    expensive work such as text parsing for each condition. Generator output is not inlined.
    """
    struct_col = struct(*(expr.alias(name) for name, expr in columns.items()))
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.select(*passthrough_cols, inline(array(struct_col)))


def create_placeholder_row(spark: SparkSession) -> DataFrame:
    """Return one row with no columns, to preserve an empty group in an aggregation's input."""
    return spark.range(1, numPartitions=1).select()

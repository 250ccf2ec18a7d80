"""A lookup join that handles key skew when the lookup table is too large to broadcast."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, ceil, col, expr

from barwright.plans.sizing import is_small, measure_groups


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    how: str = "left",
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``fact_df`` to ``lookup_df``, which must be unique on ``join_key`` except in semi joins.

    Broadcast the lookup table if it passes the size check; otherwise use :func:`salted_join`.
    """
    if is_small(lookup_df):
        return fact_df.join(broadcast(lookup_df), join_key, how)
    return salted_join(fact_df, lookup_df, join_key, how, sized_like, hint=None)


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    how: str = "left",
    sized_like: DataFrame | None = None,
    hint: str | None = "merge",
) -> DataFrame:
    """Like :func:`lookup_join`, for a table that grows with the facts and should not be broadcast.

    Both sides are shuffled. Fact rows with a skewed key are salted, and the matching lookup row is
    replicated per salt. ``sized_like`` is a cheaper table with the same key frequencies as
    ``fact_df``. Without a ``hint``, Spark may still broadcast a side that turns out to be small.
    """

    def join_with_hint(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
        return left.join(right.hint(hint) if hint else right, list(keys), how)

    if how == "left_semi":
        lookup_df = lookup_df.select(join_key).distinct()
    groups = measure_groups(fact_df if sized_like is None else sized_like, join_key)
    if groups.fit:
        return join_with_hint(fact_df, lookup_df, join_key)

    salt_counts = groups.oversized.select(
        col(join_key).alias("_frequent"),
        ceil(col("estimated_rows") / groups.block_rows).alias("_copies"),
    )

    def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        joined = df.join(
            salt_counts, col(join_key).eqNullSafe(col("_frequent")), "left"
        )
        return joined.withColumn("_salt", expr(salt_sql)).drop("_frequent", "_copies")

    # Salting by input partition ID separates even identical rows and is stable across task retries.
    left = add_salt(fact_df, "pmod(spark_partition_id(), coalesce(_copies, 1L))")
    right = add_salt(lookup_df, "explode(sequence(0L, coalesce(_copies, 1L) - 1))")
    return join_with_hint(left, right, join_key, "_salt").drop("_salt")

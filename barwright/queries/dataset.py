"""Helpers for datasets, which store each input table as ``<name>.parquet`` in one folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

from barwright.operators.prices import trim_history
from barwright.plans.rows import create_placeholder_row
from barwright.plans.scratch import create_scratch_folder
from barwright.sources.schemas import SCHEMAS

# Logical date on which the queries read the feed. Bars for this date are still incomplete.
RUN_DATE = date(2017, 12, 28)


def path(folder: str, table_name: str) -> str:
    return f"{folder}/{table_name}.parquet"


def table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(path(folder, table_name))


def load_all_prices(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "prices")


def load_trimmed_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Load prices from the cutoff date onward, the range considered reliable for strategies."""
    return trim_history(load_all_prices(spark, folder))


def load_bars_and_universe(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return table(spark, folder, "provider_bars"), table(spark, folder, "universe")


def create_target_paths(spark: SparkSession, *names: str) -> list[str]:
    """Create a scratch folder and return an unused path in it for each name."""
    folder = create_scratch_folder(spark, "job")
    return [f"{folder}/{name}" for name in names]


def row_counts_to_df(spark: SparkSession, row_counts: dict[str, int]) -> DataFrame:
    """Convert a job's row counts per target to a DataFrame."""
    count_structs = (
        struct(
            lit(target.rsplit("/", 1)[-1]).alias("table_name"),
            lit(row_count).cast("long").alias("row_count"),
        )
        for target, row_count in row_counts.items()
    )
    return create_placeholder_row(spark).select(inline(array(*count_structs)))

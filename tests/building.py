"""Helpers for building small test inputs."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from barwright.plans.sizing import MAX_GROUP_ROWS_SETTING
from barwright.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "array<string>": pa.list_(pa.string()),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def day(number: int) -> date:
    return date(2015, 1, 1) + timedelta(days=number)


def timestamp_at_hour(number: float) -> datetime:
    return datetime(2015, 1, 1, tzinfo=UTC) + timedelta(hours=number)


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    fields = dict(column.split() for column in schema.split(","))
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[type_name]) for name, type_name in fields.items()
    )
    return pa.Table.from_pylist([dict(zip(fields, row)) for row in rows], arrow_schema)


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_price_rows(
    volume: int = 1_000_000, **closes: Sequence[float | None]
) -> list[tuple]:
    """Build bars with equal OHLC prices on consecutive days for each ticker in ``closes``."""
    bars = [
        (
            day(day_offset),
            ticker,
            close,
            close,
            close,
            close,
            volume,
            close and close * volume,
        )
        for ticker, series in closes.items()
        for day_offset, close in enumerate(series)
    ]
    return [(line_number, *bar) for line_number, bar in enumerate(bars)]


def prices(
    spark: SparkSession, volume: int = 1_000_000, **closes: Sequence
) -> DataFrame:
    return make_df(spark, SCHEMAS["prices"], make_price_rows(volume, **closes))


def make_delivery(
    bar_id: int, fetch_hour: float, ticker: str | None, day_offset: int, close: object
) -> tuple:
    """Build a provider bar with equal OHLC prices for ``day_offset``, fetched at ``fetch_hour``."""
    return (
        bar_id,
        timestamp_at_hour(fetch_hour),
        ticker,
        str(day(day_offset)),
        *[str(close)] * 5,
        "1000000",
    )


def values(df: DataFrame, *columns: str, by: Sequence[str] = ()) -> list:
    """Collect one column as scalars or several as tuples, sorted by ``by`` or else ``columns``."""
    rows = df.select(*columns, *by).collect()
    rows.sort(
        key=lambda row: [
            (value is not None, value) for value in row[-len(by or columns) :]
        ]
    )
    return [row[0] if len(columns) == 1 else tuple(row[: len(columns)]) for row in rows]


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    original_value = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if original_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, original_value)


def override_skew_threshold(spark: SparkSession, max_rows: int):
    """Temporarily treat groups with more than ``max_rows`` rows as skewed."""
    return setting(spark, MAX_GROUP_ROWS_SETTING, max_rows)


@contextmanager
def shared_folder(spark: SparkSession, folder: object) -> Iterator[None]:
    """Redirect scratch tables to ``folder``. On a cluster this is set before the session starts."""
    with (
        setting(spark, "spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false"),
        setting(spark, "spark.checkpoint.dir", folder),
    ):
        yield

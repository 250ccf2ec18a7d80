"""Exchange prices with other systems: lossless, sorted CSV export and validated CSV import."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, lit, nanvl
from pyspark.sql.types import StructType

from barwright.plans.scratch import materialize, scratch_scope
from barwright.sources.csv_files import find_quote_errors
from barwright.sources.positions import with_file_positions
from barwright.sources.schemas import PRICE_COLUMNS, SCHEMAS, parse_price_text
from barwright.sources.storage import Location, Path
from barwright.sources.tables import (
    Output,
    Source,
    check_targets,
    publish,
    read_table_with_line_ids,
    read_table,
    require_sources,
)


def read_prices(
    spark: SparkSession, source: Source, date_format: str | None = None
) -> DataFrame:
    """Read all rows of a price table or CSV with a ``line_id``; unparseable values become null."""
    raw_df = read_table_with_line_ids(spark, source, PRICE_COLUMNS, date_format)
    return parse_price_text(raw_df.select("line_id", *PRICE_COLUMNS))


def export_prices(
    spark: SparkSession, source: Source, target: Path, *, date_format: str | None = None
) -> dict[str, int]:
    """Write prices to a CSV folder sorted by (date, ticker), overwriting any previous export.

    Values are written as stored, except that NaN becomes an empty cell.
    """
    if not Location(spark, target).path.rstrip("/").endswith(".csv"):
        raise ValueError(f"the name of an export must end in .csv: {target}")
    check_targets(spark, [target], [source], replace=True)
    prices = read_prices(spark, source, date_format)
    double_cols = [name for name, dtype in prices.dtypes if dtype == "double"]
    export_df = prices.withColumns(
        {name: nanvl(name, lit(None)) for name in double_cols}
    )
    sort_keys = [asc_nulls_last(name) for name in ("date", "ticker", "line_id")]
    return publish([Output(export_df, target, sort_keys)], replace=True)


def import_prices(spark: SparkSession, source: Path) -> DataFrame:
    """Read exported prices by column name, adding each row's ``position`` in the export."""
    schema = StructType.fromDDL(SCHEMAS["prices"])
    raw_df = read_table(spark, source, schema.names)
    typed_cols = (col(field.name).try_cast(field.dataType) for field in schema)
    return with_file_positions(raw_df, "position").select("position", *typed_cols)


@scratch_scope()
def check_quotes(spark: SparkSession, source: Path, target: Path) -> dict[str, int]:
    """Report CSV lines whose quoting would cause data loss, overwriting any previous report."""
    check_targets(spark, [target], [source], replace=True)
    require_sources(spark, [source])
    quote_errors = materialize(find_quote_errors(spark, source))
    return publish([Output(quote_errors, target, ["file", "line"])], replace=True)

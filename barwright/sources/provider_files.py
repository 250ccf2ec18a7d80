"""Parse bars from landed provider files, using each file's own header.

Each file is one row whose ``body`` is unquoted comma-separated text. Its header is resolved to
column indices once, before its lines are exploded, so parsing needs no shuffle or Python UDF.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_remove,
    broadcast,
    coalesce,
    col,
    concat_ws,
    exists,
    expr,
    get,
    inline,
    isnotnull,
    lit,
    nullif,
    posexplode,
    regexp_replace,
    replace,
    row_number,
    size,
    split,
    struct,
    transform,
    translate,
    url_decode,
    when,
)

from barwright.functions.parsing import (
    ISO_DATES,
    normalize_ticker,
    normalize_string,
    parse_date,
    parse_number,
)
from barwright.plans.rows import with_columns_evaluated_once
from barwright.sources.schemas import BAR_FIELDS
from barwright.sources.storage import Location, Path

# Maps each numeric output column to the provider's normalized header name.
PROVIDER_FIELDS = {
    "open": "open",
    "high": "high",
    "low": "low",
    "close": "close",
    "adjusted_close": "adj_close",
    "volume": "volume",
}
REQUIRED_FIELDS = ("date", *BAR_FIELDS)


def scan_landed_files(spark: SparkSession, folder: Path) -> DataFrame:
    """Read a folder of ``<ticker>.csv`` files as rows of ``file_id``, ``ticker`` and ``body``.

    File ids follow relative path order, regardless of the folder's location. The ids are broadcast,
    one row per file, comparable to the file listing Spark already holds to plan the scan.
    """
    location = Location(spark, folder)
    if not location.exists():
        raise FileNotFoundError(f"no landed files at {location.path}")
    path = col("_metadata.file_path").alias("path")
    listing = spark.read.load(
        location.path, "binaryFile", recursiveFileLookup=True
    ).select(path)
    file_ids = listing.withColumn(
        "file_id", row_number().over(Window.orderBy(_decode_file_name("path")))
    )
    files = spark.read.text(location.path, wholetext=True, recursiveFileLookup=True)
    ticker = regexp_replace(
        _decode_file_name("_metadata.file_name"), r"(?i)\.csv(\.gz)?$", ""
    )
    return (
        files.select(path, ticker.alias("ticker"), col("value").alias("body"))
        .join(broadcast(file_ids), "path", "left")
        .select(col("file_id").cast("long"), "ticker", "body")
    )


def flat_bars(files: DataFrame, date_formats: Sequence[str] = ISO_DATES) -> DataFrame:
    """Parse single-ticker files into one row per data line; missing or invalid cells are null."""
    header = col("header")
    indices = {
        name: _column_index(header, label) for name, label in PROVIDER_FIELDS.items()
    }
    indices["date"] = _date_column_index(header)
    layouts = _with_header(files).select(
        "file_id",
        "lines",
        normalize_ticker().alias("ticker"),
        *(index.alias(name) for name, index in indices.items()),
    )
    return _parse_cells(_explode_data_lines(layouts, header_lines=1), date_formats)


def wide_bars(files: DataFrame, date_formats: Sequence[str] = ISO_DATES) -> DataFrame:
    """Parse multi-ticker files into one typed row per requested ticker and data line.

    Two header lines give each column's ticker and field, in either order. Requested tickers that
    appear in neither line produce no rows.
    """
    headers = {
        "top": _split_cells(get("lines", 0)),
        "bottom": _split_cells(get("lines", 1)),
    }
    files = with_columns_evaluated_once(_with_lines(files), headers)
    files = with_columns_evaluated_once(
        files, {f"{line}_names": _normalize_column_names(line) for line in headers}
    )

    def mask_fields(ticker: Column, tickers_col: str, fields_col: str) -> Column:
        """Return the field names at the ticker's column positions, and null elsewhere."""
        return transform(
            tickers_col,
            lambda header_ticker, i: when(
                (i > 0) & (header_ticker == ticker),
                coalesce(get(fields_col, i), lit("")),
            ),
        )

    def resolve_fields(ticker: Column) -> Column:
        top_matches = mask_fields(ticker, "top", "bottom_names")
        fields = when(exists(top_matches, isnotnull), top_matches)
        fields = fields.otherwise(mask_fields(ticker, "bottom", "top_names"))
        return struct(ticker.alias("ticker"), fields.alias("fields"))

    def build_layout(entry: Column) -> Column:
        fields = entry["fields"]
        indices = (
            _column_index(fields, label).alias(name)
            for name, label in PROVIDER_FIELDS.items()
        )
        return struct(entry["ticker"].alias("ticker"), lit(0).alias("date"), *indices)

    requested = transform(array_distinct("tickers"), resolve_fields)
    matched = F.filter(requested, lambda entry: exists(entry["fields"], isnotnull))
    layouts = files.select(
        "file_id", "lines", transform(matched, build_layout).alias("layouts")
    )
    lines = _explode_data_lines(layouts, header_lines=2)
    per_ticker = lines.select("file_id", "line_no", "cells", inline("layouts"))
    return _parse_cells(per_ticker, date_formats)


def check_required_columns(files: DataFrame) -> DataFrame:
    """Return the validation status and missing required columns of each single-ticker file."""
    header = col("header")
    indices = {"date": _date_column_index(header)} | {
        name: _column_index(header, name) for name in BAR_FIELDS
    }
    missing = concat_ws(
        ", ", *(when(indices[name].isNull(), name) for name in REQUIRED_FIELDS)
    )
    checked = _with_header(files).withColumns(
        {"missing_columns": nullif(missing, lit("")), "line_count": size("lines")}
    )
    status = (
        when(col("line_count") == 0, "empty")
        .when(col("missing_columns").isNotNull(), "missing_columns")
        .when(col("line_count") == 1, "no_rows")
        .otherwise("ok")
    )
    return checked.select(
        "file_id",
        normalize_ticker().alias("ticker"),
        status.alias("status"),
        "missing_columns",
        expr("greatest(line_count - 1L, 0)").alias("data_lines"),
    )


def _split_cells(line: Column | str) -> Column:
    return split(line, ",")


def _normalize_column_names(names: Column | str) -> Column:
    return transform(names, lambda name: translate(normalize_string(name), " ", "_"))


def _column_index(names: Column, label: str) -> Column:
    """Return the zero-based index of the first column named ``label``, or null if there is none."""
    return (nullif(array_position(names, label), lit(0)) - 1).cast("int")


def _date_column_index(names: Column) -> Column:
    return coalesce(_column_index(names, "date"), _column_index(names, "index"))


def _with_lines(files: DataFrame) -> DataFrame:
    lines = array_remove(split(coalesce("body", lit("")), r"\r?\n"), "")
    return with_columns_evaluated_once(files, {"lines": lines})


def _with_header(files: DataFrame) -> DataFrame:
    return with_columns_evaluated_once(
        _with_lines(files),
        {"header": _normalize_column_names(_split_cells(get("lines", 0)))},
    )


def _explode_data_lines(files: DataFrame, header_lines: int) -> DataFrame:
    """Explode files into one row per non-header line, adding ``line_no`` and ``cells``."""
    return (
        files.select("*", posexplode("lines").alias("at", "line"))
        .where(col("at") >= header_lines)
        .withColumn("line_no", (col("at") - (header_lines - 1)).cast("long"))
        .withColumn("cells", _split_cells("line"))
    )


def _parse_cells(lines: DataFrame, date_formats: Sequence[str]) -> DataFrame:
    """Replace the cell index in each field's column with that cell's parsed value."""
    raw_values = {name: get("cells", col(name)) for name in ("date", *PROVIDER_FIELDS)}
    return lines.withColumns(raw_values).select(
        "file_id",
        "line_no",
        parse_date("date", date_formats).alias("date"),
        "ticker",
        *(parse_number(name).alias(name) for name in PROVIDER_FIELDS),
    )


def _decode_file_name(col_name: str) -> Column:
    """Decode a percent-encoded file name, preserving literal plus signs."""
    return url_decode(replace(col_name, lit("+"), lit("%2B")))

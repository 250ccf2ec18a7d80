"""Parse untrusted columns into typed values. Malformed values become null instead of raising."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    lower,
    regexp_replace,
    rint,
    substring_index,
    trim,
    upper,
    when,
)
from pyspark.sql.types import (
    DateType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from barwright.functions.numeric import finite_or_null

# Strings parsed as true, after trimming and lowercasing.
TRUE_VALUES = ("true", "1", "yes")

ISO_DATES = ("YYYY-MM-DD",)

_DATE_FIELDS = ("YYYY", "MM", "DD")
_DATE_FORMAT = re.compile("[-/. ]?".join(["(YYYY|MM|DD)"] * 3))

# Spark's casts alone would also accept "2017-03", "12.5d", "0x1p3" and "inf".
_DECIMAL_CHARACTERS = r"^[0-9.eE +-]++\z"
_NUMBER_LIMIT = "1e18"


def parse_date(name: str, formats: Sequence[str] = ISO_DATES) -> Column:
    """Parse using the first of ``formats`` that yields a valid date, ignoring surrounding spaces.

    A format contains ``YYYY``, ``MM`` and ``DD`` (case-insensitive) in any order, optionally
    separated by a dash, slash, dot or space. Any other format raises ``ValueError``.
    """
    if not formats:
        raise ValueError("give at least one date format")
    return coalesce(*(_parse_date_with_format(name, fmt.upper()) for fmt in formats))


def parse_number(name: str) -> Column:
    """Parse an ASCII decimal of magnitude below 1e18, with optional sign, exponent and padding."""
    value = f"try_cast(`{name}` as double)"
    is_valid = (
        f"abs({value}) < {_NUMBER_LIMIT} and `{name}` rlike r'{_DECIMAL_CHARACTERS}'"
    )
    return expr(f"if({is_valid}, {value}, null)")


def normalize_string(text: Column) -> Column:
    """Lowercase the text and strip leading and trailing whitespace."""
    return lower(regexp_replace(text, r"(?U)^\s+|\s+$", ""))


def parse_boolean(name: str) -> Column:
    """Return true for values in ``TRUE_VALUES`` and false for anything else, including null."""
    return coalesce(
        normalize_string(col(name).cast("string")).isin(*TRUE_VALUES), lit(False)
    )


def normalize_ticker(name: str = "ticker") -> Column:
    """Uppercase the ticker. Whitespace is preserved so that audits can detect it."""
    return upper(name)


def as_date(
    table: DataFrame, name: str = "date", formats: Sequence[str] = ISO_DATES
) -> Column:
    """Convert a column of any type to date. Typed dates skip parsing to allow predicate pushdown."""
    dtype = table.schema[name].dataType
    if isinstance(dtype, DateType | TimestampType | TimestampNTZType):
        return col(name).cast("date")
    return (
        parse_date(name, formats)
        if isinstance(dtype, StringType)
        else lit(None).cast("date")
    )


def as_number(table: DataFrame, name: str) -> Column:
    """Convert a string, numeric or boolean column to a finite double."""
    if isinstance(table.schema[name].dataType, StringType):
        return parse_number(name)
    return finite_or_null(f"`{name}`")


def as_count(table: DataFrame, name: str) -> Column:
    """Convert a string or numeric column to bigint, rounding half to even."""
    if isinstance(table.schema[name].dataType, IntegralType):
        return col(name).cast("long")
    return rint(as_number(table, name)).try_cast("long")


def extract_market_suffix(ticker: str = "ticker") -> Column:
    """Return the market suffix after a ticker's last dot, or an empty string if it has no dot."""
    suffix = upper(trim(substring_index(ticker, ".", -1)))
    return when(col(ticker).contains("."), suffix).otherwise("")


def _parse_date_with_format(name: str, fmt: str) -> Column:
    match = _DATE_FORMAT.fullmatch(fmt)
    if not match or set(match.groups()) != set(_DATE_FIELDS):
        raise ValueError(f"date format {fmt!r} must hold YYYY, MM and DD once each")
    pattern = re.sub("[MD]", "[0-9]", re.escape(fmt)).replace(
        "YYYY", "(?!0000)[0-9]{4}"
    )
    iso_date = column = f"`{name}`"
    if fmt not in ISO_DATES:
        parts = (
            f"substr(trim({column}), {fmt.index(f) + 1}, {len(f)})"
            for f in _DATE_FIELDS
        )
        iso_date = f"concat_ws('-', {', '.join(parts)})"
    return expr(
        rf"if({column} rlike r'^ *+{pattern} *+\z', try_cast({iso_date} as date), null)"
    )

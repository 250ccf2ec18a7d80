"""Read and write CSV with a header, so that a stray quote never corrupts subsequent lines.

By default each line is one record, so files are splittable and a stray quote affects at most the
rest of its own line. Multiline records are opt-in, and such sources are validated before reading.
"""

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat,
    concat_ws,
    expr,
    isnull,
    lead,
    lit,
    regexp_count,
    repeat,
    struct,
    when,
)

from barwright.sources.positions import with_file_positions
from barwright.sources.storage import Location, Path

# RFC 4180 quoting. Leading and trailing whitespace is preserved, and an empty cell is null.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Empty marker file indicating that values in the folder's CSV files contain line breaks.
MULTILINE_MARKER = "_MULTILINE"

_QUOTED_TEXT = '(?:[^"]++|"")*+'
_CELL = f'(?>"{_QUOTED_TEXT}"|[^",]*+)'
_RECORD = rf"\A{_CELL}(?:,{_CELL})*+\z"


@dataclass(frozen=True)
class MultilineCsv(os.PathLike):
    """A path to CSV whose quoted values may contain line breaks. Valid as a source for any job."""

    path: Path

    def __fspath__(self) -> str:
        return os.fspath(self.path)


def read_csv(spark: SparkSession, source: Path) -> DataFrame:
    """Read a CSV file, or a folder of files with the same header, as string columns.

    For multiline sources, malformed quoting raises a ``ValueError`` with the file and line number.
    """
    multiline = _is_multiline(spark, source)
    if multiline and (
        error := find_quote_errors(spark, source).orderBy("file").first()
    ):
        raise ValueError(
            f"{error.fault.replace('_', ' ')} in {error.file}, line {error.line}"
        )
    reader = spark.read.options(**CSV_DIALECT)
    return reader.csv(os.fspath(source), enforceSchema=False, multiLine=multiline)


def write_csv(df: DataFrame, target: Path, mode: str) -> None:
    """Write a CSV folder that round-trips through :func:`read_csv`, including line breaks."""
    string_cols = (col(f"`{name}`") for name, dtype in df.dtypes if dtype == "string")
    has_newline = concat_ws("", *string_cols).rlike(r"[\r\n]")
    observation = Observation()
    writer = df.observe(
        observation, bool_or(has_newline).alias("multiline")
    ).write.mode(mode)
    # Defer _SUCCESS so the output is not marked complete before any multiline marker is written.
    writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    writer.options(**CSV_DIALECT).csv(os.fspath(target), emptyValue="")
    folder = Location(df.sparkSession, target)
    if observation.get["multiline"]:
        folder.child(MULTILINE_MARKER).create(b"")
    folder.child("_SUCCESS").create(b"")


def find_quote_errors(spark: SparkSession, source: Path) -> DataFrame:
    """Return the ``file``, 1-based ``line`` and ``fault`` of each record with malformed quoting.

    ``fault`` is ``unclosed_quote`` or ``stray_quote``. In multiline sources, parsing is unreliable
    after a file's first error, so only that error is reported, at the first line of its record.
    """
    lines = spark.read.text(os.fspath(source)).withColumn(
        "file", col("_metadata.file_path")
    )
    quoted = with_file_positions(lines, "line", per_file=True).where(
        col("value").contains('"')
    )
    quoted = quoted.withColumn("toggles", regexp_count("value", lit('"')) % 2)
    if _is_multiline(spark, source):
        return _find_first_quote_errors(quoted)
    is_unclosed = _is_valid_record(concat("value", lit('"')))
    return quoted.where(~_is_valid_record(col("value"))).select(
        "file", "line", _quote_error_type(is_unclosed)
    )


def _find_first_quote_errors(quoted: DataFrame) -> DataFrame:
    """Find the first quoting error in each file by tracking quote state across lines.

    Partitioning by file is acceptable because a single task must parse each multiline file anyway.
    A line is valid if it forms a record after adding the quotes opened or closed on other lines.
    """

    def is_valid_line(starts_in_quotes: int) -> Column:
        closing_quote = repeat(lit('"'), (col("toggles") + starts_in_quotes) % 2)
        return _is_valid_record(
            concat(lit('"' * starts_in_quotes), "value", closing_quote)
        )

    window = Window.partitionBy("file").orderBy("line")
    ends_in_quotes = F.sum("toggles").over(window) % 2
    return (
        quoted.select(
            "file",
            "line",
            "toggles",
            array(is_valid_line(0), is_valid_line(1)).alias("sound"),
        )
        .withColumn("inside", (ends_in_quotes + col("toggles")) % 2 == 1)
        .withColumn(
            "left_open", (ends_in_quotes == 1) & isnull(lead("line").over(window))
        )
        .withColumn("start", F.max(when(~col("inside"), col("line"))).over(window))
        .withColumn("sound", expr("sound[int(inside)]"))
        .where("left_open or not sound")
        .groupBy("file")
        .agg(
            F.min(
                struct("line", "start", _quote_error_type(expr("inside or sound")))
            ).alias("first")
        )
        .selectExpr("file", "first.start as line", "first.fault")
    )


def _is_valid_record(text: Column) -> Column:
    return text.rlike(_RECORD)


def _quote_error_type(is_unclosed: Column) -> Column:
    return when(is_unclosed, "unclosed_quote").otherwise("stray_quote").alias("fault")


def _is_multiline(spark: SparkSession, source: Path) -> bool:
    marker = Location(spark, source).folder().child(MULTILINE_MARKER)
    return isinstance(source, MultilineCsv) or marker.exists()

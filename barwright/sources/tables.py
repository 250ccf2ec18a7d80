"""Read job inputs by column name and publish job outputs."""

import os
from collections.abc import Iterable, Sequence
from functools import partial
from itertools import combinations, product
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from barwright.functions.parsing import parse_date
from barwright.plans.ordering import sort_globally
from barwright.plans.scratch import run_concurrently
from barwright.sources.csv_files import read_csv, write_csv
from barwright.sources.positions import with_file_positions
from barwright.sources.storage import Location, Path

Source = Path | DataFrame

_PARQUET_MAGIC = b"PAR1"


class Output(NamedTuple):
    """Rows to publish at ``target``, sorted within and across files if ``order`` is given."""

    rows: DataFrame
    target: Path
    order: Sequence[Column | str] = ()


def require_columns(
    df: DataFrame, required: Iterable[str], name: str = "input"
) -> DataFrame:
    """Return ``df``, or raise a ``ValueError`` listing all missing required columns."""
    missing = [column for column in required if column not in df.columns]
    if missing:
        raise ValueError(f"{name} lacks required columns: {', '.join(missing)}")
    return df


def require_sources(spark: SparkSession, sources: Iterable[Source | None]) -> None:
    """Raise a ``FileNotFoundError`` listing all paths in ``sources`` that do not exist."""
    paths = (Location(spark, source) for source in sources if isinstance(source, Path))
    missing = [path.path for path in paths if not path.exists()]
    if missing:
        raise FileNotFoundError(f"no table at {', '.join(missing)}")


def read_table(
    spark: SparkSession,
    source: Source,
    required: Iterable[str] = (),
    date_format: str | None = None,
) -> DataFrame:
    """Read a Parquet table, or CSV with a header as string columns, and check required columns.

    All files in a CSV folder must have the same header; a mismatch fails the read rather than
    misaligning columns. Each line is one record, except in our own exports or a ``MultilineCsv``.
    If given, ``date_format`` (e.g. ``DD/MM/YYYY``) is used to parse a string ``date`` column.
    """
    if isinstance(source, DataFrame):
        df = require_columns(source, required)
    else:
        df = require_columns(_read_source(spark, source), required, os.fspath(source))
    if date_format and ("date", "string") in df.dtypes:
        return df.withColumn("date", parse_date("date", [date_format]))
    return df


def read_table_with_line_ids(
    spark: SparkSession,
    source: Source,
    required: Iterable[str],
    date_format: str | None = None,
) -> DataFrame:
    """Like :func:`read_table`, with a ``line_id`` to break ties between rows with the same date.

    A missing ``line_id`` falls back to ``bar_id``, then, for file sources, to the row's position.
    """
    df = read_table(spark, source, required, date_format)
    if "line_id" in df.columns:
        return df
    if "bar_id" in df.columns:
        return df.selectExpr("bar_id as line_id", "*")
    return df if isinstance(source, DataFrame) else with_file_positions(df, "line_id")


def is_write_complete(spark: SparkSession, target: Path) -> bool:
    """Return whether ``target`` has a ``_SUCCESS`` marker from a completed write."""
    return Location(spark, target).child("_SUCCESS").exists()


def check_targets(
    spark: SparkSession,
    targets: Iterable[Path],
    sources: Sequence[Source],
    replace: bool = False,
) -> None:
    """Validate target paths before any work starts, to prevent data loss.

    Targets must not overlap each other or a source. Without ``replace``, no target may exist; with
    it, an existing target must contain only the part files of a previous write.
    """
    outputs = [Location(spark, target) for target in targets]
    existing = [output for output in outputs if output.exists()]
    paths = [source for source in sources if isinstance(source, Path)]
    if existing and replace:
        paths += _one_file_per_folder(
            source for source in sources if isinstance(source, DataFrame)
        )
    inputs = [Location(spark, path) for path in paths]
    for location, other in (*combinations(outputs, 2), *product(outputs, inputs)):
        if location.overlaps(other):
            raise ValueError(f"target {location.path} overlaps {other.path}")
    if replace:
        existing = [
            output for output in existing if not _contains_only_part_files(output)
        ]
    if existing:
        reason = (
            "hold files that are not earlier output" if replace else "already exist"
        )
        raise FileExistsError(
            f"targets {reason}: {', '.join(output.path for output in existing)}"
        )


def write_table(output: Output, replace: bool = False) -> int:
    """Write a Parquet folder, or CSV if the target ends in ``.csv``, and return the row count."""
    df, path = output.rows, os.fspath(output.target)
    if output.order:
        df = sort_globally(df, output.order)
    observation = Observation()
    mode = "overwrite" if replace else "errorifexists"
    df = df.observe(observation, F.count("*").alias("rows"))
    if path.rstrip("/").endswith(".csv"):
        write_csv(df, path, mode)
    else:
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(path, mode)
    return observation.get["rows"]


def publish(outputs: Sequence[Output], replace: bool = False) -> dict[str, int]:
    """Write independent tables concurrently and return the row count for each target."""
    writes = [partial(write_table, output, replace) for output in outputs]
    counts = run_concurrently(outputs[0].rows.sparkSession, writes)
    return {os.fspath(output.target): count for output, count in zip(outputs, counts)}


def _read_source(spark: SparkSession, source: Path) -> DataFrame:
    location = Location(spark, source)
    first_file = next(location.data_files(), None) if location.exists() else None
    if first_file is None:
        raise FileNotFoundError(f"no table at {location.path}")
    if first_file.read(len(_PARQUET_MAGIC)) == _PARQUET_MAGIC:
        return spark.read.parquet(location.path)
    return read_csv(spark, source)


def _one_file_per_folder(dfs: Iterable[DataFrame]) -> Iterable[str]:
    files = (unquote(file) for df in dfs for file in df.inputFiles())
    return {os.path.dirname(file): file for file in files}.values()


def _contains_only_part_files(folder: Location) -> bool:
    return all(name.lstrip(".").startswith(("part-", "_")) for name in folder.names())

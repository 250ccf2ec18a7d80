"""Helpers to materialize or cache intermediate results and run Spark actions concurrently."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from barwright.sources.storage import Location

Materializer = Callable[[DataFrame], DataFrame]
Result = TypeVar("Result")

_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Make a new folder under ``spark.checkpoint.dir``.

    It lasts until the enclosing :func:`scratch_scope` ends, or else until the application does.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.gettempdir()
    folder = Location(spark, root).child(f"barwright-{label}-{uuid.uuid4().hex}")
    folder.make_temporary_folder()
    if scope := _SCOPE.get():
        scope.callback(folder.remove)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this context's scratch folders on exit so they do not accumulate in long runs."""
    with ExitStack() as scope:
        scope.callback(_SCOPE.reset, _SCOPE.set(scope))
        yield


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``df`` to shared storage as Parquet and read it back.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, it also allows
    column pruning and gives Spark accurate size statistics. For the result to outlive the current
    scope, pass a scratch ``folder`` created outside it.
    """
    spark = df.sparkSession
    path = f"{folder or create_scratch_folder(spark, 'rows')}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_split(df: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """Materialize ``df`` in one pass and return the rows matching ``condition`` and the rest.

    The output is partitioned by the condition, so reading one side does not scan the other.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, 'rows')}/table"
    flagged = df.withColumn("meets", condition.eqNullSafe(True).cast("int"))
    flagged.write.partitionBy("meets").parquet(path)
    stored = spark.read.schema(flagged.schema).parquet(path)
    return stored.where("meets = 1").drop("meets"), stored.where("meets = 0").drop(
        "meets"
    )


@contextmanager
def caching() -> Iterator[Materializer]:
    """Yield a function that caches a DataFrame until the context exits."""
    with ExitStack() as stack:

        def persist(df: DataFrame) -> DataFrame:
            stack.callback(df.unpersist)
            return df.persist()

        yield persist


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently to make use of idle cores.

    Waits for all actions to finish before returning or raising the first failure.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        targets = (inheritable_thread_target(spark)(action) for action in actions)
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]

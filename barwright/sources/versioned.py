"""Versioned Parquet tables with atomic partition commits.

Spark writes new rows to a new folder. A small manifest listing the table's folders is then renamed
into place, so a failure at any point leaves either the old version or the new one. The listed files
contain exactly the table's rows. Concurrent writers are not supported.
"""

import copy
import json
import uuid
from collections.abc import Collection
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from barwright.sources.storage import Location, Path

_DEFAULT_PARTITION = "all"


def partition_by_month(date_expr: str = "date") -> str:
    """Build a monthly (``YYYY-MM``) partition expression from a SQL date expression."""
    return f"coalesce(left(string({date_expr}), 7), 'undated')"


def partition_by_ticker(num_buckets: int) -> str:
    """Build a partition expression that hashes tickers into ``num_buckets`` buckets."""
    return f"string(pmod(xxhash64(ticker), {num_buckets}))"


def partition_by_month_and_ticker(num_buckets: int) -> str:
    return f"concat({partition_by_month()}, '.', {partition_by_ticker(num_buckets)})"


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    batch: int = -1
    schema: dict | None = None
    division: str | None = None
    parts: dict[str, list[str]] = field(default_factory=dict)

    def folders(self, parts: Collection[str]) -> list[str]:
        return [folder for part in parts for folder in self.parts.get(part, ())]


class VersionedTable:
    """A snapshot of the table at ``folder``, as of this instance's creation or last commit.

    ``division`` is an optional SQL partition expression, fixed at table creation. With it, reads
    and updates touch only the relevant partitions. A folder that this instance wrote and later
    replaced is deleted one commit later, so that in-flight readers can finish.
    """

    def __init__(self, spark: SparkSession, folder: Path, division: str | None = None):
        self._spark = spark
        self._root = Location(spark, folder)
        self._manifests = self._root.child("manifests")
        self._own: set[str] = set()
        self._manifest = _Manifest(division=division)
        if names := self._manifests.names("*.json"):
            self._manifest = _Manifest(
                **json.loads(self._manifests.child(names[-1]).read())
            )

    def exists(self) -> bool:
        return self._manifest.version > 0

    def has_batch(self, batch: int) -> bool:
        """Return whether a micro-batch is already committed, as can happen after a restart."""
        return batch <= self._manifest.batch

    def parts(self) -> list[str]:
        """Return the sorted names of the stored partitions."""
        return sorted(self._manifest.parts)

    def part(self) -> Column:
        """Return the expression that computes a row's partition name."""
        return expr(self._manifest.division)

    def parts_of(self, rows: DataFrame) -> list[str]:
        """Collect the distinct partitions of ``rows``, bounded by date range and bucket count."""
        return [
            part
            for (part,) in rows.selectExpr(self._manifest.division).distinct().collect()
        ]

    def read(
        self, parts: Collection[str] | None = None, like: DataFrame | None = None
    ) -> DataFrame:
        """Read the given partitions, or all of them by default.

        If the table does not exist and ``like`` is given, return an empty DataFrame of that schema.
        """
        if not self.exists():
            if like is None:
                raise FileNotFoundError(f"no table at {self._root.path}")
            return self._spark.read.schema(like.schema).parquet()
        folders = self._manifest.folders(self.parts() if parts is None else parts)
        reader = self._spark.read.schema(StructType.fromJson(self._manifest.schema))
        return reader.parquet(*(f"{self._root.path}/{folder}" for folder in folders))

    def replace(
        self, rows: DataFrame, parts: Collection[str] | None = None, batch: int = -1
    ) -> None:
        """Overwrite the given partitions, or the whole table, with ``rows``."""
        self.publish(self.draft(rows, parts, batch))

    def append(self, rows: DataFrame, batch: int = -1, dealt: bool = False) -> None:
        self.publish(self.draft(rows, (), batch, dealt))

    def draft(
        self,
        rows: DataFrame,
        parts: Collection[str] | None = None,
        batch: int = -1,
        dealt: bool = False,
    ) -> "VersionedTable":
        """Stage the version :meth:`replace` would produce: written and readable, but uncommitted.

        Set ``dealt`` to skip the shuffle if each task already holds only a few table partitions.
        """
        current = self._manifest
        written = self._write(rows, f"data/{uuid.uuid4().hex}", dealt)
        self._own.update(written.values())
        retained = (
            {}
            if parts is None
            else {part: current.parts[part] for part in current.parts.keys() - parts}
        )
        return self._with(
            version=current.version + 1,
            batch=max(batch, current.batch),
            schema=rows.schema.jsonValue(),
            parts=retained
            | {
                part: [*retained.get(part, ()), folder]
                for part, folder in written.items()
            },
        )

    def trim(
        self, staged: "VersionedTable", parts: Collection[str], schema: StructType
    ) -> "VersionedTable":
        """Restrict the ``staged`` changes to ``parts``, exposing only the columns in ``schema``."""
        manifest = staged._manifest
        retained = self._manifest.parts | {part: manifest.parts[part] for part in parts}
        trimmed = staged._with(schema=schema.jsonValue(), parts=retained)
        self._remove(
            set(manifest.folders(manifest.parts))
            - set(trimmed._manifest.folders(retained))
        )
        return trimmed

    def publish(self, staged: "VersionedTable") -> None:
        """Atomically commit a ``staged`` version, which must be based on the current one."""
        old, new = self._manifest, staged._manifest
        temp_file = self._manifests.child(f"{uuid.uuid4().hex}.draft")
        temp_file.create(json.dumps(asdict(new)).encode())
        temp_file.rename(self._manifests.child(f"{new.version:012d}.json"))
        self._manifest = new
        self._remove(
            self._own.difference(old.folders(old.parts), new.folders(new.parts))
        )

    def unused_folders(self) -> list[str]:
        """List folders not in the current version. Those from earlier runs need manual cleanup."""
        referenced = {
            folder.split("/")[1] for folder in self._manifest.folders(self.parts())
        }
        data_root = self._root.child("data")
        return [
            f"{data_root.path}/{name}"
            for name in data_root.names()
            if name not in referenced
        ]

    def _with(self, **changes: object) -> "VersionedTable":
        updated = copy.copy(self)
        updated._manifest = replace(self._manifest, **changes)
        return updated

    def _remove(self, folders: set[str]) -> None:
        """Delete ``folders``, skipping any that this instance did not write."""
        for folder in folders & self._own:
            self._own.remove(folder)
            self._root.child(folder).remove()

    def _write(self, rows: DataFrame, folder: str, dealt: bool) -> dict[str, str]:
        """Write ``rows`` under ``folder`` and return a mapping of partition name to folder."""
        target = self._root.child(folder)
        partition_expr = self._manifest.division
        if partition_expr is None:
            rows.write.parquet(target.path)
            return {_DEFAULT_PARTITION: folder}
        df = rows.withColumn("part", self.part())
        if not dealt:
            # Rebalance to coalesce small partitions into few files and split large ones over tasks.
            df = df.hint("rebalance", "part")
        df.write.partitionBy("part").parquet(target.path)
        return {
            name.removeprefix("part="): f"{folder}/{name}"
            for name in target.names("part=*")
        }

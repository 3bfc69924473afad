"""Incrementally loaded Parquet tables with atomic, idempotent commits.

Each load writes its changes to a new partition of each table, then writes an empty commit marker.
Readers only see partitions that have a marker, so a job can safely stop at any point.

A store supports one writer at a time. Nothing is ever deleted; `compact` returns the paths that
are safe to remove.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedsift.operators.joins import LookupTable
from feedsift.sources.files import Folder

_BUCKET_COLUMN = "_bucket"
_N_BUCKETS = 32

# Name prefix for a load that holds a full compacted table. It is URL-encoded in all other load names.
_COMPACTED_MARKER = "+"


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema, and `fold` function, which merges all versions of a key into one row.

    `fold` must be commutative and associative. Without it, the table is append-only.
    If `bucket_by` is set, each load is also partitioned by a hash of that column.
    """

    name: str
    schema: str
    fold: Callable[[DataFrame], DataFrame] | None = None
    bucket_by: str | None = None

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.bucket_by), F.lit(_N_BUCKETS)).cast("int")


class TableStore:
    """The tables stored under `path`, as of the last committed load."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        if Folder(spark, path).has("manifests"):
            raise ValueError(
                f"{path} was written in an older layout; load its data into a new folder."
            )
        self._spark = spark
        self._path = path
        self._markers = Folder(spark, f"{path}/commits")
        # Markers are named `<partition>.<load name>`; the partition starts with the load's sequence number.
        self._loads: dict[str, str] = dict(
            marker.split(".", 1) for marker in self._markers.names("[0-9]*")
        )

    @property
    def loads(self) -> list[str]:
        """The names of the committed loads, oldest first."""
        return list(map(unquote, self._loads.values()))

    @property
    def n_loads(self) -> int:
        return len(self._loads)

    def read(self, table: TableSpec, among: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later loads.

        If `among` is given, return only the rows whose `bucket_by` value appears in it. Other buckets
        are pruned, and non-matching rows are filtered out at the scan, before any shuffle or merge.
        """
        paths = [self._folder(table, partition) for partition in self._in_force(table)]
        if not paths:
            return self._spark.createDataFrame([], table.schema).limit(0)
        reader = self._spark.read.schema(
            f"{table.schema}, {_BUCKET_COLUMN} int"
        ).option("basePath", self._folder(table))
        df = reader.parquet(*paths)
        columns = StructType.fromDDL(table.schema).names
        if among is not None:
            keys = LookupTable(among.select(table.bucket_by).distinct())
            buckets = keys.rows.agg(F.collect_set(table.bucket())).first()[0]
            df = keys.matching(
                df.filter(F.col(_BUCKET_COLUMN).isin(buckets)), table.bucket_by
            )
        df = df.select(columns)
        return table.fold(df).select(columns) if table.fold and len(paths) > 1 else df

    def commit(
        self, load_name: str, get_changes: Callable[[], dict[TableSpec, DataFrame]]
    ) -> bool:
        """Commit a load's changes (at most one row per key and table), unless it is already committed.

        Returns whether anything was committed; `get_changes` may return no tables to skip the load.
        """
        encoded_name = quote(load_name, safe="")
        if encoded_name in self._loads.values() or not (changes := get_changes()):
            return False
        self._commit(encoded_name, changes)
        return True

    def compact(self, *tables: TableSpec) -> list[str]:
        """Rewrite each table as a single merged load that supersedes all earlier loads.

        Run this between jobs. Returns the obsolete paths, including those of interrupted loads,
        which can be deleted once no earlier snapshot is in use.
        """
        obsolete_paths = []
        for table in tables:
            obsolete_paths += [
                self._folder(table, partition)
                for partition in sorted(self._partitions(table))
            ]
            self._commit(_COMPACTED_MARKER + table.name, {table: self.read(table)})
        return obsolete_paths

    def _folder(self, table: TableSpec, partition: str | None = None) -> str:
        return f"{self._path}/tables/{table.name}" + (
            f"/_load={partition}" if partition else ""
        )

    def _partitions(self, table: TableSpec) -> set[str]:
        return {
            name.removeprefix("_load=")
            for name in Folder(self._spark, self._folder(table)).names("_load=*")
        }

    def _in_force(self, table: TableSpec) -> list[str]:
        start = max(
            (
                i
                for i, name in enumerate(self._loads.values())
                if name == _COMPACTED_MARKER + table.name
            ),
            default=0,
        )
        return sorted(self._partitions(table).intersection(list(self._loads)[start:]))

    def _commit(self, load_name: str, changes: dict[TableSpec, DataFrame]) -> None:
        version = f"{self.n_loads:012d}"
        partition = f"{version}-{uuid.uuid4().hex}"
        for table, df in changes.items():
            df = df.to(StructType.fromDDL(table.schema))
            partition_col = None
            if table.bucket_by:
                # Rebalancing keeps the file count per bucket low while still splitting a bucket with a hot key.
                df = df.withColumn(_BUCKET_COLUMN, table.bucket()).hint(
                    "rebalance", _BUCKET_COLUMN
                )
                partition_col = _BUCKET_COLUMN
            df.write.parquet(self._folder(table, partition), partitionBy=partition_col)
        if self._markers.names(f"{version}-*"):
            raise FileExistsError(
                f"Another job has written to {self._path} in the meantime."
            )
        self._markers.publish_text(f"{partition}.{load_name}", "")
        self._loads[partition] = load_name

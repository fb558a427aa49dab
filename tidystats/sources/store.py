"""A table in versions: loads are appended, merged and compacted, and readers always see one whole version.

Rows lie under ``data/load=<id>/<partition>=<value>``. A version is a manifest: one small
file naming the partitions of the loads that belong to it. New rows are written
first, then the manifest; the version exists once its file does. So a run stopped
at any point leaves the last version as it was, and what it wrote is not part of
any. A change rewrites only the partitions it touches; the others stay in place
and are named again. Earlier versions stay readable. Their files are for the
owner of the store to remove, when nobody reads them any more.
"""

from __future__ import annotations

import uuid
from itertools import accumulate

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MANIFEST = T.StructType([T.StructField("key", T.StringType()), T.StructField("load", T.StringType()),
                          T.StructField("version", T.IntegerType())])
#: Size that files are merged to.
FILE_BYTES = 128 << 20


class ConcurrentChange(RuntimeError):
    """Raised when another run has changed the store since a change to it began."""


class VersionedStore:
    """Rows with ``schema`` at ``path``, partitioned by the column ``partition``, which is never NULL."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, partition: str = "table_code"):
        self.spark, self.path, self.schema, self.partition = spark, path.rstrip("/"), schema, partition

    def _manifests(self) -> DataFrame:
        try:
            return self.spark.read.schema(_MANIFEST).parquet(f"{self.path}/versions")
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], _MANIFEST)

    def version(self) -> int:
        """The newest version; 0 before the first."""
        return self._manifests().agg(F.max("version")).first()[0] or 0

    def _parts(self, version: int) -> set[tuple[str, str]]:
        """The partitions of a version and the loads they come from: a few words for each, never rows."""
        return {(row["key"], row["load"]) for row in self._manifests().where(F.col("version") == version).collect()}

    def _read(self, parts: set[tuple[str, str]]) -> DataFrame:
        """Rows of some partitions of some loads; the others are pruned before the scan."""
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(T.StructType([*self.schema, T.StructField("load", T.StringType())])).parquet(f"{self.path}/data")
        named = F.concat("load", F.lit("/"), F.col(self.partition)).isin([f"{load}/{key}" for key, load in parts])
        return rows.where(named).select(*self.schema.names, F.col("_metadata"))

    def read(self, version: int | None = None) -> DataFrame:
        """All rows of a version, the newest by default."""
        return self._read(self._parts(version or self.version())).select(*self.schema.names)

    def files(self, version: int | None = None) -> DataFrame:
        """For each partition of a version: its data files, their bytes and its rows."""
        parts = self._parts(version or self.version())
        per_file = (self._read(parts).groupBy(self.partition, "_metadata.file_path", "_metadata.file_size").agg(F.count(F.lit(1)).alias("n"))
                    if parts else self._read(parts).select(self.partition, F.lit("").alias("file_path"), F.lit(0).alias("file_size"), F.lit(0).alias("n")))
        return per_file.groupBy(self.partition).agg(F.count(F.lit(1)).alias("n_files"), F.sum("file_size").alias("n_bytes"), F.sum("n").alias("n_rows"))

    def _write(self, rows: DataFrame) -> set[tuple[str, str]]:
        """Write rows as a load that no version names yet."""
        load = uuid.uuid4().hex
        rows.select(*self.schema.names).write.partitionBy(self.partition).parquet(f"{self.path}/data/load={load}")
        keys = self._read_load(load).select(self.partition).distinct().collect()
        return {(row[0], load) for row in keys}

    def _read_load(self, load: str) -> DataFrame:
        try:
            return self.spark.read.schema(self.schema).parquet(f"{self.path}/data/load={load}")
        except AnalysisException:  # a load without rows leaves no files
            return self.spark.createDataFrame([], self.schema)

    def _commit(self, parts: set[tuple[str, str]], base: int) -> int:
        """Name a new version that follows ``base``."""
        manifest = self.spark.createDataFrame(sorted(parts), "key string, load string").coalesce(1)
        version = base + 1
        while True:
            if self.version() != base:
                raise ConcurrentChange(f"{self.path} has moved on from version {base}")
            try:
                manifest.write.mode("error").parquet(f"{self.path}/versions/version={version}")
                return version
            except AnalysisException as err:
                if err.getCondition() != "PATH_ALREADY_EXISTS":
                    raise
                version += 1  # the folder of a run that stopped before its manifest was there

    def append(self, rows: DataFrame) -> int:
        """Add rows; gives the new version."""
        base = self.version()
        return self._commit(self._parts(base) | self._write(rows), base)

    def replace(self, rows: DataFrame, keys: list[str]) -> int:
        """Let ``rows`` take the place of the partitions ``keys``; gives the new version."""
        base = self.version()
        kept = {(key, load) for key, load in self._parts(base) if key not in keys}
        return self._commit(kept | self._write(rows), base)

    def compact(self, file_bytes: int = FILE_BYTES) -> int:
        """Merge the files of partitions that have more than their bytes need; gives the version that then holds.

        A partition of fewer than ``file_bytes`` gets one file, a larger one a file for each of
        them. Rows, repeated ones too, stay as they are. Nothing to merge changes nothing.
        """
        base = self.version()
        sizes = {row[self.partition]: (row["n_files"], -(-row["n_bytes"] // file_bytes)) for row in self.files(base).collect()}
        wanted = {key: max(1, want) for key, (have, want) in sizes.items() if have > max(1, want)}
        if not wanted:
            return base
        rows = self.read(base).where(F.col(self.partition).isin(list(wanted)))
        # Every file has a task of its own. Dealt by a hash, several could fall to one task.
        first = dict(zip(wanted, accumulate(wanted.values(), initial=0)))
        task = F.create_map(*[F.lit(x) for pair in first.items() for x in pair])[F.col(self.partition)]
        n_files = F.create_map(*[F.lit(x) for pair in wanted.items() for x in pair])[F.col(self.partition)]
        piece = F.pmod(F.xxhash64(*self.schema.names), n_files)
        return self.replace(rows.repartitionById(sum(wanted.values()), (task + piece).cast("int")), list(wanted))

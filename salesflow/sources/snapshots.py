"""Versioned tables with an append-only commit log.

Every write goes to a fresh ``<root>/<table>/v=<version>`` folder that nothing else uses, so
a write that dies half-way never touches a table anyone reads. A stage becomes visible only
when one small commit record naming all of its tables is appended to ``<root>/_commits``;
readers resolve each table to the path of the latest commit that names it. Replacing several
tables therefore happens all together or not at all, on any file system Spark can write to,
and a restarted run can see which stages already finished for the same input.
"""

from __future__ import annotations

import time
import uuid
from copy import copy
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType([
    T.StructField("committed_at", T.LongType()),
    T.StructField("version", T.StringType()),
    T.StructField("stage", T.StringType()),
    T.StructField("input_key", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("tables", T.MapType(T.StringType(), T.StringType())),
])


@dataclass(frozen=True)
class Commit:
    committed_at: int
    version: str
    stage: str
    input_key: str
    rows: int | None
    tables: dict[str, str]


def new_version() -> str:
    """A unique, time-ordered version id."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def missing_path(error: AnalysisException) -> bool:
    return (error.getCondition() or "").startswith("PATH_NOT_FOUND")


class SnapshotStore:
    """Tables under ``root``, each write a new version, published by commit records."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._log: list[Commit] | None = None  # commits read so far, plus our own
        self._input_key: str | None = None  # read only what was built from this input

    def built_from(self, input_key: str) -> SnapshotStore:
        """The same store, reading the tables built from one input instead of the newest ones."""
        self.commits()  # both keep one log from here on
        view = copy(self)
        view._input_key = input_key
        return view

    # -- writing
    def table_path(self, table: str, version: str) -> str:
        return f"{self.root}/{table}/v={version}"

    def write(self, table: str, df: DataFrame, version: str, partition_by: tuple[str, ...] = (),
              fmt: str = "parquet", **options: str) -> str:
        """Write ``df`` as a new version of ``table``; never overwrites an existing folder."""
        path = self.table_path(table, version)
        writer = df.write.mode("errorifexists").options(**options)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.format(fmt).save(path)
        return path

    def write_file(self, name: str, df: DataFrame, version: str, **options: str) -> str:
        """Write ``df``, which has one partition, as one CSV file called ``name``.

        Spark writes a folder with one part file; that file is then moved to its name."""
        folder, target = self.table_path(f"files/{name}-parts", version), self.table_path("files", f"{version}/{name}")
        df.write.mode("errorifexists").options(**options).csv(folder)
        path = self.spark._jvm.org.apache.hadoop.fs.Path
        files = path(folder).getFileSystem(self.spark._jsc.hadoopConfiguration())
        part, = (f.getPath() for f in files.listStatus(path(folder)) if f.getPath().getName().startswith("part-"))
        files.mkdirs(path(target).getParent())
        if not files.rename(part, path(target)):
            raise OSError(f"could not move {part.toString()} to {target}")
        return target

    def commit(self, version: str, stage: str, input_key: str, tables: dict[str, str],
               rows: int | None = None) -> Commit:
        """Publish ``tables`` (name -> path) together in one commit record."""
        record = Commit(time.time_ns(), version, stage, input_key, rows, dict(tables))
        frame = self.spark.createDataFrame(
            [(record.committed_at, version, stage, input_key, rows, record.tables)], COMMIT_SCHEMA)
        frame.coalesce(1).write.mode("append").json(f"{self.root}/_commits")
        if self._log is not None:
            self._log.append(record)
        return record

    # -- reading
    def refresh(self) -> None:
        """Forget the cached log, to see commits made by other writers."""
        self._log = None

    def commits(self) -> list[Commit]:
        """All commit records, oldest first. The log holds one small row per stage run; it is
        read once and then kept in step with this store's own commits."""
        if self._log is None:
            self._log = self._read_log()
        return sorted(self._log, key=lambda c: (c.committed_at, c.version))

    def _read_log(self) -> list[Commit]:
        try:
            rows = self.spark.read.schema(COMMIT_SCHEMA).json(f"{self.root}/_commits").collect()
        except AnalysisException as error:
            if not missing_path(error):
                raise
            return []
        return [Commit(r.committed_at, r.version, r.stage, r.input_key, r.rows, dict(r.tables or {}))
                for r in rows]

    def last_commit(self, stage: str, input_key: str | None = None) -> Commit | None:
        matching = [c for c in self.commits()
                    if c.stage == stage and (input_key is None or c.input_key == input_key)]
        return matching[-1] if matching else None

    def current(self) -> dict[str, str]:
        """Table name -> path of its latest committed version."""
        tables: dict[str, str] = {}
        for c in self.commits():
            if self._input_key in (None, c.input_key):
                tables.update(c.tables)
        return tables

    def read(self, table: str, schema: T.StructType, path: str | None = None) -> DataFrame:
        """Read the committed version of ``table`` (or ``path``) with its declared schema.

        A committed table with no rows may have no folder (an empty partition); it reads
        as an empty frame."""
        location = path or self.current().get(table)
        if location is None:
            raise KeyError(f"no committed version of table '{table}' under {self.root}")
        try:
            return self.spark.read.schema(schema).parquet(location)
        except AnalysisException as error:
            if not missing_path(error):
                raise
            return self.spark.createDataFrame([], schema)

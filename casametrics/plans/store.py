"""An append-only store of committed table versions in a shared folder.

Writes never replace or delete files. Each write goes to a fresh folder, and
only after the data is complete is a small commit record written beside it;
readers see a version only through its commit record. A job stopped at any
point therefore leaves either a committed version or an invisible, unused
folder, and running it again either reuses the committed version or writes a
new one. That is what makes the refresh, the incremental merge and the
streaming sinks restartable without partial or repeated output.

Layout under ``root``::

    <table>/data/attempt=<version>-<id>/    parquet files of one attempt
    <table>/commits/version=<version>/<id>/ one JSON record per committed attempt
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casametrics.sources.sinks import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS

COMMIT_SCHEMA = ("table string, version string, path string, row_count bigint, committed_at timestamp, "
                 "columns string")


def fingerprint(*parts: object) -> str:
    """A short stable hash of the given values, used as a version name."""
    digest = hashlib.sha256()
    for part in parts:
        digest.update(repr(part).encode())
        digest.update(b"\x00")
    return digest.hexdigest()[:16]


@dataclass(frozen=True)
class TableStore:
    spark: SparkSession
    root: str

    def _commits_path(self, table: str, version: str | None = None) -> str:
        base = f"{self.root}/{table}/commits"
        return f"{base}/version={version}" if version is not None else base

    def commits(self, table: str) -> DataFrame:
        """All commit records of ``table`` (empty when none)."""
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).json(f"{self._commits_path(table)}/*/*")
        except AnalysisException:
            return self.spark.createDataFrame([], COMMIT_SCHEMA)

    def committed(self, table: str, version: str):
        """The first committed attempt of ``table`` at ``version``, or None."""
        try:
            records = self.spark.read.schema(COMMIT_SCHEMA).json(f"{self._commits_path(table, version)}/*")
        except AnalysisException:
            return None
        rows = records.orderBy("committed_at", "path").limit(1).collect()
        return rows[0] if rows else None

    def read(self, table: str, version: str) -> DataFrame | None:
        record = self.committed(table, version)
        if record is None:
            return None
        return self._scan(record.path, StructType.fromJson(json.loads(record.columns)))

    def latest(self, table: str) -> DataFrame | None:
        """The rows of the version of ``table`` committed last, or None."""
        rows = self.commits(table).orderBy(F.desc("committed_at"), "path").limit(1).collect()
        return self._scan(rows[0].path, StructType.fromJson(json.loads(rows[0].columns))) if rows else None

    def _counted(self, df: DataFrame) -> tuple[DataFrame, Callable[[DataFrame], int]]:
        """The rows to write, and what counts them once they are stored."""
        return df, lambda stored: stored.count()

    def _save(self, writer: DataFrameWriter, path: str) -> None:
        writer.parquet(path)

    def _scan(self, path: str, schema: StructType) -> DataFrame:
        # Partition columns come last in a scan; the table keeps its own order.
        return self.spark.read.schema(schema).parquet(path).select(*[f"`{c}`" for c in schema.fieldNames()])

    def all_attempts(self, table: str, schema: StructType) -> DataFrame:
        """Rows of every attempt of ``table``, with the partition column ``attempt`` among
        ``schema``; the caller keeps those of committed attempts."""
        return self.spark.read.schema(schema).parquet(f"{self.root}/{table}/data")

    def write(self, table: str, version: str, rows, partition_by=()) -> DataFrame:
        """Store ``rows`` (a DataFrame, or a function that builds it) as ``version`` of ``table``
        unless already committed; return the stored rows."""
        stored = self.read(table, version)
        if stored is not None:
            return stored
        df, row_count = self._counted(rows() if callable(rows) else rows)
        attempt = uuid.uuid4().hex
        path = f"{self.root}/{table}/data/attempt={version}-{attempt}"
        writer = df.write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        self._save(writer, path)
        stored = self._scan(path, df.schema)
        self._commit(table, version, stored, path, attempt, row_count(stored))
        return stored

    def _commit(self, table: str, version: str, stored: DataFrame, path: str, attempt: str, row_count: int) -> None:
        record = self.spark.createDataFrame(
            [(table, version, path, row_count, dt.datetime.now(dt.timezone.utc), stored.schema.json())],
            COMMIT_SCHEMA,
        )
        record.coalesce(1).write.json(f"{self._commits_path(table, version)}/{attempt}")


class CsvStore(TableStore):
    """The same store with its tables as CSV files, for tools that read nothing else."""

    def _counted(self, df: DataFrame) -> tuple[DataFrame, Callable[[DataFrame], int]]:
        # Parquet files know their row counts; CSV files would have to be parsed again.
        written = Observation()
        return df.observe(written, F.count(F.lit(1)).alias("rows")), lambda _: written.get["rows"]

    def _save(self, writer: DataFrameWriter, path: str) -> None:
        writer.options(**CSV_WRITE_OPTIONS).csv(path)

    def _scan(self, path: str, schema: StructType) -> DataFrame:
        return self.spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


def input_fingerprint(spark: SparkSession, *frames: DataFrame, extra: object = ()) -> str:
    """Version name for outputs derived from ``frames``: path, length and modification time
    of every input file, plus ``extra``. A file rewritten in place gives a new version."""
    files = spark.read.format("binaryFile").load([f for df in frames for f in df.inputFiles()])
    marks = F.xxhash64("path", "length", F.unix_micros("modificationTime")).cast("decimal(38,0)")
    return fingerprint(tuple(files.agg(F.count(F.lit(1)), F.sum(marks)).first()), extra)


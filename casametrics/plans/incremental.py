"""Incremental maintenance of the combined residential table as export files arrive.

Files count in ``staged_at`` order (ties by ``file_id``). Applying files writes
the residential lines of each into its own stored folder and then commits one
log row per file. The table is the stored lines of the file that serves each
board, dataset and month among the applied files: a filled re-export replaces
the plain file's lines, a later plain file never replaces a filled one, and
months outside the wanted range are ignored. Because the log alone decides
which files count, the table can be read as it stood after any single file,
however many were written together; re-applying a file, or restarting after a
stop between the write and the log, changes nothing, and nothing is ever
overwritten or deleted.

The log also holds a digest of each file's lines. A file whose lines (or whose
entry in the manifest) were rewritten is pending again, and only such files are
written anew; a file that has left the manifest no longer counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from casametrics import presets
from casametrics.operators.combine import filter_residential, line_digests, lines_of_files
from casametrics.operators.files import header_names
from casametrics.plans.store import TableStore, fingerprint, input_fingerprint
from casametrics.session import materialize, shared_dir
from casametrics.sources.tables import MarketTables

LINES = "lines"
LOG = "applied_files"
LOG_SCHEMA = ("file_id bigint, board string, dataset string, period string, variant string, "
              "staged_at timestamp_ntz, digest string, attempt string, position bigint")
# Versions of the input files for which nothing is pending.
FOLLOWED = "followed_inputs"


@dataclass
class IncrementalMerge:
    """The combined residential table kept current as export files arrive."""

    spark: SparkSession
    tables: MarketTables
    output_dir: str
    first_period: str = presets.FIRST_PERIOD
    last_period: str = presets.LAST_PERIOD

    def __post_init__(self):
        self.store = TableStore(self.spark, self.output_dir)

    def applied(self) -> DataFrame:
        """The last log entry of every applied file, read from the committed log records."""
        paths = [r.path for r in self.store.commits(LOG).select("path").distinct().collect()]
        if not paths:
            return self.spark.createDataFrame([], LOG_SCHEMA)
        log = self.spark.read.schema(LOG_SCHEMA).parquet(*paths)
        last = log.groupBy("file_id").agg(F.max_by(F.struct(log.columns), "position").alias("entry"))
        return last.select("entry.*")

    def wanted_files(self) -> DataFrame:
        return self.tables.export_files().where(
            F.col("period").between(self.first_period, self.last_period)
            & F.col("variant").isin(presets.FILLED, presets.PLAIN)
            & F.col("dataset").isin(*presets.DATASETS)
        )

    def _lines(self, files: DataFrame) -> DataFrame:
        """The residential lines of ``files``."""
        named = files.select("file_id", "dataset", header_names("header").alias("header_names"))
        return filter_residential(lines_of_files(self.tables.export_lines(), named))

    def pending(self) -> DataFrame:
        """Wanted-month export files that aren't applied as they are now, with the digest of entry and lines."""
        files = self.wanted_files()
        entry = F.xxhash64(*[c for c in files.columns if c != "file_name"])
        digest = F.concat_ws(":", entry, F.coalesce("line_count", F.lit(0)), "line_hash")
        present = files.join(line_digests(self._lines(files)), "file_id", "left").select(files.columns + [digest.alias("digest")])
        return present.join(self.applied().select("file_id", "digest"), ["file_id", "digest"], "left_anti").select(present.columns)

    def apply(self, file_ids: list[int] | None = None) -> int:
        """Apply the pending export files (only those of ``file_ids``, if given): store their
        residential lines, all in one pass, then log them. Returns how many there were."""
        pending = self.pending()
        files = materialize(pending if file_ids is None else pending.where(F.col("file_id").isin(*file_ids)))
        count, marks = files.agg(F.count("*"), F.sum(F.xxhash64("file_id", "digest").cast("decimal(28,0)"))).first()
        if not count:
            return 0
        position = self.store.commits(LOG).count()
        batch = fingerprint(position, count, marks)
        self.store.write(LINES, batch, lambda: self._lines(files), partition_by=("file_id",))
        attempt = self.store.committed(LINES, batch).path.rsplit("attempt=", 1)[1]
        self.store.write(LOG, batch, files.select(
            "file_id", "board", "dataset", "period", "variant", "staged_at", "digest", F.lit(attempt).alias("attempt"),
            F.lit(position).cast("long").alias("position"),
        ))
        return count

    def apply_pending(self) -> int:
        """Apply every pending file; returns the files applied. The lines are only looked at if
        the input files have changed since the last time."""
        tables = self.tables
        version = input_fingerprint(self.spark, tables.export_files(), tables.listing_lines(), tables.sold_lines())
        followed = self.store.latest(FOLLOWED)
        if followed is not None and followed.first().version == version:
            return 0
        count = self.apply()
        mark = fingerprint(version, self.store.commits(FOLLOWED).count())
        self.store.write(FOLLOWED, mark, self.spark.createDataFrame([(version,)], "version string"))
        return count

    def current(self, last_file: int | None = None) -> DataFrame:
        """The lines of the file serving each board, dataset and month: now, or as the
        table stood once the applied file ``last_file`` and all staged before it had arrived."""
        log = self.applied().join(self.wanted_files().select("file_id"), "file_id", "left_semi")
        if last_file is not None:
            staged_at = log.where(F.col("file_id") == last_file).first().staged_at
            log = log.where((F.col("staged_at") < F.lit(staged_at))
                            | ((F.col("staged_at") == F.lit(staged_at)) & (F.col("file_id") <= last_file)))
        rank = Window.partitionBy("board", "dataset", "period").orderBy(
            (F.col("variant") == presets.FILLED).desc(), F.col("staged_at").desc(), F.col("file_id").desc()
        )
        serving = log.select("attempt", "file_id", F.row_number().over(rank).alias("pos")).where("pos = 1")
        schema = self.tables.export_lines().schema
        if self.store.commits(LINES).isEmpty():
            return self.spark.createDataFrame([], schema)
        # Attempt and file are folders, so the join prunes the scan to the serving files.
        lines = self.store.all_attempts(LINES, StructType([*schema.fields, StructField("attempt", StringType())]))
        return lines.join(serving, ["attempt", "file_id"], "left_semi").select(*schema.fieldNames())


def incremental_output_dir(spark: SparkSession, data_dir: str) -> str:
    return f"{shared_dir(spark)}/casametrics-combined/{fingerprint(data_dir)}"


def incremental_month_merge(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply all pending export files of ``data_dir`` incrementally and return the table."""
    merge = IncrementalMerge(spark, MarketTables(spark, data_dir),
                             output_dir or incremental_output_dir(spark, data_dir))
    merge.apply_pending()
    return merge.current()


# ---- reference SQL (DuckDB) over the staged tables, used to test the jobs ----------
# After all files are applied the table equals the one-shot combined table.


def _merge_sql() -> str:
    from casametrics.operators.combine import COMBINE_MONTHLY_EXPORTS_SQL

    return COMBINE_MONTHLY_EXPORTS_SQL


INCREMENTAL_MONTH_MERGE_SQL = _merge_sql()

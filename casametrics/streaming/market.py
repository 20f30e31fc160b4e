"""Structured Streaming jobs that keep the market tables current as export lines arrive.

Export lines are read as a file stream (new Parquet files in a folder, in
arrival order); the export-file manifest and the rate series are static
tables. Each micro-batch goes through ``foreachBatch``:

* its lines are aligned by their file's header, filtered to residential lines
  of wanted months and cleaned, exactly as in the batch jobs;
* per export file, it stores combinable partial results (metric partial sums
  with price multiplicities, flag counts, enriched lines) through the
  append-only ``TableStore`` under a version named after the batch id, so a
  batch replayed after a restart finds its version committed and is skipped;
* it records which files have arrived.

Current results combine the partials of the files that serve each board,
dataset and month among the arrived files: a filled re-export that arrives
replaces (retracts) its plain twin's contribution, and late lines simply add to
their own month. The stream's checkpoint holds the source offsets, so a restart
neither loses nor repeats a line.

A stream never looks again at source files that it has read. Each batch therefore
records a digest of every export file's lines. Once the stream has caught up, the
sums of these digests are compared with the lines that the sources hold now; export
files that were rewritten are processed again, and their earlier partials no longer
count.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casametrics import presets
from casametrics.operators import cleaning, rates, summary
from casametrics.operators.combine import filter_residential, for_every_dataset, line_digests, lines_of_files
from casametrics.operators.files import header_names
from casametrics.plans.store import TableStore, fingerprint, input_fingerprint
from casametrics.session import materialize, shared_dir
from casametrics.sources.tables import EXPORT_SCHEMA, MarketTables, null_missing_values, weekly_rate_series

ARRIVALS = "arrivals"
MARKET_PARTIALS = "market_partials"
FLAG_PARTIALS = "flag_partials"
ENRICHED_LINES = "enriched_lines"
SUMMARY = "market_summary"

ARRIVALS_SCHEMA = "file_id bigint, line_count bigint, line_hash decimal(38,0), version string, replaces boolean"
# Versions of the source files whose lines are known to be those that were processed.
FOLLOWED = "followed_inputs"


def export_line_stream(spark: SparkSession, sources: dict[str, str], max_files_per_trigger: int | None = None) -> DataFrame:
    """One stream of export lines from per-dataset file sources, with a ``dataset`` column."""
    frames = []
    for dataset, path in sources.items():
        reader = spark.readStream.schema(EXPORT_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        frames.append(reader.parquet(path).select(F.lit(dataset).alias("dataset"), "*"))
    lines = frames[0]
    for frame in frames[1:]:
        lines = lines.unionByName(frame)
    return null_missing_values(lines)


def export_lines(spark: SparkSession, sources: dict[str, str]) -> DataFrame:
    """The lines that the sources of ``export_line_stream`` hold now."""
    frames = [spark.read.schema(EXPORT_SCHEMA).parquet(path).select(F.lit(dataset).alias("dataset"), "*")
              for dataset, path in sources.items()]
    return null_missing_values(reduce(DataFrame.unionByName, frames))


@dataclass
class StreamingMarket:
    """Streaming state of one set of export-line sources, kept in ``output_dir``."""

    spark: SparkSession
    tables: MarketTables
    output_dir: str
    keep: tuple = (MARKET_PARTIALS, FLAG_PARTIALS, ENRICHED_LINES, SUMMARY)
    all_arrived: bool = False  # every line of every listed file has been processed
    first_period: str = presets.FIRST_PERIOD
    last_period: str = presets.LAST_PERIOD

    def __post_init__(self):
        self.store = TableStore(self.spark, self.output_dir)

    # ---- static side -------------------------------------------------------------

    def wanted_files(self) -> DataFrame:
        return self.tables.export_files().where(
            F.col("period").between(self.first_period, self.last_period)
            & F.col("variant").isin(presets.FILLED, presets.PLAIN)
            & F.col("dataset").isin(*presets.DATASETS)
        )

    # ---- per micro-batch ---------------------------------------------------------

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Store this batch's partial results; skipped for a batch already committed."""
        version = f"b{batch_id:012d}"
        if self.store.committed(ARRIVALS, version) is None:
            self._store_batch(batch, version)
        # Also reached when a stop came between the batch's commit and its summary.
        if SUMMARY in self.keep:
            self.store.write(SUMMARY, version, self.market_summary)

    def _store_batch(self, batch: DataFrame, version: str, rewritten: DataFrame | None = None) -> None:
        """Store the partials of ``batch``; for ``rewritten`` files they replace all earlier ones."""
        files = self.wanted_files().select("file_id", "dataset", header_names("header").alias("header_names"))
        # The batch feeds several outputs; keep it for their duration (a lost
        # block is re-read from the same source files).
        lines = batch.persist()
        try:
            self._store_outputs(lines_of_files(lines, files), version, rewritten)
        finally:
            lines.unpersist()

    def _store_outputs(self, lines: DataFrame, version: str, rewritten: DataFrame | None) -> None:
        def write(table: str, rows: DataFrame) -> None:
            self.store.write(table, version, rows.withColumn("version", F.lit(version)))

        homes = filter_residential(lines)
        cleaned = cleaning.clean_exports(homes)
        listing = cleaned.where(F.col("dataset") == presets.LISTING)
        sold = cleaned.where(F.col("dataset") == presets.SOLD)
        if MARKET_PARTIALS in self.keep:
            rows = summary.market_rows(listing, sold, carry=("file_id",))
            write(MARKET_PARTIALS, summary.market_partials(rows, carry=("file_id",)))
        if FLAG_PARTIALS in self.keep:
            wide = cleaned.groupBy("file_id", "dataset").agg(
                *[F.count_if(F.col(f)).alias(f) for f in presets.QUALITY_FLAGS]
            )
            write(FLAG_PARTIALS, wide.unpivot(["file_id", "dataset"], list(presets.QUALITY_FLAGS), "flag", "flagged_count"))
        if ENRICHED_LINES in self.keep:
            monthly = rates.monthly_average_rate(weekly_rate_series(self.tables.mortgage_rates()))
            enriched = rates.join_monthly_rates(homes, monthly)
            write(ENRICHED_LINES, enriched.select("dataset", "ListingKey", "file_id", "year_month", "rate_30yr_fixed"))
        # Arrival is recorded last: it is the batch's commit.
        arrived = line_digests(lines)
        if rewritten is not None:
            arrived = rewritten.select("file_id").join(arrived, "file_id", "left").fillna({"line_count": 0, "line_hash": 0})
        arrived = arrived.select("file_id", "line_count", "line_hash", F.lit(version).alias("version"), F.lit(rewritten is not None).alias("replaces"))
        self.store.write(ARRIVALS, version, arrived)

    # ---- rewritten sources -------------------------------------------------------

    def follow_rewritten_files(self, sources: dict[str, str]) -> None:
        """Process again every export file whose lines in ``sources`` aren't those that have arrived."""
        lines = export_lines(self.spark, sources)
        inputs = input_fingerprint(self.spark, lines, self.tables.export_files())
        followed = self.store.latest(FOLLOWED)
        if followed is not None and followed.first().inputs == inputs:
            return
        files = self.wanted_files().select("file_id", "dataset", header_names("header").alias("header_names"))
        now = line_digests(lines_of_files(lines, files))
        arrived = self._since_rewritten(self._committed(ARRIVALS, ARRIVALS_SCHEMA))
        if arrived is not None:
            seen = arrived.groupBy("file_id").agg(F.sum("line_count").alias("seen_count"), F.sum("line_hash").alias("seen_hash"))
            same = ("coalesce(line_count, 0) = coalesce(seen_count, 0) "
                    "AND coalesce(line_hash, 0) = coalesce(seen_hash, 0)")
            rewritten = materialize(now.join(seen, "file_id", "full").where(f"NOT ({same})").select("file_id"))
            if not rewritten.isEmpty():
                # Later than every batch so far, and earlier than the stream's next one.
                latest = max(r.version for r in self.store.commits(ARRIVALS).select("version").distinct().collect())
                self._store_batch(lines.join(rewritten, "file_id", "left_semi"), f"{latest}r{inputs}", rewritten)
        mark = fingerprint(inputs, self.store.commits(FOLLOWED).count())
        self.store.write(FOLLOWED, mark, self.spark.createDataFrame([(inputs,)], "inputs string"))

    def _since_rewritten(self, stored: DataFrame | None) -> DataFrame | None:
        """Rows stored for each export file since its lines were last replaced."""
        if stored is None:
            return None
        arrivals = self._committed(ARRIVALS, ARRIVALS_SCHEMA)
        since = arrivals.where("replaces").groupBy("file_id").agg(F.max("version").alias("since"))
        return stored.join(since, "file_id", "left").where("since IS NULL OR version >= since").drop("since")

    # ---- current results ---------------------------------------------------------

    def _committed(self, table: str, schema: str | None = None) -> DataFrame | None:
        batches = {r.version: r.path for r in self.store.commits(ARRIVALS).select("version").distinct()
                   .join(self.store.commits(table), "version").select("version", "path").collect()}
        paths = sorted(batches.values())
        if not paths:
            return None
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(*paths)

    def serving_files(self) -> DataFrame:
        """Files that serve each board, dataset and month among the files arrived so far.

        Lines arrive in the files' staging order, so every file staged no later
        than the latest arrived file counts as arrived, even one without lines.
        Once ``all_arrived`` is set, so does every file of the manifest.
        """
        present = self.wanted_files()
        if not self.all_arrived:
            arrived = self._committed(ARRIVALS, ARRIVALS_SCHEMA)
            if arrived is None:
                return present.select("file_id").limit(0)
            latest = arrived.join(present, "file_id").agg(F.max("staged_at")).first()[0]
            present = present.where(F.col("staged_at") <= F.lit(latest))
        rank = Window.partitionBy("board", "dataset", "period").orderBy(
            (F.col("variant") == presets.FILLED).desc(), F.col("staged_at").desc(), F.col("file_id").desc()
        )
        return present.select("file_id", F.row_number().over(rank).alias("pos")).where("pos = 1").select("file_id")

    def _serving(self, table: str) -> DataFrame | None:
        stored = self._since_rewritten(self._committed(table))
        if stored is None:
            return None
        return stored.join(self.serving_files(), "file_id", "left_semi")

    def market_summary(self) -> DataFrame:
        partials = self._serving(MARKET_PARTIALS)
        keys = [*summary.KEYS, summary.MONTH]
        if partials is None:
            return self.spark.createDataFrame([], summary_schema())
        combined = partials.groupBy(*keys, "price").agg(
            *[F.sum(c).alias(c) for c in ("listings", "priced", "days_sum", "days_n", "ratio_sum", "ratio_n")]
        )
        metrics, medians = summary.summary_parts(combined)
        return summary.summary_from_parts(metrics, medians)

    def new_listings(self) -> DataFrame:
        partials = self._serving(MARKET_PARTIALS)
        keys = [*summary.KEYS, summary.MONTH]
        if partials is None:
            return self.spark.createDataFrame([], ", ".join(f"{k} string" for k in keys) + ", NewListings bigint")
        counts = partials.groupBy(*keys).agg(F.sum("listings").cast("long").alias("NewListings"))
        return counts.where(F.col("NewListings") > 0)

    def flag_counts(self) -> DataFrame:
        partials = self._serving(FLAG_PARTIALS)
        if partials is None:
            partials = self.spark.createDataFrame([], "dataset string, flag string, flagged_count bigint")
        totals = partials.groupBy("dataset").agg(
            *[F.sum(F.when(F.col("flag") == f, F.col("flagged_count"))).cast("long").alias(f) for f in presets.QUALITY_FLAGS]
        )
        every = for_every_dataset(totals, *presets.QUALITY_FLAGS)
        return every.unpivot("dataset", list(presets.QUALITY_FLAGS), "flag", "flagged_count")

    def enriched_lines(self) -> DataFrame:
        lines = self._serving(ENRICHED_LINES)
        if lines is None:
            return self.spark.createDataFrame(
                [], "dataset string, ListingKey bigint, file_id bigint, year_month date, rate_30yr_fixed double")
        return lines.select("dataset", "ListingKey", "file_id", "year_month", "rate_30yr_fixed")

    def final_summary(self) -> DataFrame:
        """The market summary after the last line, written for the present set of batches and files."""
        batches = sorted(r.version for r in self.store.commits(ARRIVALS).select("version").distinct().collect())
        version = fingerprint("final", batches[-1:], input_fingerprint(self.spark, self.tables.export_files()))
        stored = self.store.write(SUMMARY, version, self.market_summary)
        return stored.orderBy(*summary.KEYS, summary.MONTH)

    # ---- running -----------------------------------------------------------------

    def start(self, sources: dict[str, str], checkpoint: str, max_files_per_trigger: int | None = None,
              available_now: bool = True) -> StreamingQuery:
        """Start the stream; with ``available_now`` it processes what is there and stops."""
        writer = (
            export_line_stream(self.spark, sources, max_files_per_trigger)
            .writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", checkpoint)
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()


def summary_schema() -> str:
    keys = ", ".join(f"{k} string" for k in [*summary.KEYS, summary.MONTH])
    return (f"{keys}, NewListings bigint, MedianClosePrice double, ClosedSales bigint, "
            "AvgDaysOnMarket double, AvgCloseToOriginalListRatio double")


def table_sources(data_dir: str, datasets=presets.DATASETS) -> dict[str, str]:
    """File-stream sources over the staged line tables of ``data_dir``.

    A file stream reads a folder or a glob; the one-character class makes the
    table name a glob that matches exactly that table, file or folder alike.
    """
    names = {presets.LISTING: "listing_export", presets.SOLD: "sold_export"}
    return {d: f"{data_dir.rstrip('/')}/{names[d]}.parque[t]" for d in datasets}


def run_to_completion(spark: SparkSession, data_dir: str, sources: dict[str, str], keep: tuple,
                      output_dir: str | None = None, max_files_per_trigger: int | None = None) -> StreamingMarket:
    """Process every line available in ``sources`` (resuming from the checkpoint) and return the state."""
    tables = MarketTables(spark, data_dir)
    # The rates are static for a stream: other rates need a state of their own.
    static = input_fingerprint(spark, tables.mortgage_rates()) if ENRICHED_LINES in keep else None
    root = output_dir or (f"{shared_dir(spark)}/casametrics-streaming/"
                          f"{fingerprint(data_dir, sorted(sources.items()), keep, static)}")
    market = StreamingMarket(spark, tables, f"{root}/state", keep)
    query = market.start(sources, f"{root}/checkpoint", max_files_per_trigger)
    query.awaitTermination()
    market.follow_rewritten_files(sources)
    market.all_arrived = True
    return market


# ---- reference SQL (DuckDB) over the staged tables, used to test the jobs ----------
# Once every line has arrived, the streaming results equal their batch counterparts.


def _streaming_sql() -> dict[str, str]:
    from casametrics.operators import cleaning, rates
    from casametrics.operators import summary as batch_summary

    return {
        "summary": batch_summary.MARKET_SUMMARY_SQL,
        "new_listings": batch_summary.NEW_LISTINGS_BY_MONTH_SQL,
        "flags": cleaning.FLAG_COUNTS_SQL,
        "enrichment": f"""WITH {rates.ENRICHED_CTES}
SELECT dataset, ListingKey, file_id, year_month, rate_30yr_fixed FROM enriched WHERE dataset = '{presets.SOLD}'""",
    }


_SQL = _streaming_sql()
STREAMING_MARKET_SUMMARY_SQL = _SQL["summary"]
STREAMING_NEW_LISTINGS_SQL = _SQL["new_listings"]
STREAMING_FLAG_COUNTS_SQL = _SQL["flags"]
STREAMING_RATE_ENRICHMENT_SQL = _SQL["enrichment"]

"""The monthly refresh: every derived table rebuilt from the staged inputs, restartable.

Each stage is a method that writes its tables and reports through the
append-only ``TableStore`` and returns its main table as stored. A single job
runs one stage on the lazily derived input; the refresh runs all of them in
order, each on the stored output of the one before it, so lineage stays short
and a lost executor re-reads stored files.

A table's version is named after the input files that it depends on. A run
stopped at any point and started again skips the tables already committed for
the same inputs and redoes the rest; new export files change the version, so
they produce a new set of tables and touch nothing else.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casametrics import presets
from casametrics.operators import (
    cleaning,
    combine,
    features,
    files,
    history,
    listings,
    outliers,
    profiling,
    rates,
    segments,
    spatial,
    summary,
)
from casametrics.plans.derived import MarketData
from casametrics.plans.store import TableStore, input_fingerprint
from casametrics.session import shared_dir

SUMMARY_KEYS = [*presets.SUMMARY_KEYS, presets.MONTH_LABEL]

# Part of every version name; raise it when a stage's stored rows change.
STAGE_LOGIC = 2

_EXPORTS = ("export_files", "listing_lines", "sold_lines")
# Inputs of the tables that do not depend on the export tables alone.
_INPUTS = {
    "monthly_average_rate": ("mortgage_rates",),
    "district_boundaries": ("school_districts",),
    **dict.fromkeys(("enriched", "rate_join_validation", "stage_row_counts"), (*_EXPORTS, "mortgage_rates")),
    **dict.fromkeys(
        ("features", "district_match_rate", "flagged", "filtered", "outlier_removal_counts", "median_before_after",
         *[f"segment_{label}" for label in presets.SEGMENTS]),
        (*_EXPORTS, "school_districts"),
    ),
}


@dataclass
class MonthlyRefresh:
    """Writes the combined, enriched, cleaned, feature, outlier and summary tables and their reports."""

    spark: SparkSession
    data_dir: str
    output_dir: str
    _versions: dict = field(default_factory=dict)

    def __post_init__(self):
        self.data = MarketData(self.spark, self.data_dir)
        self.store = TableStore(self.spark, self.output_dir)

    def version(self, table: str) -> str:
        """Version name of ``table`` for the present input files."""
        inputs = _INPUTS.get(table, _EXPORTS)
        if inputs not in self._versions:
            frames = [getattr(self.data.tables, name)() for name in inputs]
            self._versions[inputs] = input_fingerprint(
                self.spark, *frames, extra=(presets.FIRST_PERIOD, presets.LAST_PERIOD, STAGE_LOGIC))
        return self._versions[inputs]

    def stored(self, table: str) -> DataFrame | None:
        """``table`` as committed for the present inputs, or None."""
        return self.store.read(table, self.version(table))

    def _write(self, table: str, build, partition_by=()) -> DataFrame:
        """The stored ``table``: reused when committed for this version, else built and written."""
        return self.store.write(table, self.version(table), build, partition_by)

    # ---- stages: the combined, enriched and cleaned tables hold one folder per dataset ----

    def combine(self) -> DataFrame:
        """The combined table; the choice of files (missing months included) and row counts as reports."""
        data = self.data
        self._write("monthly_files", lambda: files.select_monthly_files(data.tables.export_files()))
        self._write("union_counts", lambda: combine.union_and_residential_counts(data.chosen_lines))
        return self._write("combined", lambda: data.combined, ("dataset",))

    def profile(self, combined: DataFrame) -> DataFrame:
        """The missing-value report; category counts, distributions and high-missing columns beside it."""
        missing = self._write("missing_value_report", lambda: profiling.missing_value_report(combined))
        self._write("property_type_counts", lambda: profiling.property_type_counts(combined))
        self._write("numeric_distribution", lambda: profiling.numeric_distribution(combined))
        self._write("high_missing_columns", lambda: profiling.high_missing_columns(missing))
        return missing

    def enrich(self, combined: DataFrame) -> DataFrame:
        """Combined records with their month's mortgage rate; the monthly rates and the join's validation."""
        monthly = self._write("monthly_average_rate", lambda: self.data.monthly_rates)
        enriched = self._write("enriched", lambda: rates.join_monthly_rates(combined, monthly), ("dataset",))
        self._write("rate_join_validation", lambda: rates.rate_join_validation(enriched))
        return enriched

    def clean(self, combined: DataFrame) -> DataFrame:
        """The cleaned table and its four audit reports, which are counted while it is written."""
        audited = cleaning.AuditedCleaning(combined) if self.stored("cleaned") is None else None
        cleaned = self._write("cleaned", lambda: audited.rows, ("dataset",))
        reports = {
            cleaning.MISMATCHES: lambda: cleaning.repeated_column_mismatches(combined),
            cleaning.FILLS: lambda: cleaning.fill_counts(combined),
            cleaning.PARSE_FAILURES: lambda: cleaning.date_parse_failures(combined),
            cleaning.FLAGS: lambda: cleaning.flag_counts(cleaned),
        }
        for name, count in reports.items():
            # A run that stopped before a report was stored left only the cleaned table.
            self._write(name, count if audited is None else lambda name=name: audited.report(name))
        return cleaned

    def districts(self) -> DataFrame:
        """District polygons in degrees."""
        return self._write("district_boundaries", lambda: self.data.districts)

    def features(self, cleaned_sold: DataFrame | None = None) -> DataFrame:
        """Sold features with districts; every report on them reads this stored table."""
        sold = self.data.cleaned_sold if cleaned_sold is None else cleaned_sold
        return self._write("features", lambda: spatial.join_school_districts(features.sold_metrics(sold), self.districts()))

    def engineer(self, cleaned_sold: DataFrame) -> DataFrame:
        """Sold features with districts; the match rate and the three segment summaries."""
        rows = self.features(cleaned_sold)
        self._write("district_match_rate", lambda: spatial.district_match_rate(rows))
        missing = {label: keys for label, keys in presets.SEGMENTS.items() if self.stored(f"segment_{label}") is None}
        for label, summaries in segments.segment_summaries(rows, missing).items():
            self._write(f"segment_{label}", summaries)
        return rows

    def segment(self, label: str) -> DataFrame:
        """One segment summary of the features."""
        keys = presets.SEGMENTS[label]
        stored = self._write(f"segment_{label}", lambda: segments.segment_summary(self.features(), keys))
        return stored.orderBy(*keys)

    def detect(self) -> DataFrame:
        """Features with outlier flags; the filtered table, removal counts and medians."""
        flagged = self._write("flagged", lambda: outliers.detect_outliers(self.features()))
        self._write("filtered", lambda: outliers.filter_outliers(flagged))
        self._write("outlier_removal_counts", lambda: outliers.outlier_removal_counts(flagged))
        self._write("median_before_after", lambda: outliers.median_before_after(flagged))
        return flagged

    def current_listings(self) -> DataFrame:
        """The current record of every listing."""
        return self._write("current_listing_records", lambda: listings.current_listing_records(self.data.cleaned))

    def status_history(self) -> DataFrame:
        """Every version of each listing's status and prices."""
        lines, manifest = self.data.export_lines, self.data.tables.export_files()
        return self._write("listing_status_history", lambda: history.listing_status_history(lines, manifest))

    def summarise(self, cleaned: DataFrame) -> DataFrame:
        """The market summary, sorted by its keys."""
        listing, sold = (cleaned.where(F.col("dataset") == d) for d in presets.DATASETS)
        return self._write("market_summary", lambda: summary.market_summary(listing, sold)).orderBy(*SUMMARY_KEYS)

    def run(self) -> DataFrame:
        """Run every stage (skipping committed tables) and return the stored market summary."""
        combined = self.combine()
        self.profile(combined)
        enriched = self.enrich(combined)
        cleaned = self.clean(combined)
        self.engineer(cleaned.where(F.col("dataset") == presets.SOLD))
        self.detect()
        self._write("stage_row_counts", lambda: (
            self.stored("union_counts")
            .unionByName(combine.row_counts_by_dataset(cleaned, "cleaned"))
            .unionByName(combine.row_counts_by_dataset(enriched, "rate_joined"))
        ))
        return self.summarise(cleaned)


def refresh_output_dir(spark: SparkSession, data_dir: str) -> str:
    """Default output folder of a refresh: under the shared folder, one per input folder."""
    from casametrics.plans.store import fingerprint

    return f"{shared_dir(spark)}/casametrics-refresh/{fingerprint(data_dir)}"


def stages(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> MonthlyRefresh:
    """The refresh stages over ``data_dir``, storing in ``output_dir`` or the shared folder."""
    return MonthlyRefresh(spark, data_dir, output_dir or refresh_output_dir(spark, data_dir))


def monthly_refresh(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Rebuild every derived table of ``data_dir`` into ``output_dir``; return the market summary."""
    return stages(spark, data_dir, output_dir).run()


# ---- reference SQL (DuckDB) over the staged tables, used to test the jobs ----------
# The refresh returns the stored market summary, which equals the one-shot summary.


def _refresh_sql() -> str:
    from casametrics.operators.summary import MARKET_SUMMARY_SQL

    return MARKET_SUMMARY_SQL


MONTHLY_REFRESH_SQL = _refresh_sql()

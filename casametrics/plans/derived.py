"""The derivation chain from staged tables to every derived dataset, as lazy DataFrames.

``MarketData`` names each intermediate once, so a job reads exactly the chain it
needs and Catalyst prunes everything else. Nothing here runs a Spark job.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casametrics import presets
from casametrics.operators import cleaning, combine, features, rates, spatial
from casametrics.operators.files import chosen_files, file_spells
from casametrics.sources.tables import MarketTables, read_exports, weekly_rate_series


@dataclass
class MarketData:
    """Lazily derived datasets over the tables staged in ``data_dir``."""

    spark: SparkSession
    data_dir: str
    first_period: str = presets.FIRST_PERIOD
    last_period: str = presets.LAST_PERIOD

    @cached_property
    def tables(self) -> MarketTables:
        return MarketTables(self.spark, self.data_dir)

    @cached_property
    def export_lines(self) -> DataFrame:
        return self.tables.export_lines()

    @cached_property
    def chosen_lines(self) -> DataFrame:
        return combine.lines_of_chosen_files(
            self.export_lines, self.tables.export_files(), self.first_period, self.last_period
        )

    def residential_lines(self, files: DataFrame) -> DataFrame:
        """Residential lines of the given files, aligned by header name.

        The raw property type equal to ``Residential`` is necessary for the
        cleaned, header-aligned one to be, so that comparison is also applied to
        the raw scans, where Parquet can skip row groups; the exact filter follows.
        """
        t = self.tables
        raw = read_exports(
            combine.filter_residential(t.listing_lines()), combine.filter_residential(t.sold_lines())
        )
        return combine.filter_residential(combine.lines_of_files(raw, files))

    @cached_property
    def combined(self) -> DataFrame:
        """Residential lines of the chosen files."""
        return self.residential_lines(chosen_files(self.tables.export_files(), self.first_period, self.last_period))

    @cached_property
    def file_spells(self) -> DataFrame:
        """Every file that was the chosen one for a time, and when."""
        return file_spells(self.tables.export_files(), self.first_period, self.last_period)

    @cached_property
    def cleaned(self) -> DataFrame:
        return cleaning.clean_exports(self.combined)

    def cleaned_dataset(self, dataset: str) -> DataFrame:
        return self.cleaned.where(F.col("dataset") == dataset)

    @cached_property
    def cleaned_listing(self) -> DataFrame:
        return self.cleaned_dataset(presets.LISTING)

    @cached_property
    def cleaned_sold(self) -> DataFrame:
        return self.cleaned_dataset(presets.SOLD)

    @cached_property
    def weekly_rates(self) -> DataFrame:
        return weekly_rate_series(self.tables.mortgage_rates())

    @cached_property
    def monthly_rates(self) -> DataFrame:
        return rates.monthly_average_rate(self.weekly_rates)

    @cached_property
    def enriched(self) -> DataFrame:
        return rates.join_monthly_rates(self.combined, self.monthly_rates)

    @cached_property
    def districts(self) -> DataFrame:
        return spatial.stage_district_boundaries(self.tables.school_districts())

    @cached_property
    def sold_metrics(self) -> DataFrame:
        """Cleaned sales with price and timing metrics, before the district join."""
        return features.sold_metrics(self.cleaned_sold)

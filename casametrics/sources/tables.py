"""Readers for the staged property-market tables.

The tables are Parquet folders named after the table (``<dir>/<name>.parquet``).
Readers are lazy: they only declare scans, so Catalyst prunes columns and
pushes filters into each scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from casametrics import presets
from casametrics.functions.expressions import nan_to_null

EXPORT_FILES = "export_files"
LISTING_LINES = "listing_export"
SOLD_LINES = "sold_export"
MORTGAGE_RATES = "mortgage_rates"
SCHOOL_DISTRICTS = "school_districts"

# Declared schema of an export line: the staged tables carry it, and staged CSV
# files are cast to it. Names and order are those of the exports.
EXPORT_SCHEMA = (
    "ListingKey bigint, file_id bigint, ListingId string, ModificationTimestamp timestamp_ntz, "
    "MlsStatus string, PropertyType string, PropertySubType string, City string, "
    "CountyOrParish string, PostalCode string, StateOrProvince string, MLSAreaMajor string, "
    "ListOfficeName string, BuyerOfficeName string, ListingContractDate string, "
    "PurchaseContractDate string, CloseDate string, ContractStatusChangeDate string, "
    "ClosePrice string, LivingArea string, DaysOnMarket string, BedroomsTotal string, "
    "BathroomsTotalInteger string, ListPrice double, OriginalListPrice double, "
    "LotSizeAcres double, YearBuilt double, Latitude double, Longitude double, "
    "WaterfrontYN string, BasementYN string, BelowGradeFinishedArea double, "
    "PublicRemarks string, LivingArea_1 string, LotSizeAcres_1 double, YearBuilt_1 double, "
    "BusinessType string, CoveredSpaces double, MiddleOrJuniorSchoolDistrict string, "
    "TaxYear double, FireplacesTotal double, TaxAnnualAmount double, "
    "AboveGradeFinishedArea double, ElementarySchoolDistrict string, "
    "CoBuyerAgentFirstName string, BuyerAgencyCompensation string, "
    "BuyerAgencyCompensationType string, BuilderName string, LotSizeDimensions string, "
    "BuildingAreaTotal double"
)


EXPORT_FILES_SCHEMA = (
    "file_id bigint, board string, dataset string, period string, variant string, "
    "file_name string, header string, staged_at timestamp_ntz"
)
MORTGAGE_RATES_SCHEMA = "observation_date date, weekly_rate double"
SCHOOL_DISTRICTS_SCHEMA = (
    "district_id bigint, DistrictName string, DistrictType string, crs string, "
    "coordinates array<array<array<array<double>>>>"
)

# Declared schema per staged table; reads use it instead of inferring from file footers.
TABLE_SCHEMAS = {
    EXPORT_FILES: EXPORT_FILES_SCHEMA,
    LISTING_LINES: EXPORT_SCHEMA,
    SOLD_LINES: EXPORT_SCHEMA,
    MORTGAGE_RATES: MORTGAGE_RATES_SCHEMA,
    SCHOOL_DISTRICTS: SCHOOL_DISTRICTS_SCHEMA,
}


def export_columns() -> list[tuple[str, str]]:
    """``(name, type)`` pairs of the declared export schema, in order."""
    return [tuple(item.strip().split(" ", 1)) for item in EXPORT_SCHEMA.split(",")]


@dataclass(frozen=True)
class MarketTables:
    """Locates the staged tables in one folder and reads them on demand."""

    spark: SparkSession
    data_dir: str

    def read(self, name: str) -> DataFrame:
        reader = self.spark.read
        if name in TABLE_SCHEMAS:
            reader = reader.schema(TABLE_SCHEMAS[name])
        return reader.parquet(f"{self.data_dir.rstrip('/')}/{name}.parquet")

    def export_files(self) -> DataFrame:
        return self.read(EXPORT_FILES)

    def listing_lines(self) -> DataFrame:
        return self.read(LISTING_LINES)

    def sold_lines(self) -> DataFrame:
        return self.read(SOLD_LINES)

    def mortgage_rates(self) -> DataFrame:
        return self.read(MORTGAGE_RATES)

    def school_districts(self) -> DataFrame:
        return self.read(SCHOOL_DISTRICTS)

    def export_lines(self) -> DataFrame:
        """All export lines of both datasets, missing-value tokens nulled."""
        return read_exports(self.listing_lines(), self.sold_lines())


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def null_missing_values(df: DataFrame, tokens=presets.MISSING_TOKENS) -> DataFrame:
    """Null the CSV missing-value tokens in every text column and NaN in every
    floating-point column; other values pass unchanged and the schema is kept.

    The projection is one SQL expression list, parsed once by Spark, which keeps
    plan construction cheap for wide exports.
    """
    token_list = ", ".join(_sql_literal(t) for t in tokens)
    out = []
    for field in df.schema.fields:
        name = f"`{field.name}`"
        if isinstance(field.dataType, StringType):
            out.append(f"CASE WHEN {name} IN ({token_list}) THEN NULL ELSE {name} END AS {name}")
        elif isinstance(field.dataType, (DoubleType, FloatType)):
            out.append(f"CASE WHEN isnan({name}) THEN NULL ELSE {name} END AS {name}")
        else:
            out.append(name)
    return df.selectExpr(*out)


def read_exports(listing_lines: DataFrame, sold_lines: DataFrame) -> DataFrame:
    """Stack listing and sold export lines under a leading ``dataset`` column.

    Both inputs carry the declared export schema; nothing is inferred. The
    union is by name, so a column missing from one side becomes null.
    """
    listing = listing_lines.select(F.lit(presets.LISTING).alias("dataset"), "*")
    sold = sold_lines.select(F.lit(presets.SOLD).alias("dataset"), "*")
    return null_missing_values(listing.unionByName(sold, allowMissingColumns=True))


def weekly_rate_series(mortgage_rates: DataFrame) -> DataFrame:
    """Weekly 30-year fixed rates as ``(date, rate_30yr_fixed)``; weeks without a rate dropped."""
    rate = nan_to_null(F.col("weekly_rate"))
    return mortgage_rates.select(
        F.col("observation_date").alias("date"),
        rate.alias("rate_30yr_fixed"),
    ).where(F.col("rate_30yr_fixed").isNotNull())


def read_rate_series_csv(spark: SparkSession, path: str) -> DataFrame:
    """Weekly rates from a staged two-column CSV (date, rate), columns taken by position.

    The date must be ``yyyy-MM-dd`` and the rate a number; anything else becomes
    null, and weeks without a rate are dropped.
    """
    text = spark.read.options(header="true").schema("c0 string, c1 string").csv(path)
    return text.select(
        F.expr("try_to_date(c0, 'yyyy-MM-dd')").alias("date"),
        F.expr("try_cast(trim(c1) AS DOUBLE)").alias("rate_30yr_fixed"),
    ).where(F.col("rate_30yr_fixed").isNotNull() & ~F.isnan("rate_30yr_fixed"))

"""Mortgage-rate enrichment: monthly averages of the weekly series and the month join.

The monthly table has one row per calendar month, so it stays a few hundred
rows whatever the data volume; Spark's size-based join selection broadcasts it
and the record side never shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casametrics import presets
from casametrics.functions.expressions import month_start, parse_date_text, round_half_even
from casametrics.operators.combine import for_every_dataset

# Which date gives a record its month, per dataset.
EVENT_DATE = {presets.SOLD: "CloseDate", presets.LISTING: "ListingContractDate"}


def monthly_average_rate(weekly: DataFrame, places: int = 4) -> DataFrame:
    """Unweighted mean of each month's weekly rates, rounded half to even; empty months give no row."""
    return weekly.groupBy(month_start("date").alias("year_month")).agg(
        round_half_even(F.avg("rate_30yr_fixed"), places).alias("rate_30yr_fixed")
    )


def event_month(parse: bool = True) -> F.Column:
    """First day of the month of the record's event date (close for sales, listing for listings)."""
    def date_of(name: str) -> F.Column:
        return parse_date_text(name) if parse else F.col(name)

    return month_start(
        F.when(F.col("dataset") == presets.SOLD, date_of(EVENT_DATE[presets.SOLD]))
        .when(F.col("dataset") == presets.LISTING, date_of(EVENT_DATE[presets.LISTING]))
    )


def join_monthly_rates(records: DataFrame, monthly: DataFrame, parse: bool = True) -> DataFrame:
    """Add ``year_month`` and that month's ``rate_30yr_fixed``; every record is kept exactly once.

    It is an equality join on the month: a month without an average gets null.
    """
    keyed = records.withColumn("year_month", event_month(parse))
    return keyed.join(monthly.select("year_month", "rate_30yr_fixed"), "year_month", "left").select(
        *records.columns, "year_month", "rate_30yr_fixed"
    )


def rate_join_validation(enriched: DataFrame) -> DataFrame:
    """Rows per dataset left without a rate; ``passed`` only when no dataset has any."""
    counts = enriched.groupBy("dataset").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("rate_30yr_fixed").isNull()).alias("rows_without_rate"),
    )
    counts = for_every_dataset(counts, "row_count", "rows_without_rate")
    passed = F.bool_and(F.col("rows_without_rate") == 0).over(Window.partitionBy())
    return counts.select("dataset", "row_count", "rows_without_rate", passed.alias("passed"))


def export_month_range(enriched: DataFrame) -> DataFrame:
    """First and last non-null month key of each dataset."""
    return for_every_dataset(enriched.groupBy("dataset").agg(
        F.min("year_month").alias("first_month"), F.max("year_month").alias("last_month")
    ))


def latest_monthly_rates(monthly: DataFrame, months: int = 10) -> DataFrame:
    """The ``months`` most recent monthly averages, newest first."""
    return monthly.orderBy(F.col("year_month").desc()).limit(months)


# ---- reference SQL (DuckDB) over the staged tables, used to test the jobs ----------


def _rates_ctes() -> str:
    return f"""
weekly AS (SELECT observation_date AS date, weekly_rate AS rate_30yr_fixed FROM mortgage_rates
           WHERE weekly_rate IS NOT NULL AND NOT isnan(weekly_rate)),
monthly AS (SELECT CAST(date_trunc('month', date) AS DATE) AS year_month,
                   round_even(avg(rate_30yr_fixed) * 10000, 0) / 10000 AS rate_30yr_fixed
            FROM weekly GROUP BY 1)"""


def _enriched_ctes() -> str:
    from casametrics.operators.cleaning import sql_parse_date
    from casametrics.operators.combine import COMBINED_EXPORTS_CTES

    return f"""{COMBINED_EXPORTS_CTES},{_rates_ctes()},
keyed AS (
  SELECT *, CAST(date_trunc('month', CASE
      WHEN dataset = '{presets.SOLD}' THEN {sql_parse_date(EVENT_DATE[presets.SOLD])}
      WHEN dataset = '{presets.LISTING}' THEN {sql_parse_date(EVENT_DATE[presets.LISTING])} END) AS DATE) AS year_month
  FROM combined),
enriched AS (SELECT keyed.*, monthly.rate_30yr_fixed FROM keyed LEFT JOIN monthly ON keyed.year_month = monthly.year_month)"""


# CTEs ``weekly`` and ``monthly`` over the rate table alone.
RATES_CTES = _rates_ctes()
# Combined CTEs followed by ``weekly``, ``monthly``, ``keyed`` and ``enriched``.
ENRICHED_CTES = _enriched_ctes()

WEEKLY_RATE_SERIES_SQL = f"WITH {RATES_CTES}\nSELECT * FROM weekly"
MONTHLY_AVERAGE_RATE_SQL = f"WITH {RATES_CTES}\nSELECT * FROM monthly"
LATEST_MONTHLY_RATES_SQL = f"WITH {RATES_CTES}\nSELECT * FROM monthly ORDER BY year_month DESC LIMIT 10"
ENRICH_WITH_MORTGAGE_RATES_SQL = f"WITH {ENRICHED_CTES}\nSELECT * FROM enriched"
JOIN_MONTHLY_RATES_SQL = f"""WITH {ENRICHED_CTES}
SELECT dataset, ListingKey, file_id, year_month, rate_30yr_fixed FROM enriched"""
RATE_JOIN_VALIDATION_SQL = f"""WITH {ENRICHED_CTES},
counts AS (SELECT dataset, count(*) AS row_count, count_if(rate_30yr_fixed IS NULL) AS rows_without_rate
           FROM enriched GROUP BY dataset)
SELECT *, bool_and(rows_without_rate = 0) OVER () AS passed FROM counts"""
EXPORT_MONTH_RANGE_SQL = f"""WITH {ENRICHED_CTES}
SELECT dataset, min(year_month) AS first_month, max(year_month) AS last_month FROM enriched GROUP BY dataset"""

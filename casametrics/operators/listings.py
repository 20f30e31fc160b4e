"""Reports on listings: the current record of each one, and what happened to it.

``current_listing_records`` is the base of the inventory, brokerage and
valuation reports; the other reports read the cleaned lines directly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casametrics import presets
from casametrics.functions.expressions import flag, month_label, month_start, parse_date_text, whole_days_between
from casametrics.operators.quantiles import exact_quantiles
from casametrics.session import materialize

MONTH = presets.MONTH_LABEL
COUNTY = "CountyOrParish"


def current_listing_records(cleaned: DataFrame) -> DataFrame:
    """One row per listing: a sold row if there is any, then the latest modified, then the largest file.

    ``file_count`` is the number of export files that hold the listing.
    """
    rank = F.struct(F.col("dataset") == presets.SOLD, "ModificationTimestamp", "file_id")
    best = cleaned.groupBy("ListingKey").agg(
        F.max_by(F.struct(*cleaned.columns), rank).alias("best"),
        F.size(F.collect_set("file_id")).cast("long").alias("file_count"),
    )
    return best.select("best.*", "file_count")


def _months(first_period: str, last_period: str) -> list[tuple[int, int]]:
    first, last = (int(p[:4]) * 12 + int(p[4:]) - 1 for p in (first_period, last_period))
    return [(m // 12, m % 12 + 1) for m in range(first, last + 1)]


def months_of_supply(
    current: DataFrame, first_period: str = presets.FIRST_PERIOD, last_period: str = presets.LAST_PERIOD
) -> DataFrame:
    """Homes for sale at each month's end, sales closed in it, and their ratio, per county.

    One aggregation counts all months side by side, so no record is repeated per month.
    """
    left = F.least("PurchaseContractDate", "CloseDate")
    unsold = left.isNull() & flag(F.col("MlsStatus") == "Active")
    left = F.coalesce(left, F.col("ContractStatusChangeDate"))
    months = []
    for year, month in _months(first_period, last_period):
        start = F.lit(f"{year}-{month:02d}-01").cast("timestamp_ntz")
        end = F.lit(f"{year + month // 12}-{month % 12 + 1:02d}-01").cast("timestamp_ntz")
        active = (F.col("ListingContractDate") < end) & (unsold | (left >= end))
        closed = (F.col("dataset") == presets.SOLD) & (F.col("CloseDate") >= start) & (F.col("CloseDate") < end)
        months.append(F.struct(
            F.lit(f"{year}-{month:02d}").alias(MONTH),
            F.count_if(active).alias("active_listings"),
            F.count_if(closed).alias("closed_sales"),
        ))
    wide = current.dropna(subset=[COUNTY]).groupBy(COUNTY).agg(F.array(*months).alias("months"))
    return wide.select(COUNTY, F.inline("months")).withColumn(
        "months_of_supply", F.try_divide("active_listings", "closed_sales"))


def office_market_share(current: DataFrame) -> DataFrame:
    """Sides, volume, share and rank of every office per county and closing year.

    A sale counts for the office on each of its sides, twice when both are the same office.
    """
    sales = current.where(
        (F.col("dataset") == presets.SOLD) & (F.col("ClosePrice") > 0)
        & F.col("CloseDate").isNotNull() & F.col(COUNTY).isNotNull()
    )
    sides = F.array(*[
        F.struct(F.col(name).alias("office_name"), F.lit(listing).alias("listing"), F.lit(1 - listing).alias("buying"))
        for name, listing in (("ListOfficeName", 1), ("BuyerOfficeName", 0))
    ])
    keys = [COUNTY, "close_year"]
    offices = (
        sales.select(COUNTY, F.year("CloseDate").alias("close_year"), "ClosePrice", F.inline(sides))
        .where(F.col("office_name").isNotNull())
        .groupBy(*keys, "office_name")
        .agg(F.sum("listing").alias("listing_sides"), F.sum("buying").alias("buying_sides"),
             F.sum("ClosePrice").alias("volume"))
    )
    market = Window.partitionBy(*keys)
    return offices.select(
        "*",
        (F.col("volume") / F.sum("volume").over(market)).alias("market_share"),
        F.rank().over(market.orderBy(F.col("volume").desc())).cast("long").alias("market_rank"),
    )


def _counts_and_median(rows: DataFrame, keys: list[str], value: str, median: str, **counts: Column) -> DataFrame:
    """Per group of non-null ``keys``: the given counts and the exact median of ``value``.

    Rows are first counted per group and value, and both results come from those counts.
    """
    by_value = materialize(rows.groupBy(*keys, value).agg(
        F.count(value).alias("__values"), *[c.alias(name) for name, c in counts.items()]))
    totals = by_value.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in counts])
    medians = exact_quantiles(by_value, keys, value, [0.5], weight="__values", precounted=True, output_names=[median])
    return totals.join(medians.drop("n"), keys, "left").select(*keys, *counts, median)


def list_price_reductions(cleaned_listing: DataFrame) -> DataFrame:
    """Listings per city and month, those offered below their original price, and the median cut in percent."""
    original, price = F.col("OriginalListPrice"), F.col("ListPrice")
    cut = F.when((original > 0) & (price < original), 100 * (original - price) / original)
    rows = cleaned_listing.dropna(subset=["City"]).select(
        "City", month_label("ListingContractDate").alias(MONTH), cut.alias("cut"))
    return _counts_and_median(rows, ["City", MONTH], "cut", "median_cut_pct",
                              listings=F.count("*"), reduced_listings=F.count("cut"))


def listing_to_sale_conversion(cleaned_listing: DataFrame, sold_lines: DataFrame) -> DataFrame:
    """Per listing month: listings, those whose key is among ``sold_lines``, and the median days to close."""
    closes = sold_lines.groupBy("ListingKey").agg(F.min(parse_date_text("CloseDate")).alias("closed_at"))
    listings = cleaned_listing.select("ListingKey", "ListingContractDate")
    joined = listings.join(closes.withColumn("is_sold", F.lit(True)), "ListingKey", "left").select(
        month_label("ListingContractDate").alias(MONTH), "is_sold",
        whole_days_between("ListingContractDate", "closed_at").cast("double").alias("days"),
    )
    found = _counts_and_median(joined, [MONTH], "days", "median_days_to_close",
                               listings=F.count("*"), converted=F.count("is_sold"))
    return found.select(MONTH, "listings", "converted", (F.col("converted") / F.col("listings")).alias("conversion_share"),
                        "median_days_to_close")


def mortgage_payment_trend(cleaned_sold: DataFrame, monthly_rates: DataFrame, financed: float = 0.8,
                           payments: int = 360) -> DataFrame:
    """Median close price per county and month, the level monthly payment on its financed
    share at the month's rate, and that payment's change against twelve months earlier."""
    keys = [COUNTY, "year_month"]
    sales = cleaned_sold.where(F.col("ClosePrice") > 0).select(COUNTY, month_start("CloseDate").alias("year_month"), "ClosePrice")
    medians = exact_quantiles(sales, keys, "ClosePrice", [0.5], output_names=["median_close_price"],
                              count_name="closed_sales")
    interest = F.col("rate_30yr_fixed") / 1200
    factor = F.when(interest == 0, F.lit(1.0 / payments)).otherwise(
        F.try_divide(interest, 1 - F.pow(1 + interest, F.lit(-payments))))
    trend = medians.join(monthly_rates, "year_month", "left").select(
        *keys, "closed_sales", "median_close_price", "rate_30yr_fixed",
        (financed * F.col("median_close_price") * factor).alias("median_payment"),
    )
    month_number = F.year("year_month") * 12 + F.month("year_month")
    year_before = Window.partitionBy(COUNTY).orderBy(month_number).rangeBetween(-12, -12)
    change = F.try_divide(F.col("median_payment"), F.max("median_payment").over(year_before)) - 1
    return trend.withColumn("payment_change_pct", 100 * change)


# ---- reference SQL (DuckDB) over the staged tables, used to test the jobs ----------


def _current_ctes() -> str:
    from casametrics.operators.cleaning import CLEANED_EXPORTS_CTES

    return f"""{CLEANED_EXPORTS_CTES},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ListingKey
              ORDER BY dataset = '{presets.SOLD}' DESC, ModificationTimestamp DESC, file_id DESC) AS pos
  FROM cleaned),
current_records AS (
  SELECT r.* EXCLUDE (pos), n.file_count FROM ranked r
  JOIN (SELECT ListingKey, count(DISTINCT file_id) AS file_count FROM cleaned GROUP BY 1) n USING (ListingKey)
  WHERE pos = 1)"""


# Cleaned CTEs followed by ``ranked`` and ``current_records``.
CURRENT_CTES = _current_ctes()
CURRENT_LISTING_RECORDS_SQL = f"WITH {CURRENT_CTES}\nSELECT * FROM current_records"

MONTHS_OF_SUPPLY_SQL = f"""WITH {CURRENT_CTES},
months AS (SELECT m::TIMESTAMP AS first_day, m::TIMESTAMP + INTERVAL 1 MONTH AS next_day
           FROM generate_series(strptime('{presets.FIRST_PERIOD}', '%Y%m'), strptime('{presets.LAST_PERIOD}', '%Y%m'),
                                INTERVAL 1 MONTH) t(m)),
stays AS (SELECT *, CASE WHEN PurchaseContractDate IS NOT NULL OR CloseDate IS NOT NULL
                           THEN least(PurchaseContractDate, CloseDate)
                         WHEN MlsStatus = 'Active' THEN TIMESTAMP '9999-01-01'
                         ELSE ContractStatusChangeDate END AS left_at
          FROM current_records WHERE CountyOrParish IS NOT NULL),
counted AS (
  SELECT CountyOrParish, strftime(first_day, '%Y-%m') AS YrMo,
         count_if(ListingContractDate < next_day AND left_at >= next_day)::BIGINT AS active_listings,
         count_if(dataset = '{presets.SOLD}' AND CloseDate >= first_day AND CloseDate < next_day)::BIGINT AS closed_sales
  FROM stays CROSS JOIN months GROUP BY ALL)
SELECT *, CASE WHEN closed_sales > 0 THEN active_listings / closed_sales END AS months_of_supply FROM counted"""

OFFICE_MARKET_SHARE_SQL = f"""WITH {CURRENT_CTES},
sales AS (SELECT *, year(CloseDate) AS close_year FROM current_records
          WHERE dataset = '{presets.SOLD}' AND ClosePrice > 0 AND CloseDate IS NOT NULL AND CountyOrParish IS NOT NULL),
sides AS (SELECT CountyOrParish, close_year, ListOfficeName AS office_name, 1 AS listing, ClosePrice FROM sales
          UNION ALL SELECT CountyOrParish, close_year, BuyerOfficeName, 0, ClosePrice FROM sales),
offices AS (SELECT CountyOrParish, close_year, office_name, sum(listing)::BIGINT AS listing_sides,
                   sum(1 - listing)::BIGINT AS buying_sides, sum(ClosePrice) AS volume
            FROM sides WHERE office_name IS NOT NULL GROUP BY ALL)
SELECT *, volume / sum(volume) OVER (PARTITION BY CountyOrParish, close_year) AS market_share,
       rank() OVER (PARTITION BY CountyOrParish, close_year ORDER BY volume DESC) AS market_rank
FROM offices"""


def _report_sql() -> tuple[str, str, str]:
    from casametrics.operators.cleaning import CLEANED_EXPORTS_CTES, sql_parse_date
    from casametrics.operators.rates import RATES_CTES

    reductions = f"""WITH {CLEANED_EXPORTS_CTES},
cuts AS (SELECT City, coalesce(strftime(ListingContractDate, '%Y-%m'), 'NaT') AS YrMo,
                CASE WHEN OriginalListPrice > 0 AND ListPrice < OriginalListPrice
                     THEN 100 * (OriginalListPrice - ListPrice) / OriginalListPrice END AS cut
         FROM cleaned WHERE dataset = '{presets.LISTING}' AND City IS NOT NULL)
SELECT City, YrMo, count(*) AS listings, count(cut) AS reduced_listings, median(cut) AS median_cut_pct
FROM cuts GROUP BY ALL"""
    conversion = f"""WITH {CLEANED_EXPORTS_CTES},
closes AS (SELECT s.ListingKey, min({sql_parse_date("CloseDate")}) AS closed_at
           FROM sold_export s JOIN chosen_files f USING (file_id) WHERE f.dataset = '{presets.SOLD}' GROUP BY 1),
joined AS (SELECT coalesce(strftime(ListingContractDate, '%Y-%m'), 'NaT') AS YrMo, closes.ListingKey AS sold_key,
                  floor(date_diff('microsecond', ListingContractDate, closed_at) / 86400000000.0) AS days
           FROM cleaned LEFT JOIN closes USING (ListingKey) WHERE dataset = '{presets.LISTING}')
SELECT YrMo, count(*) AS listings, count(sold_key) AS converted, count(sold_key) / count(*) AS conversion_share,
       median(days) AS median_days_to_close
FROM joined GROUP BY 1"""
    payments = f"""WITH {CLEANED_EXPORTS_CTES},{RATES_CTES},
medians AS (SELECT CountyOrParish, CAST(date_trunc('month', CloseDate) AS DATE) AS year_month, count(*) AS closed_sales,
                   median(ClosePrice) AS median_close_price
            FROM cleaned WHERE dataset = '{presets.SOLD}' AND ClosePrice > 0 AND CloseDate IS NOT NULL
              AND CountyOrParish IS NOT NULL GROUP BY ALL),
paid AS (SELECT m.*, r.rate_30yr_fixed, 0.8 * median_close_price * (rate_30yr_fixed / 1200)
                  / (1 - pow(1 + rate_30yr_fixed / 1200, -360)) AS median_payment
         FROM medians m LEFT JOIN monthly r USING (year_month))
SELECT p.*, 100 * (p.median_payment / b.median_payment - 1) AS payment_change_pct
FROM paid p LEFT JOIN paid b ON b.CountyOrParish = p.CountyOrParish
  AND b.year_month = CAST(p.year_month - INTERVAL 12 MONTH AS DATE)"""
    return reductions, conversion, payments


LIST_PRICE_REDUCTIONS_SQL, LISTING_TO_SALE_CONVERSION_SQL, MORTGAGE_PAYMENT_TREND_SQL = _report_sql()

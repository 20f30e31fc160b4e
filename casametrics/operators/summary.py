"""Monthly market summaries for the dashboard.

The dashboard table is defined as four group-bys (new listings, price metrics,
days on market, list-price ratio) joined by full outer joins on five keys. Here
it is one union of listing and sale rows and one aggregation: each sale carries
its price, days and ratio only where the matching validity rule holds, so the
separate subsets become nulls that the aggregates skip. The exact median comes
from the distributed quantile operator and joins back on the keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casametrics import presets
from casametrics.functions.expressions import (
    flag,
    month_label,
    month_start,
    positive_list_ratio,
    round_half_even,
    safe_divide,
    valid_for,
    with_validity_flags,
)
from casametrics.operators.quantiles import FIELD, approx_median, column_quantiles, exact_quantiles
from casametrics.session import materialize

KEYS = list(presets.SUMMARY_KEYS)
MONTH = presets.MONTH_LABEL


def _valid(name: str) -> Column:
    return valid_for(name)


def _drop_null_keys(df: DataFrame, keys) -> DataFrame:
    return df.dropna(subset=list(keys))


def market_rows(cleaned_listing: DataFrame, cleaned_sold: DataFrame, carry=()) -> DataFrame:
    """Listing and sale rows on the summary keys, with each measure null where its rule fails.

    Sales invalid for both price and days form no group, as in the joined definition.
    ``carry`` names extra columns kept on every row (e.g. the export file).
    """
    listings = cleaned_listing.select(
        *carry,
        *KEYS,
        month_label("ListingContractDate").alias(MONTH),
        F.lit(1).alias("is_listing"),
        F.lit(None).cast("double").alias("price"),
        F.lit(None).cast("double").alias("days"),
        F.lit(None).cast("double").alias("ratio"),
    )
    price_ok, days_ok = _valid("invalid_price_flag"), _valid("invalid_dom_flag")
    sales = with_validity_flags(cleaned_sold).where(price_ok | days_ok).select(
        *carry,
        *KEYS,
        month_label("CloseDate").alias(MONTH),
        F.lit(0).alias("is_listing"),
        F.when(price_ok, F.col("ClosePrice")).alias("price"),
        F.when(days_ok, F.col("DaysOnMarket")).alias("days"),
        positive_list_ratio().alias("ratio"),
    )
    return _drop_null_keys(listings.unionByName(sales), KEYS)


def market_summary(
    cleaned_listing: DataFrame,
    cleaned_sold: DataFrame,
    approximate_median: bool = False,
    rounded: bool = True,
) -> DataFrame:
    """One row per city, county, postal code, subtype and month: listings, sales,
    median price, mean days on market and mean close-to-original-list ratio.

    With ``approximate_median`` it is a single aggregation. Otherwise the rows are
    read once: a pre-aggregation by (keys, price) carries every
    metric's partial sums, and both the per-group metrics and the exact median
    (weighted by the price multiplicities) are derived from it.
    """
    keys = [*KEYS, MONTH]
    rows = market_rows(cleaned_listing, cleaned_sold)
    if approximate_median:
        metrics = rows.groupBy(*keys).agg(
            F.sum("is_listing").cast("long").alias("NewListings"),
            F.count("price").alias("ClosedSales"),
            F.avg("days").alias("AvgDaysOnMarket"),
            F.avg("ratio").alias("AvgCloseToOriginalListRatio"),
            approx_median("price").alias("MedianClosePrice"),
        )
        return _summary_columns(metrics, rounded)
    partial = materialize(market_partials(rows))
    metrics, medians = summary_parts(partial)
    return summary_from_parts(metrics, medians, rounded)


def market_partials(rows: DataFrame, carry=()) -> DataFrame:
    """Partial sums of every summary metric per summary key and close price (and ``carry``).

    Sums of partials give the metrics, and the price multiplicities give the
    exact median, so partials of different batches or files can be combined.
    """
    return rows.groupBy(*carry, *KEYS, MONTH, "price").agg(
        F.sum("is_listing").cast("long").alias("listings"),
        F.count("price").alias("priced"),
        F.sum("days").alias("days_sum"),
        F.count("days").alias("days_n"),
        F.sum("ratio").alias("ratio_sum"),
        F.count("ratio").alias("ratio_n"),
    )


def summary_parts(partial: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-key metrics and exact medians from market partials (one row per key and price)."""
    keys = [*KEYS, MONTH]
    metrics = partial.groupBy(*keys).agg(
        F.sum("listings").cast("long").alias("NewListings"),
        F.sum("priced").cast("long").alias("ClosedSales"),
        F.try_divide(F.sum("days_sum"), F.sum("days_n")).alias("AvgDaysOnMarket"),
        F.try_divide(F.sum("ratio_sum"), F.sum("ratio_n")).alias("AvgCloseToOriginalListRatio"),
    )
    medians = exact_quantiles(
        partial, keys, "price", [0.5], weight="priced", output_names=["MedianClosePrice"], precounted=True
    ).drop("n")
    return metrics, medians


def summary_from_parts(metrics: DataFrame, medians: DataFrame, rounded: bool = True) -> DataFrame:
    return _summary_columns(metrics.join(medians, [*KEYS, MONTH], "left"), rounded)


def _summary_columns(out: DataFrame, rounded: bool) -> DataFrame:
    keys = [*KEYS, MONTH]
    median, days, ratio = F.col("MedianClosePrice"), F.col("AvgDaysOnMarket"), F.col("AvgCloseToOriginalListRatio")
    if rounded:
        median, days, ratio = round_half_even(median, 0), round_half_even(days, 1), round_half_even(ratio, 4)
    return out.select(
        *keys,
        "NewListings",
        median.alias("MedianClosePrice"),
        "ClosedSales",
        days.alias("AvgDaysOnMarket"),
        ratio.alias("AvgCloseToOriginalListRatio"),
    ).orderBy(*keys)


def new_listings_by_month(cleaned_listing: DataFrame) -> DataFrame:
    """Listing rows per summary key and listing month, quality flags ignored."""
    rows = cleaned_listing.select(*KEYS, month_label("ListingContractDate").alias(MONTH))
    return _drop_null_keys(rows, KEYS).groupBy(*KEYS, MONTH).agg(F.count("*").alias("NewListings"))


def _sales_by_close_month(cleaned_sold: DataFrame, valid_flag: str, *measures: Column) -> DataFrame:
    rows = with_validity_flags(cleaned_sold).where(_valid(valid_flag)).select(
        *KEYS, month_label("CloseDate").alias(MONTH), *measures
    )
    return _drop_null_keys(rows, KEYS)


def monthly_price_metrics(cleaned_sold: DataFrame) -> DataFrame:
    """Exact median close price and closed-sale count of price-valid sales per key and close month."""
    rows = _sales_by_close_month(cleaned_sold, "invalid_price_flag", F.col("ClosePrice"))
    keys = [*KEYS, MONTH]
    by_price = materialize(rows.groupBy(*keys, "ClosePrice").agg(F.count("ClosePrice").alias("sales")))
    groups = by_price.groupBy(*keys).agg(F.sum("sales").alias("ClosedSales"))
    medians = exact_quantiles(by_price, keys, "ClosePrice", [0.5], weight="sales", precounted=True,
                              output_names=["MedianClosePrice"]).drop("n")
    return groups.join(medians, keys, "left").select(*keys, "MedianClosePrice", "ClosedSales")


def monthly_days_on_market(cleaned_sold: DataFrame) -> DataFrame:
    """Mean days on market of days-valid sales per key and close month."""
    rows = _sales_by_close_month(cleaned_sold, "invalid_dom_flag", F.col("DaysOnMarket"))
    return rows.groupBy(*KEYS, MONTH).agg(F.avg("DaysOnMarket").alias("AvgDaysOnMarket"))


def monthly_list_ratio(cleaned_sold: DataFrame) -> DataFrame:
    """Mean of per-sale close-to-original-list ratios of price-valid sales per key and close month."""
    rows = _sales_by_close_month(cleaned_sold, "invalid_price_flag", positive_list_ratio().alias("ratio"))
    return rows.groupBy(*KEYS, MONTH).agg(F.avg("ratio").alias("AvgCloseToOriginalListRatio"))


def sold_above_below_list(cleaned_sold: DataFrame) -> DataFrame:
    """Per close month: price-valid sales closing above, at or below a positive list price."""
    price, listed = F.col("ClosePrice"), F.col("ListPrice")
    rows = with_validity_flags(cleaned_sold).where(
        _valid("invalid_price_flag") & price.isNotNull() & flag(listed > 0)
    ).select(month_label("CloseDate").alias(MONTH), price, listed)
    counts = rows.groupBy(MONTH).agg(
        F.count_if(price > listed).alias("above"),
        F.count_if(price == listed).alias("at_list"),
        F.count_if(price < listed).alias("below"),
    )
    total = F.col("above") + F.col("at_list") + F.col("below")
    return counts.select("*", safe_divide(F.col("above"), total).alias("share_above"))


def market_summary_with_rates(
    cleaned_listing: DataFrame, cleaned_sold: DataFrame, monthly_rates: DataFrame
) -> DataFrame:
    """Per county and month: new listings, closed sales, exact median price and the month's rate."""
    keys = ["CountyOrParish", "year_month"]
    listings = cleaned_listing.select(
        "CountyOrParish", month_start("ListingContractDate").alias("year_month"),
        F.lit(1).alias("is_listing"), F.lit(None).cast("double").alias("price"),
    )
    sales = with_validity_flags(cleaned_sold).where(_valid("invalid_price_flag")).select(
        "CountyOrParish", month_start("CloseDate").alias("year_month"),
        F.lit(0).alias("is_listing"), F.col("ClosePrice").alias("price"),
    )
    rows = listings.unionByName(sales).dropna(subset=keys)
    by_price = materialize(rows.groupBy(*keys, "price").agg(
        F.sum("is_listing").alias("listings"), F.count("price").alias("sales")
    ))
    metrics = by_price.groupBy(*keys).agg(
        F.sum("listings").alias("NewListings"), F.sum("sales").alias("ClosedSales")
    )
    medians = exact_quantiles(by_price, keys, "price", [0.5], weight="sales", precounted=True,
                              output_names=["MedianClosePrice"]).drop("n")
    return (
        metrics.join(medians, keys, "left")
        .join(monthly_rates, "year_month", "left")
        .select(*keys, "NewListings", "ClosedSales", "MedianClosePrice", "rate_30yr_fixed")
    )


def district_market_summary(filtered_features: DataFrame) -> DataFrame:
    """Per school district and close month, after outlier removal: sales with a price,
    exact median price and exact median price per square foot, all from one quantile pass
    (a constant presence field keeps months whose prices are all missing)."""
    keys = ["SchoolDistrict", MONTH]
    fields = ["ClosePrice", "PricePerSqFt", "__rows"]
    rows = filtered_features.where(F.col("SchoolDistrict").isNotNull()).select(
        *keys, "ClosePrice", "PricePerSqFt", F.lit(0.0).alias("__rows")
    )
    medians = column_quantiles(rows, keys, fields, [0.5], ["median"])
    wide = medians.groupBy(*keys).pivot(FIELD, fields).agg(F.first("n").alias("n"), F.first("median").alias("median"))
    return wide.select(
        *keys,
        F.coalesce(F.col("ClosePrice_n"), F.lit(0)).cast("long").alias("ClosedSales"),
        F.col("ClosePrice_median").alias("MedianClosePrice"),
        F.col("PricePerSqFt_median").alias("MedianPricePerSqFt"),
    )


# ---- reference SQL (DuckDB) over the staged tables, used to test the jobs ----------


def _summary_sql() -> str:
    from casametrics.operators.cleaning import CLEANED_EXPORTS_CTES

    keys = ", ".join(KEYS)
    not_null = " AND ".join(f"{k} IS NOT NULL" for k in KEYS)
    return f"""WITH {CLEANED_EXPORTS_CTES},
listing AS (SELECT *, coalesce(strftime(ListingContractDate, '%Y-%m'), 'NaT') AS YrMo
            FROM cleaned WHERE dataset = '{presets.LISTING}' AND {not_null}),
sold AS (SELECT *, coalesce(strftime(CloseDate, '%Y-%m'), 'NaT') AS YrMo
         FROM cleaned WHERE dataset = '{presets.SOLD}' AND {not_null}),
new_listings AS (SELECT {keys}, YrMo, count(*) AS NewListings FROM listing GROUP BY ALL),
price_metrics AS (SELECT {keys}, YrMo, median(ClosePrice) AS MedianClosePrice, count(ClosePrice) AS ClosedSales
                  FROM sold WHERE NOT invalid_price_flag GROUP BY ALL),
dom_metrics AS (SELECT {keys}, YrMo, avg(DaysOnMarket) AS AvgDaysOnMarket
                FROM sold WHERE NOT invalid_dom_flag GROUP BY ALL),
ratio_metrics AS (SELECT {keys}, YrMo,
                    avg(CASE WHEN OriginalListPrice > 0 THEN ClosePrice / OriginalListPrice END)
                      AS AvgCloseToOriginalListRatio
                  FROM sold WHERE NOT invalid_price_flag GROUP BY ALL),
joined AS (
  SELECT * FROM new_listings
  FULL OUTER JOIN price_metrics USING ({keys}, YrMo)
  FULL OUTER JOIN dom_metrics USING ({keys}, YrMo)
  FULL OUTER JOIN ratio_metrics USING ({keys}, YrMo)
)
SELECT {keys}, YrMo,
  coalesce(NewListings, 0)::BIGINT AS NewListings,
  round_even(MedianClosePrice, 0) AS MedianClosePrice,
  coalesce(ClosedSales, 0)::BIGINT AS ClosedSales,
  round_even(AvgDaysOnMarket * 10, 0) / 10 AS AvgDaysOnMarket,
  round_even(AvgCloseToOriginalListRatio * 10000, 0) / 10000 AS AvgCloseToOriginalListRatio
FROM joined ORDER BY {keys}, YrMo"""


MARKET_SUMMARY_SQL = _summary_sql()


def _component_sql() -> dict[str, str]:
    from casametrics.operators.cleaning import CLEANED_EXPORTS_CTES
    from casametrics.operators.outliers import FLAGGED_CTES
    from casametrics.operators.rates import RATES_CTES

    keys = ", ".join(KEYS)
    not_null = " AND ".join(f"{k} IS NOT NULL" for k in KEYS)
    sold = f"""sold AS (SELECT *, coalesce(strftime(CloseDate, '%Y-%m'), 'NaT') AS YrMo
         FROM cleaned WHERE dataset = '{presets.SOLD}' AND {not_null})"""
    base = f"WITH {CLEANED_EXPORTS_CTES},\n{sold}"
    return {
        "new_listings": f"""WITH {CLEANED_EXPORTS_CTES}
SELECT {keys}, coalesce(strftime(ListingContractDate, '%Y-%m'), 'NaT') AS YrMo, count(*) AS NewListings
FROM cleaned WHERE dataset = '{presets.LISTING}' AND {not_null} GROUP BY ALL""",
        "price": f"""{base}
SELECT {keys}, YrMo, median(ClosePrice) AS MedianClosePrice, count(ClosePrice) AS ClosedSales
FROM sold WHERE NOT invalid_price_flag GROUP BY ALL""",
        "days": f"""{base}
SELECT {keys}, YrMo, avg(DaysOnMarket) AS AvgDaysOnMarket FROM sold WHERE NOT invalid_dom_flag GROUP BY ALL""",
        "ratio": f"""{base}
SELECT {keys}, YrMo, avg(CASE WHEN OriginalListPrice > 0 THEN ClosePrice / OriginalListPrice END)
  AS AvgCloseToOriginalListRatio
FROM sold WHERE NOT invalid_price_flag GROUP BY ALL""",
        "above_below": f"""WITH {CLEANED_EXPORTS_CTES},
sales AS (SELECT coalesce(strftime(CloseDate, '%Y-%m'), 'NaT') AS YrMo, ClosePrice, ListPrice FROM cleaned
          WHERE dataset = '{presets.SOLD}' AND NOT invalid_price_flag AND ClosePrice IS NOT NULL AND ListPrice > 0),
counts AS (SELECT YrMo, count_if(ClosePrice > ListPrice) AS above, count_if(ClosePrice = ListPrice) AS at_list,
                  count_if(ClosePrice < ListPrice) AS below FROM sales GROUP BY YrMo)
SELECT *, above / (above + at_list + below) AS share_above FROM counts""",
        "with_rates": f"""WITH {CLEANED_EXPORTS_CTES},{RATES_CTES},
rows AS (
  SELECT CountyOrParish, CAST(date_trunc('month', ListingContractDate) AS DATE) AS year_month, 1 AS is_listing,
         NULL::DOUBLE AS price FROM cleaned WHERE dataset = '{presets.LISTING}'
  UNION ALL
  SELECT CountyOrParish, CAST(date_trunc('month', CloseDate) AS DATE), 0, ClosePrice FROM cleaned
  WHERE dataset = '{presets.SOLD}' AND NOT invalid_price_flag),
grouped AS (SELECT CountyOrParish, year_month, sum(is_listing)::BIGINT AS NewListings,
                   count(price) AS ClosedSales, median(price) AS MedianClosePrice
            FROM rows WHERE CountyOrParish IS NOT NULL AND year_month IS NOT NULL GROUP BY ALL)
SELECT g.*, m.rate_30yr_fixed FROM grouped g LEFT JOIN monthly m USING (year_month)""",
        "district": f"""WITH {FLAGGED_CTES}
SELECT SchoolDistrict, YrMo, count(ClosePrice) AS ClosedSales, median(ClosePrice) AS MedianClosePrice,
       median(PricePerSqFt) AS MedianPricePerSqFt
FROM filtered WHERE SchoolDistrict IS NOT NULL GROUP BY ALL""",
        "district_segment": f"""WITH {FLAGGED_CTES}
SELECT SchoolDistrict, PropertySubType, count(PricePerSqFt) AS PricePerSqFt_count, avg(PricePerSqFt) AS PricePerSqFt_mean,
       median(PricePerSqFt) AS PricePerSqFt_median
FROM filtered WHERE SchoolDistrict IS NOT NULL AND PropertySubType IS NOT NULL GROUP BY ALL""",
    }


_SQL = _component_sql()
NEW_LISTINGS_BY_MONTH_SQL = _SQL["new_listings"]
MONTHLY_PRICE_METRICS_SQL = _SQL["price"]
MONTHLY_DAYS_ON_MARKET_SQL = _SQL["days"]
MONTHLY_LIST_RATIO_SQL = _SQL["ratio"]
SOLD_ABOVE_BELOW_LIST_SQL = _SQL["above_below"]
MARKET_SUMMARY_WITH_RATES_SQL = _SQL["with_rates"]
DISTRICT_MARKET_SUMMARY_SQL = _SQL["district"]
DISTRICT_SEGMENT_SUMMARY_SQL = _SQL["district_segment"]

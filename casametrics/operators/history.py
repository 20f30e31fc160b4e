"""How listings and monthly figures changed over time.

Versions of each listing, time until sale, and how complete a month's sales were
at earlier dates. All of them come from the export lines themselves, in which a
record appears again each time that it is exported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casametrics import presets
from casametrics.functions.expressions import flag, month_start, parse_number_text, whole_days_between
from casametrics.operators.cleaning import CLEANED_EXPORTS_CTES, sql_parse_number
from casametrics.operators.combine import filter_residential
from casametrics.operators.listings import COUNTY, CURRENT_CTES, MONTH
from casametrics.operators.quantiles import exact_quantiles


def listing_status_history(export_lines: DataFrame, export_files: DataFrame) -> DataFrame:
    """One row per listing and version of its status and prices, with the time that it held.

    Of lines with the same key and modification time a sold one counts first, then
    that of the largest file. A listing line that is modified after the first sold
    one repeats an old state and is ignored. Lines are reduced to one per key and
    time before they are ordered, so repeated exports of a busy listing combine early.
    """
    lines = filter_residential(export_lines).join(export_files.select("file_id", "dataset"), ["file_id", "dataset"])
    values = ["MlsStatus", "ListPrice", "ClosePrice"]
    latest = F.max(F.struct((F.col("dataset") == presets.SOLD).alias("is_sold"), "file_id", *values))
    states = (
        lines.withColumn("ClosePrice", parse_number_text("ClosePrice"))
        .groupBy("ListingKey", F.col("ModificationTimestamp").alias("valid_from")).agg(latest.alias("line"))
        .select("ListingKey", "valid_from", "line.is_sold", F.struct(*[f"line.{c}" for c in values]).alias("state"))
    )
    in_time = Window.partitionBy("ListingKey").orderBy("valid_from")
    earlier = in_time.rowsBetween(Window.unboundedPreceding, -1)
    kept = states.withColumn("was_sold", F.max("is_sold").over(earlier)).where(F.col("is_sold") | ~flag(F.col("was_sold")))
    changes = kept.withColumn("before", F.lag("state").over(in_time)).where(~F.col("state").eqNullSafe(F.col("before")))
    return changes.select(
        "ListingKey", F.row_number().over(in_time).cast("long").alias("version"), "valid_from",
        F.lead("valid_from").over(in_time).alias("valid_to"), "state.*")


def days_to_sell_curve(current: DataFrame, export_files: DataFrame, first_period: str = presets.FIRST_PERIOD,
                       last_period: str = presets.LAST_PERIOD) -> DataFrame:
    """Share of homes still unsold after each number of days, per county (Kaplan-Meier estimate).

    A home that never sold counts as for sale until its last status change, an
    active one until its file was staged. Records are counted per county and day
    number first; only these counts are ordered.
    """
    sold_at = F.least("PurchaseContractDate", "CloseDate")
    last_seen = F.when(F.col("MlsStatus") == "Active", F.col("staged_at")).otherwise(F.col("ContractStatusChangeDate"))
    month = F.date_format("ListingContractDate", "yyyyMM")
    listed = current.where(month.between(first_period, last_period) & F.col(COUNTY).isNotNull())
    stays = listed.join(export_files.select("file_id", "staged_at"), "file_id", "left").select(
        COUNTY, sold_at.isNotNull().alias("is_sold"),
        whole_days_between("ListingContractDate", F.coalesce(sold_at, last_seen)).alias("days"))
    counts = stays.where(F.col("days") >= 0).groupBy(COUNTY, "days").agg(
        F.count("*").alias("records"), F.count_if("is_sold").alias("sold"))
    by_days = Window.partitionBy(COUNTY).orderBy("days")
    at_risk = F.sum("records").over(by_days.rowsBetween(0, Window.unboundedFollowing))
    sales = counts.withColumn("at_risk", at_risk).where(F.col("sold") > 0)
    so_far = by_days.rowsBetween(Window.unboundedPreceding, 0)
    return sales.select(COUNTY, "days", "at_risk", "sold",
                        F.product(1 - F.col("sold") / F.col("at_risk")).over(so_far).alias("unsold_share"))


def missing_coordinates_by_status(cleaned: DataFrame) -> DataFrame:
    """Listings without coordinates per status, and how many of them are located once sold."""
    missing, is_sold = F.col("missing_coord_flag"), F.col("dataset") == presets.SOLD
    located = cleaned.where(is_sold & ~missing).select("ListingKey").distinct().withColumn("located", F.lit(True))
    # Counted per listing before the join, so a listing with very many lines is one row in it.
    per_listing = cleaned.where(F.col("dataset") == presets.LISTING).groupBy("MlsStatus", "ListingKey").agg(
        F.count("*").alias("listings"), F.count_if(missing).alias("missing"))
    statuses = per_listing.join(located, "ListingKey", "left").groupBy("MlsStatus").agg(
        F.sum("listings").alias("listings"), F.sum("missing").alias("missing"),
        F.sum(F.when(F.col("located"), F.col("missing")).otherwise(0)).alias("later_located"))
    everywhere = F.sum("missing").over(Window.partitionBy(F.lit(0)))
    return statuses.select(
        "MlsStatus", "listings", "missing", (F.col("missing") / F.col("listings")).alias("missing_share"),
        F.try_divide(F.col("missing"), everywhere).alias("share_of_missing"), "later_located")


def market_figure_revisions(cleaned_sold: DataFrame, file_spells: DataFrame, months: int = 6) -> DataFrame:
    """Sales and median price per county and month as known 1 to ``months`` months later, beside the final ones.

    ``cleaned_sold`` holds the sales of every file that was ever the chosen one, and
    ``file_spells`` says from when until when it was. Sales are counted by price and
    spell before they are repeated for the dates at which they were known.
    """
    keys = [COUNTY, "close_month"]
    sales = cleaned_sold.where((F.col("ClosePrice") > 0) & F.col("CloseDate").isNotNull() & F.col(COUNTY).isNotNull())
    counted = (
        sales.select("file_id", COUNTY, month_start("CloseDate").alias("close_month"), "ClosePrice")
        .join(file_spells.select("file_id", "staged_at", "replaced_at"), "file_id")
        .groupBy(*keys, "ClosePrice", "staged_at", "replaced_at").agg(F.count("*").alias("sales"))
    )

    def known(age):
        then = F.add_months("close_month", age + 1).cast("timestamp_ntz")
        return (F.col("staged_at") < then) & (F.col("replaced_at").isNull() | (F.col("replaced_at") >= then))

    # Age 0 stands for the final figures.
    ages = F.array(F.when(F.col("replaced_at").isNull(), 0), *[F.when(known(m), m) for m in range(1, months + 1)])
    figures = exact_quantiles(
        counted.withColumn("months_after", F.explode(F.array_compact(ages))), [*keys, "months_after"], "ClosePrice", [0.5],
        weight="sales", count_name="closed_sales", output_names=["median_close_price"])
    final = figures.where("months_after = 0").select(
        *keys, F.explode(F.sequence(F.lit(1), F.lit(months))).alias("months_after"),
        F.col("closed_sales").alias("final_sales"), F.col("median_close_price").alias("final_median_price"))
    closed = F.coalesce("closed_sales", F.lit(0))
    return final.join(figures, [*keys, "months_after"], "left").select(
        COUNTY, F.date_format("close_month", "yyyy-MM").alias(MONTH), "months_after", closed.alias("closed_sales"),
        "median_close_price", "final_sales", "final_median_price", (closed / F.col("final_sales")).alias("completeness"))


# ---- reference SQL (DuckDB) over the staged tables, used to test the jobs ----------

LISTING_STATUS_HISTORY_SQL = f"""WITH {CLEANED_EXPORTS_CTES},
lines AS (SELECT l.ListingKey, l.ModificationTimestamp AS modified, l.dataset = '{presets.SOLD}' AS is_sold, l.file_id,
                 l.MlsStatus, l.ListPrice, {sql_parse_number("l.ClosePrice")} AS ClosePrice
          FROM export_lines l JOIN export_files f ON l.file_id = f.file_id AND l.dataset = f.dataset
          WHERE PropertyType = '{presets.RESIDENTIAL}'),
one_each AS (SELECT * FROM lines QUALIFY row_number() OVER (PARTITION BY ListingKey, modified ORDER BY is_sold DESC, file_id DESC) = 1),
sales AS (SELECT ListingKey, min(modified) AS first_sold FROM lines WHERE is_sold GROUP BY 1),
kept AS (SELECT o.* FROM one_each o LEFT JOIN sales s USING (ListingKey) WHERE is_sold OR first_sold IS NULL OR modified <= first_sold),
changes AS (SELECT * FROM kept WINDOW w AS (PARTITION BY ListingKey ORDER BY modified)
            QUALIFY row_number() OVER w = 1 OR lag(MlsStatus) OVER w IS DISTINCT FROM MlsStatus
              OR lag(ListPrice) OVER w IS DISTINCT FROM ListPrice OR lag(ClosePrice) OVER w IS DISTINCT FROM ClosePrice)
SELECT ListingKey, row_number() OVER w AS version, modified AS valid_from, lead(modified) OVER w AS valid_to, MlsStatus, ListPrice, ClosePrice
FROM changes WINDOW w AS (PARTITION BY ListingKey ORDER BY modified)"""

DAYS_TO_SELL_CURVE_SQL = f"""WITH {CURRENT_CTES},
ends AS (SELECT CountyOrParish, ListingContractDate AS listed, PurchaseContractDate IS NOT NULL OR CloseDate IS NOT NULL AS is_sold,
                CASE WHEN is_sold THEN least(PurchaseContractDate, CloseDate) WHEN MlsStatus = 'Active' THEN staged_at
                     ELSE ContractStatusChangeDate END AS ended
         FROM current_records JOIN export_files USING (file_id)
         WHERE CountyOrParish IS NOT NULL AND strftime(ListingContractDate, '%Y%m') BETWEEN '{presets.FIRST_PERIOD}' AND '{presets.LAST_PERIOD}'),
stays AS (SELECT CountyOrParish, is_sold, floor(date_diff('microsecond', listed, ended) / 86400000000.0)::BIGINT AS days
          FROM ends WHERE ended >= listed),
sales AS (SELECT CountyOrParish, days, count(*) AS sold FROM stays WHERE is_sold GROUP BY ALL),
risks AS (SELECT a.CountyOrParish, a.days, count(*) AS at_risk, any_value(a.sold) AS sold
          FROM sales a JOIN stays s ON s.CountyOrParish = a.CountyOrParish AND s.days >= a.days GROUP BY ALL)
SELECT r.CountyOrParish, r.days, any_value(r.at_risk) AS at_risk, any_value(r.sold) AS sold, product(1 - b.sold / b.at_risk) AS unsold_share
FROM risks r JOIN risks b ON b.CountyOrParish = r.CountyOrParish AND b.days <= r.days GROUP BY ALL"""

MISSING_COORDINATES_BY_STATUS_SQL = f"""WITH {CLEANED_EXPORTS_CTES},
listed AS (SELECT MlsStatus, missing_coord_flag AS missing, ListingKey IN (
             SELECT ListingKey FROM cleaned WHERE dataset = '{presets.SOLD}' AND NOT missing_coord_flag) AS located
           FROM cleaned WHERE dataset = '{presets.LISTING}')
SELECT MlsStatus, count(*) AS listings, count_if(missing) AS missing, count_if(missing) / count(*) AS missing_share,
       count_if(missing) / nullif((SELECT count_if(missing) FROM listed), 0) AS share_of_missing,
       count_if(missing AND located) AS later_located
FROM listed GROUP BY MlsStatus"""

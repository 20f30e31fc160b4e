"""Price reports on sold homes: mistyped prices, indexes, trends and differences between districts.

Each takes the current record of every listing, so a sale counts once.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casametrics import presets
from casametrics.functions.expressions import flag, safe_divide
from casametrics.operators.listings import COUNTY, CURRENT_CTES, MONTH
from casametrics.operators.quantiles import exact_quantiles
from casametrics.operators.spatial import join_school_districts
from casametrics.operators.valuation import EARTH_RADIUS_KM, cell_sides, distance_km
from casametrics.session import materialize

PRICES = ("ClosePrice", "ListPrice", "OriginalListPrice")


def _agree(a: Column, b: Column) -> Column:
    """Both prices are above 0 and the larger is at most twice the smaller."""
    return flag((a > 0) & (b > 0) & (F.greatest(a, b) <= 2 * F.least(a, b)))


def wrong_price_column() -> Column:
    """Name of the one price that two others, which agree, contradict; null where there is none."""
    close, listed, original = (F.col(c) for c in PRICES)
    pairs = {"OriginalListPrice": _agree(close, listed), "ListPrice": _agree(close, original), "ClosePrice": _agree(listed, original)}
    one = sum(x.cast("int") for x in pairs.values()) == 1
    complete = close.isNotNull() & listed.isNotNull() & original.isNotNull()
    return F.coalesce(*[F.when(complete & one & agree, F.lit(name)) for name, agree in pairs.items()])


def price_entry_errors(current: DataFrame) -> DataFrame:
    """Sales with one mistyped price: which it is, what it probably should be, and the price ratio before and after.

    A power of ten can only bring a price near the two others if it is the one
    nearest to their geometric mean, so a single candidate is tried.
    """
    wrong = current.where(F.col("dataset") == presets.SOLD).withColumn("wrong_column", wrong_price_column())
    entered = F.coalesce(*[F.when(F.col("wrong_column") == c, F.col(c)) for c in PRICES])
    rows = wrong.where(F.col("wrong_column").isNotNull()).select("ListingKey", "wrong_column", *PRICES, entered.alias("entered_price"))
    others = [F.when(F.col("wrong_column") == c, F.col(o)).otherwise(F.col(p)) for c, o, p in (
        ("ClosePrice", "ListPrice", "ClosePrice"), ("OriginalListPrice", "ListPrice", "OriginalListPrice"))]
    rows = rows.withColumns({"one": others[0], "other": others[1]})
    power = F.round((F.log10("one") + F.log10("other")) / 2 - F.log10("entered_price"))
    # Dividing by a power of ten rounds once; multiplying by its inverse would round twice.
    shifted = F.when(power >= 0, F.col("entered_price") * F.pow(F.lit(10.0), power)).otherwise(
        F.col("entered_price") / F.pow(F.lit(10.0), -power))
    rows = rows.withColumn("shifted", shifted)
    fits = _agree(F.col("shifted"), F.col("one")) & _agree(F.col("shifted"), F.col("other"))
    rows = rows.withColumn("suggested_price", F.when(fits, F.col("shifted")))
    repaired = {c: F.when(F.col("wrong_column") == c, F.col("suggested_price")).otherwise(F.col(c)) for c in PRICES}
    return rows.select(
        "ListingKey", "wrong_column", "entered_price", "suggested_price",
        safe_divide("ClosePrice", "OriginalListPrice").alias("price_ratio"),
        F.when(fits, safe_divide(repaired["ClosePrice"], repaired["OriginalListPrice"])).alias("repaired_ratio"))


def _slopes(products: np.ndarray, targets: np.ndarray) -> np.ndarray | None:
    """Least-squares slopes from sums of products; None when they are not unique."""
    spread = np.sqrt(np.diag(products))
    if not np.all(spread > 0):
        return None
    scaled = products / np.outer(spread, spread)
    if np.linalg.eigvalsh(scaled)[0] < 1e-10:
        return None
    return np.linalg.solve(scaled, targets / spread) / spread


def adjusted_price_index(current: DataFrame) -> DataFrame:
    """Monthly price index per county for homes of equal size, bedrooms and bathrooms; the first month is 100.

    The logarithm of the price is explained by those three measures, whose effect is
    the same everywhere, and a level for each county and month. The levels drop out
    when every measure is taken against the mean of its county and month, so one
    aggregation gives all sums that the fit needs; nine numbers reach the driver.
    """
    sales = current.where(
        (F.col("dataset") == presets.SOLD) & (F.col("ClosePrice") > 0) & (F.col("LivingArea") > 0)
        & (F.col("BedroomsTotal") >= 0) & (F.col("BathroomsTotalInteger") >= 0) & F.col("CloseDate").isNotNull()
        & F.col(COUNTY).isNotNull() & ~flag(wrong_price_column() == "ClosePrice")
    ).select(
        COUNTY, F.date_format("CloseDate", "yyyy-MM").alias(MONTH), F.log("ClosePrice").alias("y"), F.log("LivingArea").alias("x0"),
        F.col("BedroomsTotal").cast("double").alias("x1"), F.col("BathroomsTotalInteger").cast("double").alias("x2"))
    measures = ["x0", "x1", "x2"]
    pairs = [(a, b) for i, a in enumerate(measures) for b in [*measures[i:], "y"]]
    months = materialize(sales.groupBy(COUNTY, MONTH).agg(
        F.count("*").alias("closed_sales"), *[F.avg(c).alias(c) for c in [*measures, "y"]],
        *[(F.covar_pop(a, b) * F.count("*")).alias(f"{a}_{b}") for a, b in pairs]))
    sums = months.agg(*[F.coalesce(F.sum(f"{a}_{b}"), F.lit(0.0)).alias(f"{a}_{b}") for a, b in pairs]).first()
    products = np.array([[sums[f"{min(a, b)}_{max(a, b)}"] for b in measures] for a in measures])
    slopes = _slopes(products, np.array([sums[f"{a}_y"] for a in measures]))
    if slopes is None:
        return months.select(COUNTY, MONTH, "closed_sales", F.lit(None).cast("double").alias("price_index"))
    level = F.col("y") - sum(float(s) * F.col(c) for s, c in zip(slopes, measures, strict=True))
    first = F.first("level").over(Window.partitionBy(COUNTY).orderBy(MONTH))
    return months.withColumn("level", level).select(
        COUNTY, MONTH, "closed_sales", (100 * F.exp(F.col("level") - first)).alias("price_index"))


# Names that tell the areas of each level apart.
AREA_LEVELS = {"state": (), "county": (COUNTY,), "city": (COUNTY, "City"), "postal_code": (COUNTY, "City", "PostalCode")}
_NAMES = AREA_LEVELS["postal_code"]


def area_price_trend(current: DataFrame, city_names: DataFrame, first_period: str = presets.FIRST_PERIOD,
                     last_period: str = presets.LAST_PERIOD, window: int = 12) -> DataFrame:
    """Median price of the last ``window`` months and its yearly change, for the state and every county, city and postal code.

    ``city_names`` gives each spelling of a city its ``standard_name``. Sales are
    counted by area, month and price before they are repeated for the windows that
    they fall into, so the repeated rows are distinct prices and not sales.
    """
    sold = current.where((F.col("dataset") == presets.SOLD) & (F.col("ClosePrice") > 0) & F.col("CloseDate").isNotNull())
    number = (F.year("CloseDate") * 12 + F.month("CloseDate") - 1).alias("month")
    counted = sold.groupBy(*_NAMES, number, "ClosePrice").agg(F.count("*").alias("sales"))
    named = counted.join(city_names.select("City", "standard_name"), "City", "left").withColumn(
        "City", F.coalesce("standard_name", "City"))
    # Unused names are empty instead of null here: a null key belongs to no group.
    areas = F.array(*[
        F.when(F.forall(F.array(F.lit(""), *used), lambda x: x.isNotNull()), F.struct(
            F.lit(level).alias("level"), *[(F.col(c) if c in used else F.lit("")).alias(c) for c in _NAMES]))
        for level, used in AREA_LEVELS.items()])
    keys = ["level", *_NAMES]
    by_area = named.select("month", "ClosePrice", "sales", F.explode(F.array_compact(areas)).alias("area")).select(
        "month", "ClosePrice", "sales", "area.*").groupBy(*keys, "month", "ClosePrice").agg(F.sum("sales").alias("sales"))
    first, last = (int(p[:4]) * 12 + int(p[4:]) - 1 for p in (first_period, last_period))
    start = F.greatest(F.col("month"), F.lit(first + window - 1))
    stop = F.least(F.col("month") + window - 1, F.lit(last))
    windows = by_area.where(start <= stop).withColumn("last_month", F.explode(F.sequence(start, stop)))
    medians = exact_quantiles(windows, [*keys, "last_month"], "ClosePrice", [0.5], weight="sales", count_name="closed_sales",
                              output_names=["median_close_price"])
    year_before = Window.partitionBy(*keys).orderBy("last_month").rangeBetween(-12, -12)
    change = F.col("median_close_price") / F.max("median_close_price").over(year_before) - 1
    names = [F.when(F.col("level").isin(*[k for k, used in AREA_LEVELS.items() if c in used]), F.col(c)).alias(c) for c in _NAMES]
    month = F.make_date(F.floor(F.col("last_month") / 12).cast("int"), F.col("last_month") % 12 + 1, F.lit(1))
    return medians.select("level", *names, F.date_format(month, "yyyy-MM").alias(MONTH), "closed_sales", "median_close_price",
                          (100 * change).alias("price_change_pct"))


def district_price_gap(current: DataFrame, districts: DataFrame, radius_km: float = 1.0, days: int = 365) -> DataFrame:
    """How prices per square foot differ across each border between school districts of one type.

    Similar homes near each other on both sides form pairs. Sales meet on a grid
    whose cells are just larger than the radius. Only cells with more than one
    district in reach take part, so the inside of a district, where most homes
    are, pairs nothing.
    """
    lat_side, lng_side = cell_sides(radius_km)
    sales = current.where(
        (F.col("dataset") == presets.SOLD) & (F.col("ClosePrice") > 0) & (F.col("LivingArea") > 0) & ~F.col("out_of_ca_bounds_flag")
        & F.col("CloseDate").isNotNull() & F.col("PropertySubType").isNotNull()
    ).select("ListingKey", "PropertySubType", "Latitude", "Longitude", "CloseDate",
             (F.col("ClosePrice") / F.col("LivingArea")).alias("price"))
    located = materialize(
        join_school_districts(sales, districts, keep_district_id=True).drop("SchoolDistrict")
        .join(districts.select("district_id", "DistrictType"), "district_id")
        .withColumns({"x": F.floor(F.col("Longitude") / lng_side), "y": F.floor(F.col("Latitude") / lat_side)}))
    place = ["DistrictType", "x", "y"]

    def spread(rows: DataFrame) -> DataFrame:
        """Each row in its own cell and the eight around it."""
        for c in ("x", "y"):
            rows = rows.withColumn(c, F.explode(F.array(*[F.col(c) + i for i in (-1, 0, 1)])))
        return rows

    borders = spread(located.select(*place, "district_id").distinct()).groupBy(*place).agg(
        F.min("district_id").alias("least"), F.max("district_id").alias("most")).where("least < most").select(*place)
    other = located.join(borders, place, "left_semi").select(*place, "PropertySubType", *[
        F.col(c).alias(f"{c}_b") for c in ("district_id", "ListingKey", "Latitude", "Longitude", "CloseDate", "price")])
    apart = F.abs(F.timestamp_diff("MICROSECOND", F.col("CloseDate"), F.col("CloseDate_b")))
    pairs = spread(located).join(other, [*place, "PropertySubType"]).where(
        (F.col("district_id") < F.col("district_id_b")) & (F.col("ListingKey") != F.col("ListingKey_b"))
        & (apart <= days * 86_400_000_000)
        & (distance_km(*[F.col(c) for c in ("Latitude", "Longitude", "Latitude_b", "Longitude_b")]) <= radius_km)
    ).select(F.col("district_id").alias("district_id_a"), "district_id_b", (F.col("price_b") / F.col("price")).alias("ratio"))
    # Pairs grow with the square of the sales at a border: they are counted where they are made, never stored or sent.
    gaps = exact_quantiles(pairs, ["district_id_a", "district_id_b"], "ratio", [0.5], count_name="pair_count",
                           output_names=["median_price_ratio"], store=False)
    for side in "ab":
        names = districts.select(F.col("district_id").alias(f"district_id_{side}"), F.col("SchoolDistrict").alias(f"SchoolDistrict_{side}"))
        gaps = gaps.join(names, f"district_id_{side}")
    return gaps.select("district_id_a", "district_id_b", "SchoolDistrict_a", "SchoolDistrict_b", "pair_count", "median_price_ratio")


# ---- reference SQL (DuckDB) over the staged tables, used to test the jobs ----------

PRICE_ENTRY_ERRORS_SQL = f"""WITH {CURRENT_CTES},
prices AS (SELECT ListingKey, ClosePrice AS c, ListPrice AS l, OriginalListPrice AS o FROM current_records
           WHERE dataset = '{presets.SOLD}' AND c IS NOT NULL AND l IS NOT NULL AND o IS NOT NULL),
pairs AS (SELECT *, least(c, l) > 0 AND greatest(c, l) <= 2 * least(c, l) AS cl, least(c, o) > 0 AND greatest(c, o) <= 2 * least(c, o) AS co,
                 least(l, o) > 0 AND greatest(l, o) <= 2 * least(l, o) AS lo FROM prices),
wrong AS (SELECT *, CASE WHEN cl THEN 'OriginalListPrice' WHEN co THEN 'ListPrice' ELSE 'ClosePrice' END AS wrong_column,
                 CASE WHEN cl THEN o WHEN co THEN l ELSE c END AS entered, CASE WHEN cl OR co THEN c ELSE l END AS p,
                 CASE WHEN cl THEN l ELSE o END AS q
          FROM pairs WHERE cl::INT + co::INT + lo::INT = 1),
tried AS (SELECT w.ListingKey, CASE WHEN k < 0 THEN entered / pow(10.0, -k) ELSE entered * pow(10.0, k) END AS suggested
          FROM wrong w, range(-12, 13) t(k)
          WHERE suggested > 0 AND greatest(suggested, p, q) <= 2 * least(suggested, p, q))
SELECT ListingKey, wrong_column, entered AS entered_price, suggested AS suggested_price, c / nullif(o, 0) AS price_ratio,
       CASE WHEN suggested IS NOT NULL THEN CASE WHEN wrong_column = 'ClosePrice' THEN suggested ELSE c END
         / CASE WHEN wrong_column = 'OriginalListPrice' THEN suggested ELSE o END END AS repaired_ratio
FROM wrong LEFT JOIN tried USING (ListingKey)"""


def _district_price_gap_sql() -> str:
    from casametrics.operators.spatial import CONTAINMENT_CTES, DISTRICTS_CTE

    return f"""WITH {CURRENT_CTES},{DISTRICTS_CTE},
sales AS MATERIALIZED (SELECT ListingKey AS rid, * FROM current_records
  WHERE dataset = '{presets.SOLD}' AND ClosePrice > 0 AND LivingArea > 0 AND NOT out_of_ca_bounds_flag
    AND CloseDate IS NOT NULL AND PropertySubType IS NOT NULL),
points AS (SELECT rid, Latitude, Longitude FROM sales),
{CONTAINMENT_CTES},
located AS MATERIALIZED (SELECT s.*, d.district_id, d.SchoolDistrict, d.DistrictType
  FROM sales s JOIN inside i USING (rid) JOIN districts d ON d.district_id = i.district_id)
SELECT a.district_id AS district_id_a, b.district_id AS district_id_b, any_value(a.SchoolDistrict) AS SchoolDistrict_a,
       any_value(b.SchoolDistrict) AS SchoolDistrict_b, count(*) AS pair_count,
       median((b.ClosePrice / b.LivingArea) / (a.ClosePrice / a.LivingArea)) AS median_price_ratio
FROM located a JOIN located b ON a.DistrictType = b.DistrictType AND a.PropertySubType = b.PropertySubType
  AND a.district_id < b.district_id AND a.rid <> b.rid
  AND abs(date_diff('microsecond', a.CloseDate, b.CloseDate)) <= 365 * 86400000000
  AND 2 * {EARTH_RADIUS_KM} * asin(sqrt(pow(sin(radians(b.Latitude - a.Latitude) / 2), 2)
      + cos(radians(a.Latitude)) * cos(radians(b.Latitude)) * pow(sin(radians(b.Longitude - a.Longitude) / 2), 2))) <= 1
GROUP BY 1, 2"""


DISTRICT_PRICE_GAP_SQL = _district_price_gap_sql()

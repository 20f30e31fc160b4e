"""Home values estimated from comparable sales nearby.

Sales and subjects meet on a grid: a sale is offered in its own cell and the
eight around it, which together cover the search radius anywhere in the state,
and in the two date buckets that the search period may reach. A subject stands in
one cell and bucket only, so all its comparable sales meet it in one place: the
median is taken there, and pairs of homes are never stored or sent.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casametrics import presets
from casametrics.operators.listings import CURRENT_CTES

EARTH_RADIUS_KM = 6371.0


def distance_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance in km (haversine)."""
    lat1, lng1, lat2, lng2 = (F.radians(c) for c in (lat1, lng1, lat2, lng2))
    h = F.pow(F.sin((lat2 - lat1) / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin((lng2 - lng1) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def cell_sides(radius_km: float) -> tuple[float, float]:
    """Degrees of latitude and longitude just above the radius anywhere in the state."""
    lat_side = math.degrees(radius_km / EARTH_RADIUS_KM) * 1.001
    # A degree of longitude is shortest in the north.
    return lat_side, lat_side / math.cos(math.radians(presets.LAT_RANGE[1] + lat_side))


def _distances_km(lat1: float, lng1: float, lat2: np.ndarray, lng2: np.ndarray) -> np.ndarray:
    """``distance_km`` from one place to many."""
    lat1, lng1, lat2, lng2 = (np.radians(x) for x in (lat1, lng1, lat2, lng2))
    h = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lng2 - lng1) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(1.0, np.sqrt(h)))


def comparable_sales(current: DataFrame, radius_km: float = 5.0, days: int = 365, size_share: int = 5) -> DataFrame:
    """Comparable sales of each active listing and the value that their prices suggest.

    A sale is comparable when its subtype is the same, its living area differs by
    at most one ``size_share``-th of the subject's, it closed within ``days`` before
    the subject was listed, and it lies within ``radius_km``. A task holds the sales of
    one subtype in nine cells and two buckets, four numbers and a date each.
    """
    lat_side, lng_side = cell_sides(radius_km)
    homes = current.where(~F.col("out_of_ca_bounds_flag") & (F.col("LivingArea") > 0))
    subjects = homes.where((F.col("dataset") == presets.LISTING) & (F.col("MlsStatus") == "Active")).select(
        "ListingKey", "PropertySubType", F.col("LivingArea").alias("area"), F.col("Latitude").alias("lat"),
        F.col("Longitude").alias("lng"), F.col("ListingContractDate").alias("listed"))
    sales = homes.where((F.col("dataset") == presets.SOLD) & (F.col("ClosePrice") > 0))

    def bucket(date: Column) -> Column:
        return F.floor(F.datediff(date, F.lit("1970-01-01").cast("date")) / (days + 1))

    def placed(rows: DataFrame, date: str, *others: Column) -> DataFrame:
        measures = [F.col(c).cast("double").alias(c) for c in ("area", "lat", "lng")]
        return rows.select(
            F.col("PropertySubType").alias("subtype"), F.floor(F.col("lng") / lng_side).alias("x"), F.floor(F.col("lat") / lat_side).alias("y"),
            bucket(F.col(date)).alias("bucket"), *measures, F.unix_micros(F.col(date).cast("timestamp")).alias("at"), *others
        ).dropna(subset=[*place, "area", "lat", "lng"])

    place = ["subtype", "x", "y", "bucket"]
    looking = placed(subjects, "listed", F.col("ListingKey"))
    offered = placed(
        sales.withColumnsRenamed({"LivingArea": "area", "Latitude": "lat", "Longitude": "lng"}), "CloseDate",
        (F.col("ClosePrice") / F.col("area")).cast("double").alias("price"))
    for c, steps in (("x", (-1, 0, 1)), ("y", (-1, 0, 1)), ("bucket", (0, 1))):
        offered = offered.withColumn(c, F.explode(F.array(*[F.col(c) + i for i in steps])))
    # Cells without a subject need no sales.
    offered = offered.join(looking.select(*place).distinct(), place, "left_semi")

    def value(here: pa.Table, sold: pa.Table) -> pa.Table:
        sold = sold.sort_by("area")
        area, lat, lng, at, price = (sold.column(c).to_numpy() for c in ("area", "lat", "lng", "at", "price"))
        counts, medians = [], []
        for size, y, x, listed in zip(*(here.column(c).to_numpy() for c in ("area", "lat", "lng", "at")), strict=True):
            # A little more than the sizes allowed, which are then compared exactly.
            near = slice(*np.searchsorted(area, [size * (1 - 1.001 / size_share), size * (1 + 1.001 / size_share)]))
            fits = (size_share * np.abs(area[near] - size) <= size) & (at[near] < listed) & (listed - at[near] <= days * 86_400_000_000)
            fits = np.flatnonzero(fits) + near.start
            found = price[fits[_distances_km(y, x, lat[fits], lng[fits]) <= radius_km]]
            counts.append(len(found))
            medians.append(float(np.median(found)) if len(found) else None)
        return pa.table({"ListingKey": here.column("ListingKey"), "comparable_count": pa.array(counts, pa.int64()),
                         "median_price_per_sqft": pa.array(medians, pa.float64())})

    key_type = current.schema["ListingKey"].dataType.simpleString()
    medians = looking.groupBy(*place).cogroup(offered.groupBy(*place)).applyInArrow(
        value, f"ListingKey {key_type}, comparable_count long, median_price_per_sqft double")
    return subjects.select("ListingKey", "area").join(medians, "ListingKey", "left").select(
        "ListingKey",
        F.coalesce("comparable_count", F.lit(0)).cast("long").alias("comparable_count"),
        "median_price_per_sqft",
        (F.col("median_price_per_sqft") * F.col("area")).alias("estimated_value"),
    )


# ---- reference SQL (DuckDB) over the staged tables, used to test the job ------------

COMPARABLE_SALES_SQL = f"""WITH {CURRENT_CTES},
homes AS (SELECT * FROM current_records WHERE NOT out_of_ca_bounds_flag AND LivingArea > 0),
subjects AS (SELECT * FROM homes WHERE dataset = '{presets.LISTING}' AND MlsStatus = 'Active'),
sales AS (SELECT * FROM homes WHERE dataset = '{presets.SOLD}' AND ClosePrice > 0),
found AS (
  SELECT s.ListingKey, c.ClosePrice / c.LivingArea AS price_per_sqft FROM subjects s JOIN sales c
  ON s.PropertySubType = c.PropertySubType AND 5 * abs(s.LivingArea - c.LivingArea) <= s.LivingArea
  AND c.CloseDate < s.ListingContractDate AND c.CloseDate >= s.ListingContractDate - INTERVAL 365 DAY
  AND 2 * {EARTH_RADIUS_KM} * asin(sqrt(pow(sin(radians(c.Latitude - s.Latitude) / 2), 2)
      + cos(radians(s.Latitude)) * cos(radians(c.Latitude)) * pow(sin(radians(c.Longitude - s.Longitude) / 2), 2))) <= 5),
medians AS (SELECT ListingKey, count(*) AS n, median(price_per_sqft) AS price FROM found GROUP BY 1)
SELECT s.ListingKey, coalesce(n, 0) AS comparable_count, price AS median_price_per_sqft,
       price * s.LivingArea AS estimated_value
FROM subjects s LEFT JOIN medians USING (ListingKey)"""

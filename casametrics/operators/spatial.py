"""School-district polygons and the point-in-polygon join, from Spark's own expressions.

Spark has no containment predicate, and a join on a predicate alone would be a
nested loop over every (sale, district) pair. Instead:

* each polygon part is flattened into edges and spread over a grid of cells
  (``cell_size`` degrees, a power of two so cell arithmetic is exact);
* a cell keeps only the part's edges that reach its latitude band and are not
  wholly west of it, the only edges a ray cast east from a point in the cell
  can meet or that can pass through the point;
* all parts touching a cell are grouped into one row per cell, so every sale
  row equi-joins at most one cell row (a many-to-one left join that keeps each
  sale once and needs no row id);
* inside the join output, higher-order functions count ray crossings (even-odd
  per ring, so holes drop out) and reject points on an edge, both decided
  by the sign of a cross product without division.

The cell table depends only on the polygons and is stored, so Spark knows its size
and decides by it whether to broadcast it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casametrics.functions.expressions import mercator_to_lat, mercator_to_lng
from casametrics.session import materialize

# Name columns used by different boundary exports, in order of preference.
NAME_CANDIDATES = ("DistrictName", "DISTRICTNA", "District", "NAME")
GEOGRAPHIC_CRS = ("EPSG:4326",)
MERCATOR_CRS = ("EPSG:3857",)

DEFAULT_CELL_SIZE = 0.125
# Part of every stored version's name; raise it when the stored cells change.
CELLS_FORMAT = 3


def resolve_name_column(columns) -> str:
    """The first present name column among the known candidates, else the first column."""
    for name in NAME_CANDIDATES:
        if name in columns:
            return name
    return list(columns)[0]


def _vertices_to_degrees(coordinates: Column) -> Column:
    return F.transform(
        coordinates,
        lambda poly: F.transform(
            poly,
            lambda ring: F.transform(
                ring, lambda v: F.array(mercator_to_lng(v[0]), mercator_to_lat(v[1]))
            ),
        ),
    )


def stage_district_boundaries(school_districts: DataFrame) -> DataFrame:
    """Districts with coordinates in longitude-latitude degrees and a resolved name.

    A missing ``crs`` means EPSG:4326; EPSG:3857 metres are converted; any other
    system fails the job rather than being joined in the wrong units.
    """
    name = resolve_name_column([c for c in school_districts.columns if c not in ("district_id", "crs")])
    crs, coords = F.col("crs"), F.col("coordinates")
    converted = (
        F.when(crs.isNull() | crs.isin(*GEOGRAPHIC_CRS), coords)
        .when(crs.isin(*MERCATOR_CRS), _vertices_to_degrees(coords))
        .otherwise(F.raise_error(F.concat(F.lit("unsupported coordinate system: "), crs)))
    )
    return school_districts.select(
        "district_id",
        F.col(name).cast("string").alias("SchoolDistrict"),
        "DistrictType",
        converted.alias("coordinates"),
    )


# Edges between consecutive vertices of every ring of a part, closing each ring
# from its last vertex to its first.
_PART_EDGES = """flatten(transform(rings, (ring, r) -> transform(sequence(0, size(ring) - 1), i -> named_struct(
  'ring', r, 'x1', ring[i][0], 'y1', ring[i][1],
  'x2', ring[(i + 1) % size(ring)][0], 'y2', ring[(i + 1) % size(ring)][1]))))"""


def district_cells(districts: DataFrame, cell_size: float = DEFAULT_CELL_SIZE) -> DataFrame:
    """One row per grid cell ``(cx, cy)`` with the parts that may contain its points.

    ``candidates`` holds, per polygon part touching the cell, the district id and
    name and the part's edges that matter for points inside the cell: those that
    reach the cell's latitude band and are not wholly west of it.
    """
    c = repr(float(cell_size))
    parts = districts.selectExpr(
        "district_id", "SchoolDistrict", "posexplode(coordinates) AS (part_id, rings)"
    ).selectExpr("district_id", "SchoolDistrict", "part_id", f"{_PART_EDGES} AS edges").where("size(edges) > 0")
    bounds = parts.selectExpr(
        "*",
        "array_min(transform(edges, e -> least(e.x1, e.x2))) AS min_x",
        "array_max(transform(edges, e -> greatest(e.x1, e.x2))) AS max_x",
        "array_min(transform(edges, e -> least(e.y1, e.y2))) AS min_y",
        "array_max(transform(edges, e -> greatest(e.y1, e.y2))) AS max_y",
    )
    rows = bounds.selectExpr(
        "district_id", "SchoolDistrict", "part_id", "edges", "min_x", "max_x",
        f"explode(sequence(floor(min_y / {c}), floor(max_y / {c}))) AS cy",
    ).selectExpr(
        "*",
        f"filter(edges, e -> greatest(e.y1, e.y2) >= cy * {c} AND least(e.y1, e.y2) <= (cy + 1) * {c})"
        " AS band_edges",
    )
    cells = rows.selectExpr(
        "district_id", "SchoolDistrict", "part_id", "cy", "band_edges",
        f"explode(sequence(floor(min_x / {c}), floor(max_x / {c}))) AS cx",
    ).selectExpr(
        "cx", "cy",
        "named_struct('district_id', district_id, 'SchoolDistrict', SchoolDistrict, 'part_id', part_id, "
        f"'edges', filter(band_edges, e -> greatest(e.x1, e.x2) >= cx * {c})) AS candidate",
    ).where("size(candidate.edges) > 0")
    return cells.groupBy("cx", "cy").agg(F.collect_list("candidate").alias("candidates"))


def _containment_sql(px: str, py: str) -> str:
    """Districts (id and name) whose part contains the point. A ray cast east crosses the
    outer ring an odd number of times and every hole an even number, and no edge goes
    through the point; a cross product's sign decides each, without division."""
    cross = f"((e.x2 - e.x1) * ({py} - e.y1) - (e.y2 - e.y1) * ({px} - e.x1))"
    on_edge = (f"{cross} = 0 AND {px} BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2) "
               f"AND {py} BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)")
    crosses = f"((e.y1 > {py}) <> (e.y2 > {py})) AND (({cross} > 0) = (e.y2 > e.y1))"
    crossed = f"transform(filter(k.edges, e -> {crosses}), e -> e.ring)"
    inside = (f"NOT exists(k.edges, e -> {on_edge}) AND exists(array({crossed}), rings -> "
              "size(filter(rings, r -> r = 0)) % 2 = 1 AND "
              "forall(array_distinct(rings), h -> h = 0 OR size(filter(rings, r -> r = h)) % 2 = 0))")
    return (
        f"coalesce(array_distinct(transform(filter(candidates, k -> {inside}), "
        "k -> named_struct('district_id', k.district_id, 'SchoolDistrict', k.SchoolDistrict))), array())"
    )


def stored_cells(districts: DataFrame, cell_size: float = DEFAULT_CELL_SIZE) -> DataFrame:
    """The cell table of ``districts``, kept in the shared folder under a version named
    after the boundary input files and the cell size, so it is built once per input."""
    from casametrics.plans.store import TableStore, input_fingerprint
    from casametrics.session import shared_dir

    spark = districts.sparkSession
    if not districts.inputFiles():
        # Boundaries built in memory have no files to name a version after.
        return materialize(district_cells(districts, cell_size))
    version = input_fingerprint(spark, districts, extra=("cells", CELLS_FORMAT, cell_size))
    store = TableStore(spark, f"{shared_dir(spark)}/casametrics-cache")
    stored = store.read("district_cells", version)
    if stored is not None:
        return stored
    return store.write("district_cells", version, district_cells(districts, cell_size))


def containing_districts(
    points: DataFrame,
    districts: DataFrame,
    cell_size: float = DEFAULT_CELL_SIZE,
    lng: str = "Longitude",
    lat: str = "Latitude",
) -> DataFrame:
    """``points`` plus ``__districts``: the (district_id, SchoolDistrict) structs of every
    district strictly containing the point; empty when none or a coordinate is missing.
    Row count and order of columns of ``points`` are preserved."""
    c = repr(float(cell_size))
    cells = stored_cells(districts, cell_size)
    keyed = points.selectExpr("*", f"floor(`{lng}` / {c}) AS __cx", f"floor(`{lat}` / {c}) AS __cy")
    joined = keyed.join(
        cells.withColumnsRenamed({"cx": "__cx", "cy": "__cy"}), ["__cx", "__cy"], "left"
    )
    found = _containment_sql(f"`{lng}`", f"`{lat}`")
    return joined.selectExpr(*[f"`{n}`" for n in points.columns], f"{found} AS __districts")


def join_school_districts(sales: DataFrame, districts: DataFrame, cell_size: float = DEFAULT_CELL_SIZE,
                          keep_district_id: bool = False) -> DataFrame:
    """One row per (sale row, containing district); a sale in no district, or without
    coordinates, keeps one row with a null district. Adds ``SchoolDistrict``."""
    found = containing_districts(sales, districts, cell_size)
    exploded = found.select("*", F.explode_outer("__districts").alias("__d"))
    extra = [F.col("__d.district_id").alias("district_id")] if keep_district_id else []
    return exploded.select(
        *[F.col(f"`{n}`") for n in sales.columns], *extra, F.col("__d.SchoolDistrict").alias("SchoolDistrict")
    )


def one_district_per_record(sales: DataFrame, districts: DataFrame, cell_size: float = DEFAULT_CELL_SIZE) -> DataFrame:
    """One row per sale row: the containing district with the smallest name (nulls last,
    ties by smallest id) and the number of containing districts."""
    found = containing_districts(sales, districts, cell_size)
    # Smallest name first, missing names last, then smallest id.
    best = ("array_min(transform(__districts, d -> named_struct("
            "'k1', d.SchoolDistrict IS NULL, 'k2', d.SchoolDistrict, 'k3', d.district_id, 'd', d)))")
    return found.selectExpr("*", f"{best} AS __best").selectExpr(
        *[f"`{n}`" for n in sales.columns],
        "__best.d.district_id AS district_id",
        "__best.d.SchoolDistrict AS SchoolDistrict",
        "CAST(size(__districts) AS BIGINT) AS district_count",
    )


def drop_rows_missing_coordinates(df: DataFrame, lng: str = "Longitude", lat: str = "Latitude") -> DataFrame:
    """Rows with both coordinates present (zero or out-of-state values included)."""
    return df.dropna(subset=[lat, lng])


def district_match_rate(features: DataFrame) -> DataFrame:
    """Among joined rows with both coordinates, the share that received a district name."""
    located = drop_rows_missing_coordinates(features)
    counts = located.agg(
        F.count("*").alias("joined_rows"), F.count("SchoolDistrict").alias("matched_rows")
    )
    return counts.select(
        "joined_rows", "matched_rows",
        F.try_divide(F.col("matched_rows"), F.col("joined_rows")).cast("double").alias("match_rate"),
    )


# ---- reference SQL (DuckDB) over the staged tables, used to test the jobs ----------
# A brute-force even-odd test of every sale against every polygon edge whose
# latitude span covers the sale: independent of the grid used by the job.

DISTRICTS_CTE = """
districts AS (
  SELECT district_id, DistrictName AS SchoolDistrict, DistrictType,
    CASE WHEN crs IS NULL OR crs IN ('EPSG:4326', 'OGC:CRS84') THEN coordinates
         WHEN crs = 'EPSG:3857' THEN list_transform(coordinates, lambda poly: list_transform(poly,
           lambda ring: list_transform(ring, lambda v: [
             degrees(v[1] / 6378137.0),
             degrees(atan((exp(v[2] / 6378137.0) - exp(-v[2] / 6378137.0)) / 2))])))
    END AS coordinates
  FROM school_districts)"""

CONTAINMENT_CTES = """
district_parts AS (
  SELECT district_id, SchoolDistrict, unnest(coordinates) AS rings,
         generate_subscripts(coordinates, 1) AS part_id
  FROM districts),
district_rings AS (SELECT district_id, SchoolDistrict, part_id, unnest(rings) AS ring FROM district_parts),
district_edges AS (
  SELECT district_id, SchoolDistrict, part_id,
         ring[i][1] AS x1, ring[i][2] AS y1, ring[i % len(ring) + 1][1] AS x2, ring[i % len(ring) + 1][2] AS y2
  FROM district_rings, LATERAL (SELECT unnest(range(1, len(ring) + 1)) AS i)),
point_edges AS (
  SELECT p.rid, e.district_id, e.SchoolDistrict, e.part_id, e.x1, e.y1, e.x2, e.y2,
         p.Longitude AS px, p.Latitude AS py,
         (e.x2 - e.x1) * (p.Latitude - e.y1) - (e.y2 - e.y1) * (p.Longitude - e.x1) AS crossp
  FROM points p JOIN district_edges e
    ON least(e.y1, e.y2) <= p.Latitude AND greatest(e.y1, e.y2) >= p.Latitude),
part_hits AS (
  SELECT rid, district_id, SchoolDistrict, part_id,
    bool_or(crossp = 0 AND px BETWEEN least(x1, x2) AND greatest(x1, x2)
            AND py BETWEEN least(y1, y2) AND greatest(y1, y2)) AS on_edge,
    sum(CASE WHEN ((y1 > py) <> (y2 > py)) AND ((crossp > 0) = (y2 > y1)) THEN 1 ELSE 0 END) AS crossings
  FROM point_edges GROUP BY ALL),
inside AS (SELECT DISTINCT rid, district_id, SchoolDistrict FROM part_hits
           WHERE NOT on_edge AND crossings % 2 = 1)"""


def _features_ctes() -> str:
    from casametrics.operators.features import SOLD_METRICS_CTES

    return f"""{SOLD_METRICS_CTES},{DISTRICTS_CTE},
sold_rows AS MATERIALIZED (SELECT row_number() OVER () AS rid, * FROM sold_metrics),
points AS (SELECT rid, Latitude, Longitude FROM sold_rows WHERE Latitude IS NOT NULL AND Longitude IS NOT NULL),
{CONTAINMENT_CTES},
located AS (SELECT s.*, i.district_id, i.SchoolDistrict FROM sold_rows s LEFT JOIN inside i ON s.rid = i.rid),
features AS (SELECT * EXCLUDE (rid, district_id) FROM located)"""


# Sold-metric CTEs, the normalised ``districts``, the containment CTEs, ``located`` and ``features``.
FEATURES_CTES = _features_ctes()

STAGE_DISTRICT_BOUNDARIES_SQL = f"WITH {DISTRICTS_CTE}\nSELECT district_id, SchoolDistrict, DistrictType, coordinates FROM districts"
ENGINEER_SOLD_FEATURES_SQL = f"WITH {FEATURES_CTES}\nSELECT * FROM features"
JOIN_SCHOOL_DISTRICTS_SQL = f"""WITH {FEATURES_CTES}
SELECT ListingKey, file_id, district_id, SchoolDistrict FROM located"""
ONE_DISTRICT_PER_RECORD_SQL = f"""WITH {FEATURES_CTES},
ranked AS (SELECT rid, district_id, SchoolDistrict, count(*) OVER (PARTITION BY rid) AS district_count,
                  row_number() OVER (PARTITION BY rid ORDER BY SchoolDistrict ASC NULLS LAST, district_id) AS pos
           FROM inside)
SELECT s.ListingKey, s.file_id, r.district_id, r.SchoolDistrict, coalesce(r.district_count, 0) AS district_count
FROM sold_rows s LEFT JOIN ranked r ON s.rid = r.rid AND r.pos = 1"""
DROP_ROWS_MISSING_COORDINATES_SQL = f"""WITH {FEATURES_CTES}
SELECT ListingKey, file_id, Latitude, Longitude FROM sold_metrics WHERE Latitude IS NOT NULL AND Longitude IS NOT NULL"""
DISTRICT_MATCH_RATE_SQL = f"""WITH {FEATURES_CTES},
counts AS (SELECT count(*) AS joined_rows, count(SchoolDistrict) AS matched_rows FROM features
           WHERE Latitude IS NOT NULL AND Longitude IS NOT NULL)
SELECT joined_rows, matched_rows, CASE WHEN joined_rows > 0 THEN matched_rows / joined_rows END AS match_rate
FROM counts"""
NEGATIVE_DURATION_COUNTS_SQL = f"""WITH {FEATURES_CTES}
SELECT * FROM (SELECT count_if(ListingToContractDays_Invalid) AS ListingToContractDays_Invalid,
                      count_if(ContractToCloseDays_Invalid) AS ContractToCloseDays_Invalid FROM features)
UNPIVOT (invalid_count FOR column_name IN (ListingToContractDays_Invalid, ContractToCloseDays_Invalid))"""

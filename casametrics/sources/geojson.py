"""Reader for district boundaries staged as GeoJSON feature collections.

Produces the district table shape the spatial join stages: ``district_id``,
``DistrictName``, ``DistrictType``, ``crs`` and ``coordinates`` as a list of
polygons (rings of ``[x, y]`` vertices). A collection file is one JSON
document, so each file is parsed by one task; features are then spread as rows.
Geometry coordinates are read as raw JSON text so that Polygons (three levels)
and MultiPolygons (four levels) can share one schema; a Polygon becomes a
one-polygon list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casametrics.operators.spatial import NAME_CANDIDATES

_SCHEMA = (
    "crs struct<properties: struct<name: string>>, "
    "features array<struct<id: string, properties: map<string, string>, "
    "geometry: struct<type: string, coordinates: string>>>"
)
_POLYGON = "array<array<array<double>>>"
_MULTIPOLYGON = "array<array<array<array<double>>>>"


def _crs_name(name: F.Column) -> F.Column:
    """``EPSG:<code>`` from names such as ``urn:ogc:def:crs:EPSG::3857``; CRS84 means 4326."""
    code = F.regexp_extract(name, r"EPSG:+([0-9]+)", 1)
    return (
        F.when(name.isNull(), F.lit(None).cast("string"))
        .when(name.rlike("CRS84"), F.lit("EPSG:4326"))
        .when(code != "", F.concat(F.lit("EPSG:"), code))
        .otherwise(name)
    )


def _name_key(features: str) -> F.Column:
    """The property of a collection's ``features`` that names the districts: the first of the usual
    keys that any of them has, otherwise the first key in sorted order."""
    keys = F.array_distinct(F.flatten(F.transform(F.expr(features), lambda f: F.coalesce(F.map_keys(f.properties), F.array().cast("array<string>")))))
    known = F.filter(F.array(*[F.lit(x) for x in NAME_CANDIDATES]), lambda x: F.array_contains(keys, x))
    return F.coalesce(F.get(known, F.lit(0)), F.array_min(keys))


def read_geojson_districts(spark: SparkSession, paths, name_property: str | None = None) -> DataFrame:
    """District rows from GeoJSON feature collections (one or more files or folders).

    The name comes from ``name_property`` or, when not given, from the first of the
    usual name keys that the file has; it is chosen once for each file, as files of
    different years name it differently. ``district_id`` is the feature's ``id`` when
    numeric. Any other feature gets a negative number of its own, counted over all
    files in the order of their names, so it is the same in every run.
    """
    docs = spark.read.schema(_SCHEMA).option("multiLine", "true").json(paths)
    docs = docs.select("*", F.col("_metadata.file_path").alias("path"))
    # One row per file: its features are numbered after those of the files before it.
    sizes = docs.groupBy("path").agg(F.sum(F.size("features")).alias("size"))
    before = F.sum("size").over(Window.orderBy("path").rowsBetween(Window.unboundedPreceding, -1))
    numbered = sizes.select("path", F.coalesce(before, F.lit(0)).alias("before"))
    key = F.lit(name_property) if name_property else _name_key("features")
    features = docs.join(numbered, "path").select(
        _crs_name(F.col("crs.properties.name")).alias("crs"), "before", key.alias("key"),
        F.posexplode("features").alias("position", "feature"),
    )
    geometry_type = F.col("feature.geometry.type")
    raw = F.col("feature.geometry.coordinates")
    coordinates = (
        F.when(geometry_type == "Polygon", F.array(F.from_json(raw, _POLYGON)))
        .when(geometry_type == "MultiPolygon", F.from_json(raw, _MULTIPOLYGON))
    )
    return features.select(
        F.coalesce(F.col("feature.id").try_cast("bigint"), -1 - F.col("before") - F.col("position")).alias("district_id"),
        F.try_element_at("feature.properties", F.col("key")).alias("DistrictName"),
        F.try_element_at("feature.properties", F.lit("DistrictType")).alias("DistrictType"),
        "crs",
        coordinates.alias("coordinates"),
    ).where(F.col("coordinates").isNotNull())

"""District boundaries from GeoJSON collections feed the same spatial join."""

import json
import os
import tempfile

from casametrics.operators import spatial
from casametrics.sources.geojson import read_geojson_districts


def _square(x0, y0, size):
    return [[x0, y0], [x0 + size, y0], [x0 + size, y0 + size], [x0, y0 + size], [x0, y0]]


def test_polygons_and_multipolygons_join_like_staged_tables(spark):
    # A made-up collection: a Polygon district and a two-part MultiPolygon district.
    collection = {
        "type": "FeatureCollection",
        "features": [
            {"type": "Feature", "id": 11, "properties": {"DISTRICTNA": "North", "DistrictType": "Unified"},
             "geometry": {"type": "Polygon", "coordinates": [_square(-120.0, 35.0, 1.0)]}},
            {"type": "Feature", "properties": {"DISTRICTNA": "Islands", "DistrictType": "High"},
             "geometry": {"type": "MultiPolygon",
                          "coordinates": [[_square(-110.0, 30.0, 0.5)], [_square(-109.0, 30.0, 0.5)]]}},
        ],
    }
    folder = tempfile.mkdtemp(prefix="run-")
    path = os.path.join(folder, "districts.geojson")
    with open(path, "w") as handle:
        json.dump(collection, handle)
    raw = read_geojson_districts(spark, path)
    rows = {r.DistrictName: r for r in raw.collect()}
    assert rows["North"].district_id == 11 and rows["North"].crs is None
    assert len(rows["Islands"].coordinates) == 2 and rows["Islands"].district_id == -2
    districts = spatial.stage_district_boundaries(raw)
    points = spark.createDataFrame([(1, 35.5, -119.5), (2, 30.25, -108.75), (3, 0.0, 0.0)],
                                   "ListingKey long, Latitude double, Longitude double")
    got = {r.ListingKey: r.SchoolDistrict for r in spatial.join_school_districts(points, districts).collect()}
    assert got == {1: "North", 2: "Islands", 3: None}


def test_crs_names_are_normalised(spark):
    collection = {"type": "FeatureCollection", "crs": {"properties": {"name": "urn:ogc:def:crs:EPSG::3857"}},
                  "features": [{"type": "Feature", "properties": {"NAME": "M"},
                                "geometry": {"type": "Polygon", "coordinates": [_square(0.0, 0.0, 1.0)]}}]}
    folder = tempfile.mkdtemp(prefix="run-")
    path = os.path.join(folder, "metric.geojson")
    with open(path, "w") as handle:
        json.dump(collection, handle)
    row = read_geojson_districts(spark, path).first()
    assert (row.crs, row.DistrictName) == ("EPSG:3857", "M")


def test_features_without_ids_get_numbers_unique_over_all_files(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    ring = [[0, 0], [1, 0], [1, 1], [0, 0]]
    for name, key in (("a", "NAME"), ("b", "DistrictName")):
        features = [{"type": "Feature", "properties": {key: f"{name}{k}", "NAME_2": "x"}, "geometry": {"type": "Polygon", "coordinates": [ring]}} for k in range(3)]
        features.append({"type": "Feature", "id": 7 if name == "a" else 8, "properties": {key: None}, "geometry": {"type": "Polygon", "coordinates": [ring]}})
        with open(f"{folder}/{name}.json", "w") as handle:
            json.dump({"type": "FeatureCollection", "features": features}, handle)
    found = {r.district_id: r.DistrictName for r in read_geojson_districts(spark, folder).collect()}
    assert found == {-1: "a0", -2: "a1", -3: "a2", 7: None, -5: "b0", -6: "b1", -7: "b2", 8: None}

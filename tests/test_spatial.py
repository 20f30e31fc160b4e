"""Point-in-polygon join on hand-made districts: overlap, holes, edges, vertices, units."""

import math

from casametrics.operators import spatial

SCHEMA = ("district_id long, DistrictName string, DistrictType string, crs string, "
          "coordinates array<array<array<array<double>>>>")


def _square(x0, y0, size):
    return [[x0, y0], [x0 + size, y0], [x0 + size, y0 + size], [x0, y0 + size], [x0, y0]]


def _districts(spark):
    # Made-up districts: a square with a square hole, an overlapping square, a
    # diamond whose box is not its shape, and a two-part district.
    rows = [
        (1, "Alpha", "Unified", None, [[_square(-120.0, 35.0, 1.0), _square(-119.75, 35.25, 0.5)]]),
        (2, "Beta", "Elementary", "EPSG:4326", [[_square(-119.5, 35.5, 1.0)]]),
        (3, None, "High", "EPSG:4326",
         [[[[-117.0, 33.0], [-116.5, 33.5], [-117.0, 34.0], [-117.5, 33.5], [-117.0, 33.0]]]]),
        (4, "Delta", "Unified", "EPSG:4326", [[_square(-110.0, 30.0, 0.25)], [_square(-109.0, 30.0, 0.25)]]),
    ]
    return spatial.stage_district_boundaries(spark.createDataFrame(rows, SCHEMA))


def _points(spark, pts):
    return spark.createDataFrame(
        [(i, lat, lng) for i, (lng, lat) in enumerate(pts)], "ListingKey long, Latitude double, Longitude double")


def test_containment_cases(spark):
    pts = [
        (-119.9, 35.1),   # 0: in Alpha only
        (-119.4, 35.6),   # 1: in Alpha's hole and in Beta
        (-119.2, 35.7),   # 2: in Alpha and Beta (overlap)
        (-120.0, 35.5),   # 3: on Alpha's west edge
        (-120.0, 35.0),   # 4: on Alpha's vertex
        (-119.75, 35.4),  # 5: on the hole's edge
        (-117.0, 33.5),   # 6: in the diamond (unnamed)
        (-117.45, 33.1),  # 7: in the diamond's box, outside the diamond
        (-108.9, 30.1),   # 8: in Delta's second part
        (None, 35.1),     # 9: no longitude
        (-100.0, 40.0),   # 10: in no district
    ]
    joined = spatial.join_school_districts(_points(spark, pts), _districts(spark), keep_district_id=True)
    got = {}
    for r in joined.collect():
        got.setdefault(r.ListingKey, set()).add(r.district_id)
    assert got == {
        0: {1}, 1: {2}, 2: {1, 2}, 3: {None}, 4: {None}, 5: {None}, 6: {3}, 7: {None}, 8: {4},
        9: {None}, 10: {None},
    }
    assert joined.count() == len(pts) + 1


def test_one_district_per_record_prefers_smallest_name(spark):
    pts = [(-119.2, 35.7), (-117.0, 33.5), (-100.0, 40.0)]
    out = {r.ListingKey: r for r in spatial.one_district_per_record(_points(spark, pts), _districts(spark)).collect()}
    assert (out[0].SchoolDistrict, out[0].district_count) == ("Alpha", 2)
    assert (out[1].district_id, out[1].SchoolDistrict, out[1].district_count) == (3, None, 1)
    assert (out[2].district_id, out[2].district_count) == (None, 0)


def test_mercator_boundaries_are_converted(spark):
    r = 6378137.0

    def to_mercator(lng, lat):
        return [math.radians(lng) * r, math.log(math.tan(math.pi / 4 + math.radians(lat) / 2)) * r]

    ring = [to_mercator(x, y) for x, y in _square(-121.0, 36.0, 1.0)]
    rows = [(9, "Metric", "Unified", "EPSG:3857", [[ring]])]
    districts = spatial.stage_district_boundaries(spark.createDataFrame(rows, SCHEMA))
    first = districts.first().coordinates[0][0][0]
    assert abs(first[0] + 121.0) < 1e-9 and abs(first[1] - 36.0) < 1e-9
    joined = spatial.join_school_districts(_points(spark, [(-120.5, 36.5), (-119.5, 36.5)]), districts)
    assert sorted((r.ListingKey, r.SchoolDistrict) for r in joined.collect()) == [(0, "Metric"), (1, None)]


def test_unknown_coordinate_system_fails(spark):
    import pytest

    rows = [(9, "Odd", "Unified", "EPSG:2229", [[_square(0.0, 0.0, 1.0)]])]
    with pytest.raises(Exception, match="unsupported coordinate system"):
        spatial.stage_district_boundaries(spark.createDataFrame(rows, SCHEMA)).collect()


def test_match_rate_excludes_unlocated_rows(spark):
    df = spark.createDataFrame(
        [(1.0, 1.0, "A"), (1.0, 1.0, None), (None, 1.0, None)], "Latitude double, Longitude double, SchoolDistrict string")
    out = spatial.district_match_rate(df).first()
    assert (out.joined_rows, out.matched_rows, out.match_rate) == (2, 1, 0.5)

"""Jobs must follow their input: rewritten files, empty datasets and absent columns."""

import os
import tempfile

from pyspark.sql import functions as F

from casametrics import presets
from casametrics.functions.expressions import parse_date_text
from casametrics.operators import cleaning, combine, rates, spatial, summary
from casametrics.plans import jobs


def _square(x0, y0, x1, y1):
    return [[float(x), float(y)] for x, y in ((x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0))]


def _district(spark, *rings):
    schema = "district_id long, SchoolDistrict string, DistrictType string, coordinates array<array<array<array<double>>>>"
    return spark.createDataFrame([(1, "North", "Unified", [list(rings)])], schema)


def _located(spark, districts, *points):
    rows = spark.createDataFrame([(float(x), float(y)) for x, y in points], "Longitude double, Latitude double")
    return {(r.Longitude, r.Latitude): r.SchoolDistrict for r in spatial.join_school_districts(rows, districts).collect()}


def test_boundaries_rewritten_in_place_are_read_again(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "districts")
    _district(spark, _square(0, 0, 1, 1)).coalesce(1).write.parquet(path)
    assert _located(spark, spark.read.parquet(path), (0.5, 0.5)) == {(0.5, 0.5): "North"}
    part = next(x for x in os.listdir(path) if x.endswith(".parquet"))
    other = os.path.join(tempfile.mkdtemp(prefix="run-"), "districts")
    _district(spark, _square(5, 5, 6, 6.5)).coalesce(1).write.parquet(other)
    moved = next(x for x in os.listdir(other) if x.endswith(".parquet"))
    with open(f"{other}/{moved}", "rb") as new, open(f"{path}/{part}", "wb") as old:
        old.write(new.read())
    os.remove(f"{path}/.{part}.crc")
    os.utime(f"{path}/{part}", (1, 1))
    spark.catalog.refreshByPath(path)
    assert _located(spark, spark.read.parquet(path), (0.5, 0.5)) == {(0.5, 0.5): None}


def test_a_point_in_two_overlapping_holes_is_outside(spark):
    district = _district(spark, _square(0, 0, 10, 10), _square(2, 2, 6, 6), _square(4, 4, 8, 8))
    found = _located(spark, district, (1, 1.5), (3, 3.5), (5, 5.5), (7, 7.5), (9, 9.5))
    assert list(found.values()).count("North") == 2
    assert found[(5.0, 5.5)] is None


def test_date_text_with_a_line_break_is_not_a_date(spark):
    rows = spark.createDataFrame([("2024-01-05\n",), ("2024-01-05",)], "d string")
    assert [r[0] is None for r in rows.select(parse_date_text("d")).collect()] == [True, False]


def test_reports_have_a_row_for_a_dataset_without_lines(spark):
    only = spark.createDataFrame([(presets.LISTING, "2024-01", None)], "dataset string, year_month string, rate_30yr_fixed double")
    counts = combine.row_counts_by_dataset(only, "cleaned").collect()
    assert {(r.dataset, r.row_count) for r in counts} == {(presets.LISTING, 1), (presets.SOLD, 0)}
    checked = {r.dataset: (r.row_count, r.rows_without_rate, r.passed) for r in rates.rate_join_validation(only).collect()}
    assert checked == {presets.LISTING: (1, 1, False), presets.SOLD: (0, 0, False)}
    assert {r.dataset: r.first_month for r in rates.export_month_range(only).collect()} == {presets.LISTING: "2024-01", presets.SOLD: None}
    flags = cleaning.flag_counts(only.withColumn("invalid_price_flag", F.lit(True))).collect()
    assert {(r.dataset, r.flagged_count) for r in flags} == {(presets.LISTING, 1), (presets.SOLD, 0)}


def test_streamed_flag_totals_have_rows_for_a_dataset_without_homes(spark, data_root):
    folder = tempfile.mkdtemp(prefix="run-")
    for name in ("export_files", "listing_export", "sold_export"):
        table = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
        table = table.where("PropertyType <> 'Residential'") if name == "sold_export" else table
        table.write.parquet(f"{folder}/{name}.parquet")
    streamed, counted = (sorted(map(tuple, job(spark, folder).collect())) for job in (jobs.streaming_flag_counts, jobs.flag_counts))
    assert streamed == counted
    assert [n for dataset, _, n in streamed if dataset == presets.SOLD] == [0] * len(presets.QUALITY_FLAGS)


def test_sales_without_validity_flags_count_as_valid(spark):
    keys = {k: F.lit("x") for k in presets.SUMMARY_KEYS}
    sales = spark.createDataFrame([("2024-03-05", 100.0, 7.0)], "CloseDate string, ClosePrice double, DaysOnMarket double")
    sales = sales.withColumn("CloseDate", F.to_timestamp_ntz("CloseDate")).withColumns(keys)
    assert summary.monthly_days_on_market(sales).first().AvgDaysOnMarket == 7.0

"""Hand-computed cases for the cleaning, metric, outlier and summary rules."""

import datetime as dt

from pyspark.sql import functions as F

from casametrics.functions.expressions import (
    month_label,
    parse_date_text,
    parse_number_text,
    round_half_even,
    whole_days_between,
)
from casametrics.operators import cleaning, files, outliers, summary
from casametrics.operators.features import price_metrics


def test_null_comparison_flags_false(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (1.0,), (None,)], "ClosePrice double")
    flags = [r.invalid_price_flag for r in cleaning.flag_invalid_numbers(df).collect()]
    assert flags == [True, True, False, False]


def test_bounding_box_counts_missing_as_outside(spark):
    rows = [(32.0, -125.0), (42.0, -114.0), (42.1, -120.0), (None, -120.0), (0.0, 0.0)]
    df = spark.createDataFrame(rows, "Latitude double, Longitude double")
    out = cleaning.flag_coordinates(df).collect()
    assert [r.out_of_ca_bounds_flag for r in out] == [False, False, True, True, True]
    assert [r.missing_coord_flag for r in out] == [False, False, False, True, False]
    assert [r.zero_coord_flag for r in out] == [False, False, False, False, True]


def test_date_text_parsing(spark):
    texts = ["2024-01-05", "2024-01-05 10:11:12", "2024-01-05T10:11:12", "0000-00-00", "2024-02-30",
             "", "2024-1-5", "05/01/2024", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(parse_date_text("t").alias("d")).collect()]
    assert got == [
        dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 5, 10, 11, 12), dt.datetime(2024, 1, 5, 10, 11, 12),
        None, None, None, None, None, None,
    ]


def test_number_text_parsing(spark):
    texts = ["1234", " 3.0 ", "-5", "+7.25", "$1,234,000", "NA", "12d", "1e5", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.n for r in df.select(parse_number_text("t").alias("n")).collect()]
    assert got == [1234.0, 3.0, -5.0, 7.25, None, None, None, None, None, None]


def test_day_count_is_floor_of_elapsed_time(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 12), dt.datetime(2024, 1, 1, 1)),
         (dt.datetime(2024, 1, 1, 23), dt.datetime(2024, 1, 2, 1)),
         (dt.datetime(2024, 1, 1), None)],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert [r.d for r in df.select(whole_days_between("a", "b").alias("d")).collect()] == [-1, 0, None]


def test_rounding_half_even_after_scaling(spark):
    df = spark.createDataFrame([(500000.5,), (500001.5,), (2.25,), (1.015,)], "x double")
    out = df.select(round_half_even("x", 0).alias("r0"), round_half_even("x", 1).alias("r1")).collect()
    assert [r.r0 for r in out] == [500000.0, 500002.0, 2.0, 1.0]
    assert [r.r1 for r in out][2] == 2.2


def test_month_label_of_missing_date_is_nat(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 3, 9),), (None,)], "d timestamp_ntz")
    assert [r.m for r in df.select(month_label("d").alias("m")).collect()] == ["2025-03", "NaT"]


def test_ratio_definitions(spark):
    rows = [(100.0, 0.0, False), (100.0, -50.0, False), (100.0, None, False), (100.0, 80.0, False)]
    df = spark.createDataFrame(
        [(1, 1, c, o, p, 10.0) for c, o, p in rows],
        "ListingKey long, file_id long, ClosePrice double, OriginalListPrice double, "
        "invalid_price_flag boolean, LivingArea double",
    )
    out = price_metrics(df).collect()
    assert [r.PriceRatio for r in out] == [None, -2.0, None, 1.25]
    assert [r.PositiveListRatio for r in out] == [None, None, None, 1.25]


def _sold(spark, rows):
    """Cleaned sales made up for the test: keys, close date, price, days, original price, flags."""
    schema = ("City string, CountyOrParish string, PostalCode string, PropertySubType string, "
              "CloseDate timestamp_ntz, ClosePrice double, DaysOnMarket double, OriginalListPrice double, "
              "invalid_price_flag boolean, invalid_dom_flag boolean")
    return spark.createDataFrame(rows, schema)


def _listings(spark, rows):
    schema = ("City string, CountyOrParish string, PostalCode string, PropertySubType string, "
              "ListingContractDate timestamp_ntz")
    return spark.createDataFrame(rows, schema)


def test_summary_validity_rules(spark):
    day = dt.datetime(2024, 5, 3)
    sold = _sold(spark, [
        ("A", "C", "90001", "SFR", day, 0.0, 10.0, 100.0, True, False),     # invalid price only
        ("B", "C", "90001", "SFR", day, 0.0, -1.0, 100.0, True, True),      # invalid in both: no row
        (None, "C", "90001", "SFR", day, 5.0, 1.0, 5.0, False, False),      # null key: no row
        ("D", "C", "90001", "SFR", None, 500000.0, 2.0, 400000.0, False, False),
        ("D", "C", "90001", "SFR", None, 500001.0, 4.0, None, False, False),
    ])
    listings = _listings(spark, [("A", "C", "90001", "SFR", day), ("E", "C", "90001", "SFR", None)])
    out = {r.City: r for r in summary.market_summary(listings, sold).collect()}
    assert set(out) == {"A", "D", "E"}
    assert (out["A"].NewListings, out["A"].ClosedSales, out["A"].AvgDaysOnMarket) == (1, 0, 10.0)
    assert out["A"].MedianClosePrice is None
    assert out["D"].YrMo == "NaT" and out["D"].ClosedSales == 2
    assert out["D"].MedianClosePrice == 500000.0  # 500000.5 rounds half to even
    assert out["D"].AvgCloseToOriginalListRatio == 1.25
    assert out["E"].YrMo == "NaT" and out["E"].NewListings == 1 and out["E"].ClosedSales == 0


def test_outlier_fences_and_null_rows(spark):
    df = spark.createDataFrame([(float(v) if v is not None else None, 1.0, 1.0)
                                for v in (1, 2, 3, 4, 100, None)],
                               "ClosePrice double, LivingArea double, DaysOnMarket double")
    bounds = {r.field: r for r in outliers.iqr_bounds(df).collect()}
    assert (bounds["ClosePrice"].lower, bounds["ClosePrice"].upper) == (-1.0, 7.0)
    flagged = outliers.detect_outliers(df)
    kept = [r.ClosePrice for r in outliers.filter_outliers(flagged).collect()]
    assert sorted(kept, key=lambda v: (v is None, v)) == [1.0, 2.0, 3.0, 4.0, None]
    medians = {r.field: r for r in outliers.median_before_after(flagged).collect()}
    assert (medians["ClosePrice"].median_before, medians["ClosePrice"].median_after) == (3.0, 2.5)


def test_missing_threshold_uses_rounded_percentage(spark):
    from casametrics.operators.profiling import missing_value_report

    rows = [("Listing", None if i < 9 else "x", None) for i in range(10)]
    df = spark.createDataFrame(rows, "dataset string, a string, b string")
    report = {r.column_name: r for r in missing_value_report(df).collect()}
    assert (report["a"].missing_pct, report["a"].high_missing) == (90.0, False)
    assert (report["b"].missing_pct, report["b"].high_missing) == (100.0, True)


def test_file_choice(spark):
    stamp = dt.datetime(2024, 3, 1)
    rows = [
        (1, "R1", "Listing", "202401", "plain", "R1/Listing202401.csv", "a,b", stamp),
        (2, "R1", "Listing", "202401", "filled", "R1/Listing202401_filled.csv", "a,b", stamp),
        (3, "R1", "Listing", "202402", "plain", "R1/Listing202402.csv", "a,b", stamp),
        (4, "R1", "Listing", "202312", "plain", "R1/Listing202312.csv", "a,b", stamp),
        (5, "R1", "Sold", "202401", "draft", "R1/Sold202401_draft.csv", "a,b", stamp),
    ]
    manifest = spark.createDataFrame(
        rows, "file_id long, board string, dataset string, period string, variant string, "
              "file_name string, header string, staged_at timestamp_ntz")
    picks = files.select_monthly_files(manifest, "202401", "202403")
    got = {(r.dataset, r.period): (r.file_id, r.status) for r in picks.collect()}
    assert got[("Listing", "202401")] == (2, "filled")
    assert got[("Listing", "202402")] == (3, "plain")
    assert got[("Listing", "202403")] == (None, "missing")
    assert got[("Sold", "202401")] == (None, "missing")
    assert len(got) == 6


def test_repeated_column_mismatch_counts_text(spark):
    df = spark.createDataFrame(
        [("Listing", "x", "x"), ("Listing", "x", "y"), ("Listing", None, "z"), ("Listing", "2775", "2775.0")],
        "dataset string, A string, A_1 string")
    report = cleaning.repeated_column_mismatches(df).collect()
    assert {(r.dataset, r.column_name, r.original_column, r.mismatch_count) for r in report} == {
        ("Listing", "A_1", "A", 2), ("Sold", "A_1", "A", 0)}
    assert cleaning.drop_repeated_columns(df).columns == ["dataset", "A"]


def test_header_mask_nulls_columns_absent_from_header(spark):
    from casametrics.operators.combine import lines_of_chosen_files

    stamp = dt.datetime(2024, 3, 1)
    manifest = spark.createDataFrame(
        [(1, "R1", "Listing", "202401", "plain", "f1", "ListingKey,PropertyType", stamp),
         (2, "R1", "Sold", "202401", "plain", "f2", "ListingKey,PropertyType,City", stamp)],
        "file_id long, board string, dataset string, period string, variant string, "
        "file_name string, header string, staged_at timestamp_ntz")
    lines = spark.createDataFrame(
        [("Listing", 10, 1, "Residential", "Town"), ("Sold", 11, 2, "Residential", "Town"),
         ("Sold", 12, 1, "Residential", "Town")],
        "dataset string, ListingKey long, file_id long, PropertyType string, City string")
    out = {r.ListingKey: r.City for r in lines_of_chosen_files(lines, manifest, "202401", "202401").collect()}
    assert out == {10: None, 11: "Town"}


def test_quality_flags_never_null(spark):
    df = spark.createDataFrame(
        [(None,) * 9],
        "ClosePrice double, LivingArea double, DaysOnMarket double, BedroomsTotal double, "
        "BathroomsTotalInteger double, ListingContractDate timestamp_ntz, PurchaseContractDate timestamp_ntz, "
        "CloseDate timestamp_ntz, Latitude double",
    ).withColumn("Longitude", F.lit(None).cast("double"))
    out = cleaning.flag_coordinates(cleaning.flag_date_order(cleaning.flag_invalid_numbers(df))).first()
    assert all(out[f] is not None for f in (
        "invalid_price_flag", "invalid_area_flag", "invalid_dom_flag", "invalid_beds_baths_flag",
        "listing_after_close_flag", "purchase_after_close_flag", "negative_timeline_flag",
        "missing_coord_flag", "zero_coord_flag", "positive_lng_flag", "out_of_ca_bounds_flag"))


def test_header_drift_report(spark):
    stamp = dt.datetime(2024, 3, 1)
    rows = [
        (1, "R1", "Listing", "202401", "plain", "a", "K,A,B", stamp),
        (2, "R1", "Listing", "202402", "plain", "b", "K,B,A,C", stamp),
        (3, "R1", "Listing", "202403", "plain", "c", "K,A,C", stamp),
        (4, "R2", "Listing", "202401", "plain", "d", "K,Z", stamp),
    ]
    manifest = spark.createDataFrame(
        rows, "file_id long, board string, dataset string, period string, variant string, "
              "file_name string, header string, staged_at timestamp_ntz")
    got = {r.file_id: (r.column_count, r.missing_columns, r.reordered)
           for r in files.header_drift_report(manifest).collect()}
    assert got == {1: (3, ["C"], False), 2: (4, [], True), 3: (3, ["B"], False), 4: (2, [], False)}


def test_property_type_share_keeps_null_group(spark):
    from casametrics.operators.combine import property_type_share

    lines = spark.createDataFrame(
        [("Listing", "Residential"), ("Listing", None), ("Listing", "Land"), ("Listing", "Residential")],
        "dataset string, PropertyType string")
    got = {r.PropertyType: (r.row_count, r.share) for r in property_type_share(lines).collect()}
    assert got == {"Residential": (2, 0.5), None: (1, 0.25), "Land": (1, 0.25)}


def test_select_present_columns(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert cleaning.select_present_columns(df, ["b", "z", "a"]).columns == ["b", "a"]


def test_rate_series_csv_by_position(spark, tmp_path):
    from casametrics.sources.tables import read_rate_series_csv

    # A made-up weekly series with a gap and a malformed date.
    path = tmp_path / "rates.csv"
    path.write_text("observation_date,MORTGAGE30US\n2026-06-05,5.85\n2026-06-12,\n06/19/2026,5.91\n2026-06-26,6.0\n")
    rows = [(str(r.date), r.rate_30yr_fixed) for r in read_rate_series_csv(spark, str(path)).collect()]
    assert rows == [("2026-06-05", 5.85), ("None", 5.91), ("2026-06-26", 6.0)]

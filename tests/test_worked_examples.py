"""Operators on small made-up tables, with the expected rows worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from casametrics import presets
from casametrics.functions.expressions import month_label, month_start
from casametrics.operators import cleaning, combine, features, listings, profiling, rates, spatial, summary, valuation


def _day(text):
    return dt.datetime.fromisoformat(text) if text else None


def _rows(df, *columns):
    return [tuple(r) for r in (df.select(*columns) if columns else df).collect()]


def test_only_exactly_residential_lines_stay(spark):
    df = spark.createDataFrame([(1, "Residential"), (2, "residential"), (3, "Residential "), (4, None), (5, "Land"), (1, "Residential")], "k int, PropertyType string")
    assert _rows(combine.filter_residential(df), "k") == [(1,), (1,)]


def test_unneeded_columns_go_and_defaults_fill_nulls(spark):
    df = spark.createDataFrame([(1, None, None, None, "x"), (2, "Y", "N", 35.5, None)], "k int, WaterfrontYN string, BasementYN string, BelowGradeFinishedArea double, BuilderName string")
    assert cleaning.drop_unneeded_columns(df).columns == df.columns[:-1]
    assert _rows(cleaning.fill_missing_defaults(df)) == [(1, "N", "N", 0.0, "x"), (2, "Y", "N", 35.5, None)]


def test_district_name_column_by_preference():
    assert spatial.resolve_name_column(["DistrictType", "NAME", "District"]) == "District"
    assert spatial.resolve_name_column(["NAME", "DISTRICTNA", "DistrictName"]) == "DistrictName"
    assert spatial.resolve_name_column(["code", "label"]) == "code"


def test_dates_out_of_order_are_flagged(spark):
    days = [("2024-03-01", "2024-03-05", "2024-04-01"), ("2024-05-01", "2024-03-05", "2024-04-01"), ("2024-03-01", "2024-04-02", "2024-04-01"), ("2024-04-01", "2024-04-01", "2024-04-01"), (None, "2024-04-02", None)]
    df = spark.createDataFrame([tuple(map(_day, x)) for x in days], "ListingContractDate timestamp_ntz, PurchaseContractDate timestamp_ntz, CloseDate timestamp_ntz")
    assert _rows(cleaning.flag_date_order(df), *presets.DATE_ORDER_FLAGS) == [
        (False, False, False), (True, False, True), (False, True, False), (False, False, False), (False, False, False)]


def test_negative_day_counts_are_flagged(spark):
    df = spark.createDataFrame([(-1, 0), (0, -5), (None, 3)], "ListingToContractDays long, ContractToCloseDays long")
    assert _rows(features.flag_negative_durations(df), "ListingToContractDays_Invalid", "ContractToCloseDays_Invalid") == [(True, False), (False, True), (False, False)]


def test_month_keys(spark):
    df = spark.createDataFrame([(_day("2024-02-29T23:59:59"),), (None,)], "d timestamp_ntz")
    assert _rows(df, month_start("d"), month_label("d")) == [(dt.date(2024, 2, 1), "2024-02"), (None, "NaT")]


def test_monthly_rates_and_their_join(spark):
    weekly = spark.createDataFrame([(dt.date(2024, 1, 4), 6.62), (dt.date(2024, 1, 11), 6.66), (dt.date(2024, 1, 18), 6.605), (dt.date(2024, 3, 7), 7.0)], "date date, rate_30yr_fixed double")
    monthly = rates.monthly_average_rate(weekly)
    assert sorted(_rows(monthly)) == [(dt.date(2024, 1, 1), 6.6283), (dt.date(2024, 3, 1), 7.0)]  # 19.885 / 3
    assert _rows(rates.latest_monthly_rates(monthly, 1)) == [(dt.date(2024, 3, 1), 7.0)]
    # A sale takes its closing month, a listing the month it was listed in.
    records = [(1, "Sold", "2024-01-31", "2024-03-01"), (2, "Listing", "2024-01-31", "2024-03-01"), (3, "Sold", "2024-02-01", None), (4, "Sold", "0000-00-00", None), (1, "Sold", "2024-01-31", "2024-03-01")]
    df = spark.createDataFrame(records, "k int, dataset string, CloseDate string, ListingContractDate string")
    joined = rates.join_monthly_rates(df, monthly)
    assert sorted(_rows(joined, "k", "rate_30yr_fixed"), key=str) == [(1, 6.6283), (1, 6.6283), (2, 7.0), (3, None), (4, None)]


def test_category_counts_come_largest_first(spark):
    rows = [("Sold", "Residential", x) for x in ("Condo", "House", "House", None)] + [("Listing", "Residential", "Condo")]
    df = spark.createDataFrame(rows, "dataset string, PropertyType string, PropertySubType string")
    assert _rows(profiling.property_type_counts(df)) == [
        ("Listing", "PropertySubType", "Condo", 1), ("Listing", "PropertyType", "Residential", 1),
        ("Sold", "PropertySubType", "House", 2), ("Sold", "PropertySubType", "Condo", 1), ("Sold", "PropertyType", "Residential", 4)]


HOME = "City string, CountyOrParish string, PostalCode string, PropertySubType string"


def test_new_listings_and_list_ratio_by_month(spark):
    listed = [("A", "C", "9", "H", _day("2024-01-05")), ("A", "C", "9", "H", _day("2024-01-31")), ("A", "C", "9", "H", None), (None, "C", "9", "H", _day("2024-01-05"))]
    df = spark.createDataFrame(listed, f"{HOME}, ListingContractDate timestamp_ntz")
    assert sorted(_rows(summary.new_listings_by_month(df), "YrMo", "NewListings")) == [("2024-01", 2), ("NaT", 1)]
    sold = [(100.0, 200.0, False), (300.0, 200.0, False), (900.0, 100.0, True), (50.0, 0.0, False)]
    sales = spark.createDataFrame([("A", "C", "9", "H", _day("2024-02-01"), *x) for x in sold], f"{HOME}, CloseDate timestamp_ntz, ClosePrice double, OriginalListPrice double, invalid_price_flag boolean")
    assert _rows(summary.monthly_list_ratio(sales), "YrMo", "AvgCloseToOriginalListRatio") == [("2024-02", 1.0)]  # (0.5 + 1.5) / 2


def test_the_summary_is_sorted_by_its_keys(spark):
    keys = [("B", "C", "9", "H"), ("A", "D", "9", "H"), ("A", "C", "9", "H")]
    listed = spark.createDataFrame([(*k, _day(d)) for k in keys for d in ("2024-02-01", "2024-01-01")], f"{HOME}, ListingContractDate timestamp_ntz")
    sold = spark.createDataFrame([], f"{HOME}, CloseDate timestamp_ntz, ClosePrice double, OriginalListPrice double, DaysOnMarket double")
    found = _rows(summary.market_summary(listed, sold), "City", "CountyOrParish", "YrMo")
    assert found == [("A", "C", "2024-01"), ("A", "C", "2024-02"), ("A", "D", "2024-01"), ("A", "D", "2024-02"), ("B", "C", "2024-01"), ("B", "C", "2024-02")]


LISTING = (
    "dataset string, ListingKey long, file_id long, ModificationTimestamp timestamp_ntz, MlsStatus string, CountyOrParish string, "
    "ListingContractDate timestamp_ntz, PurchaseContractDate timestamp_ntz, CloseDate timestamp_ntz, ContractStatusChangeDate timestamp_ntz, "
    "ClosePrice double, ListOfficeName string, BuyerOfficeName string"
)


def _record(dataset, key, file_id=1, modified="2024-01-01", status="Active", county="C", listed=None, contract=None, closed=None, changed=None, price=None, seller=None, buyer=None):
    return (dataset, key, file_id, _day(modified), status, county, *map(_day, (listed, contract, closed, changed)), price, seller, buyer)


def test_current_record_of_each_listing(spark):
    rows = [_record("Listing", 1, 5, "2024-06-01"), _record("Sold", 1, 2, "2024-05-01"), _record("Sold", 1, 3, "2024-05-01"), _record("Listing", 2, 1, "2024-02-01"), _record("Listing", 2, 1, "2024-03-01")]
    found = listings.current_listing_records(spark.createDataFrame(rows, LISTING))
    assert sorted(_rows(found, "ListingKey", "dataset", "file_id", "ModificationTimestamp", "file_count")) == [
        (1, "Sold", 3, _day("2024-05-01"), 3), (2, "Listing", 1, _day("2024-03-01"), 1)]


def test_homes_for_sale_at_month_ends(spark):
    rows = [
        _record("Listing", 1, listed="2024-01-10"),
        _record("Listing", 2, listed="2024-01-10", status="Expired", changed="2024-02-15"),
        _record("Sold", 3, listed="2024-01-20", contract="2024-02-01", closed="2024-02-20", status="Closed"),
        _record("Sold", 4, listed="2024-02-01", closed="2024-02-29T23:00:00", status="Closed"),
        _record("Listing", 5, listed="2024-01-10", county=None),
    ]
    found = listings.months_of_supply(spark.createDataFrame(rows, LISTING), "202401", "202403")
    assert sorted(_rows(found)) == [("C", "2024-01", 3, 0, None), ("C", "2024-02", 1, 2, 0.5), ("C", "2024-03", 1, 0, None)]


def test_offices_by_volume(spark):
    sales = [(100.0, "X", "X"), (200.0, "X", "Y"), (300.0, "Z", None), (0.0, "Z", "Z")]
    rows = [_record("Sold", k, closed="2024-05-05", price=p, seller=a, buyer=b) for k, (p, a, b) in enumerate(sales)]
    found = listings.office_market_share(spark.createDataFrame(rows, LISTING))
    got = {r.office_name: (r.listing_sides, r.buying_sides, r.volume, r.market_rank, r.market_share) for r in found.collect()}
    assert got == {"X": (2, 1, 400.0, 1, pytest.approx(4 / 9)), "Z": (1, 0, 300.0, 2, pytest.approx(3 / 9)), "Y": (0, 1, 200.0, 3, pytest.approx(2 / 9))}


def test_price_cuts_and_sales_of_listings(spark):
    prices = [("A", 100.0, 90.0), ("A", 100.0, 80.0), ("A", 100.0, 100.0), ("A", 0.0, 50.0), (None, 100.0, 1.0)]
    df = spark.createDataFrame([(k, c, _day("2024-01-10"), o, p) for k, (c, o, p) in enumerate(prices)], "ListingKey int, City string, ListingContractDate timestamp_ntz, OriginalListPrice double, ListPrice double")
    assert _rows(listings.list_price_reductions(df)) == [("A", "2024-01", 4, 2, 15.0)]
    sold = spark.createDataFrame([(0, "2024-01-20"), (0, "2024-01-15"), (1, "2024-02-09"), (2, "0000-00-00"), (99, "2024-02-09")], "ListingKey int, CloseDate string")
    assert _rows(listings.listing_to_sale_conversion(df, sold)) == [("2024-01", 5, 3, 0.6, 17.5)]  # 5 and 30 days


def test_payments_against_a_year_earlier(spark):
    sales = [("C", _day(d), p) for d, p in (("2023-05-02", 100_000.0), ("2024-05-09", 200_000.0), ("2024-05-30", 400_000.0), ("2024-06-01", -1.0))]
    monthly = spark.createDataFrame([(dt.date(2023, 5, 1), 0.0), (dt.date(2024, 5, 1), 6.0)], "year_month date, rate_30yr_fixed double")
    found = listings.mortgage_payment_trend(spark.createDataFrame(sales, "CountyOrParish string, CloseDate timestamp_ntz, ClosePrice double"), monthly)
    first, second = found.orderBy("year_month").collect()
    assert first.median_payment == pytest.approx(80_000 / 360) and first.payment_change_pct is None
    # The usual table value: 5.9955 a month per 1000 borrowed at 6 % over 30 years.
    assert second.closed_sales == 2 and second.median_payment == pytest.approx(240 * 5.9955, abs=0.01)
    assert second.payment_change_pct == pytest.approx(100 * (second.median_payment / first.median_payment - 1))


def test_comparable_sales_nearby(spark):
    home = "dataset string, ListingKey long, PropertySubType string, MlsStatus string, LivingArea double, Latitude double, Longitude double, ListingContractDate timestamp_ntz, CloseDate timestamp_ntz, ClosePrice double"
    listed, near, far = _day("2024-06-01"), (34.0, -118.0), (34.1, -118.0)  # 0.1 degrees are about 11 km
    rows = [("Listing", 1, "H", "Active", 1000.0, *near, listed, None, None)]
    sales = [(900.0, near, "2024-05-01", 90_000.0), (1200.0, (34.02, -118.0), "2023-06-02", 240_000.0), (1201.0, near, "2024-05-01", 1.0), (1000.0, far, "2024-05-01", 1.0), (1000.0, near, "2023-05-31", 1.0), (1000.0, near, "2024-06-01", 1.0)]
    rows += [("Sold", 10 + k, "H", "Closed", area, *place, listed, _day(closed), price) for k, (area, place, closed, price) in enumerate(sales)]
    df = spark.createDataFrame(rows, home).withColumn("out_of_ca_bounds_flag", F.lit(False))
    found = [r.asDict() for r in valuation.comparable_sales(df).collect()]
    assert len(found) == 1 and found[0]["ListingKey"] == 1
    assert {2, 150.0, 150_000.0} <= set(found[0].values())  # two sales at 100 and 200 a square foot


def test_listings_and_sales_are_never_joined_pair_by_pair(spark, capsys):
    df = spark.createDataFrame([], """ListingKey long, dataset string, MlsStatus string, PropertySubType string, LivingArea double,
        ClosePrice double, Latitude double, Longitude double, ListingContractDate timestamp, CloseDate timestamp, out_of_ca_bounds_flag boolean""")
    valuation.comparable_sales(df).explain()
    assert "CoGroups" in capsys.readouterr().out

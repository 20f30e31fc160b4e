"""Price reports and record histories on small made-up tables, against hand-made rows or plain recomputation."""

import datetime as dt
import random
import statistics

import numpy as np
import pytest

from casametrics.operators import files, history, prices

SALE = "dataset string, ListingKey long, CountyOrParish string, City string, PostalCode string, CloseDate timestamp_ntz, ClosePrice double, ListPrice double, OriginalListPrice double, LivingArea double, BedroomsTotal double, BathroomsTotalInteger double"


def _at(text):
    return dt.datetime.fromisoformat(text) if text else None


def _sale(key, close, listed=None, original=None, county="C", city="A", postal="9", day="2024-01-10", size=(1000.0, 2.0, 1.0)):
    return ("Sold", key, county, city, postal, _at(day), close, listed, original, *size)


def test_mistyped_prices_are_named_and_repaired(spark):
    rows = [
        _sale(1, 52000.0, 500000.0, 510000.0),  # a digit is missing
        _sale(2, 500000.0, 49000000.0, 510000.0),
        _sale(3, 500000.0, 480000.0, 5.0),
        _sale(4, 500000.0, 480000.0, 0.0),
        _sale(5, 1600000.0, 500000.0, 510000.0),  # no power of ten helps
        _sale(6, 500000.0, 480000.0, 510000.0),
        _sale(7, 100.0, 200.0, 400.0),  # two pairs agree
        _sale(8, 1.0, 200.0, 40000.0),
        _sale(9, None, 200.0, 210.0),
        _sale(10, 100000.0, 1000000.0, 2000000.0),  # exactly twice still agrees
        ("Listing", *_sale(11, 52000.0, 500000.0, 510000.0)[1:]),
    ]
    found = {r[0]: tuple(r[1:]) for r in prices.price_entry_errors(spark.createDataFrame(rows, SALE)).collect()}
    assert found == {
        1: ("ClosePrice", 52000.0, 520000.0, 52000 / 510000, 520000 / 510000),
        2: ("ListPrice", 49000000.0, 490000.0, 500 / 510, 500 / 510),
        3: ("OriginalListPrice", 5.0, 500000.0, 100000.0, 1.0),
        4: ("OriginalListPrice", 0.0, None, None, None),
        5: ("ClosePrice", 1600000.0, None, 1600 / 510, None),
        10: ("ClosePrice", 100000.0, 1000000.0, 0.05, 0.5),
    }


def test_price_index_equals_a_regression_with_one_level_per_county_and_month(spark):
    draw = random.Random(3)
    rows = []
    for key in range(150):
        size = (draw.uniform(500, 4000), float(draw.randint(0, 5)), float(draw.randint(1, 4)))
        price = 300 * size[0] ** 0.8 * 1.1 ** size[1] * draw.uniform(0.8, 1.2)
        rows.append(_sale(key, price, county=draw.choice("CD"), day=f"2024-0{draw.randint(1, 4)}-15", size=size))
    found = {tuple(r[:2]): tuple(r[2:]) for r in prices.adjusted_price_index(spark.createDataFrame(rows, SALE)).collect()}
    groups = sorted({(r[2], r[5].strftime("%Y-%m")) for r in rows})
    design = np.array([[np.log(r[9]), r[10], r[11], *[(r[2], r[5].strftime("%Y-%m")) == g for g in groups]] for r in rows], float)
    levels = dict(zip(groups, np.linalg.lstsq(design, np.log([r[6] for r in rows]), rcond=None)[0][3:], strict=True))
    assert sorted(found) == groups
    for county, month in groups:
        first = levels[min(g for g in groups if g[0] == county)]
        assert found[county, month][1] == pytest.approx(100 * np.exp(levels[county, month] - first))
    assert sum(n for n, _ in found.values()) == 150


def test_price_index_is_null_when_sizes_do_not_vary_by_themselves(spark):
    rows = [_sale(k, 1e5 * (k + 1), size=(1000.0 + k * k, float(k), 2.0 * k)) for k in range(6)]
    assert [tuple(r) for r in prices.adjusted_price_index(spark.createDataFrame(rows, SALE)).collect()] == [("C", "2024-01", 6, None)]
    assert prices.adjusted_price_index(spark.createDataFrame([], SALE)).count() == 0


def test_area_trend_equals_medians_of_each_window(spark):
    draw = random.Random(5)
    rows = [_sale(k, float(draw.randint(1, 9)), county=draw.choice(["C", "D", None]), city=draw.choice(["A", "a ", "B", None]),
                  postal=draw.choice(["1", None]), day=f"202{draw.randint(3, 6)}-{draw.randint(1, 12):02}-28") for k in range(300)]
    names = spark.createDataFrame([("A", 5, "A"), ("a ", 1, "A"), ("B", 1, "B")], "City string, row_count long, standard_name string")
    found = {tuple(r[:5]): tuple(r[5:]) for r in prices.area_price_trend(spark.createDataFrame(rows, SALE), names, "202401", "202606").collect()}
    inside = {}
    for _, _, county, city, postal, day, price, *_ in rows:
        city = "A" if city == "a " else city
        for level, area in (("state", ()), ("county", (county,)), ("city", (county, city)), ("postal_code", (county, city, postal))):
            for end in range(2024 * 12 + 11, 2026 * 12 + 6) if None not in area else ():
                if 0 <= end - (day.year * 12 + day.month - 1) < 12:
                    inside.setdefault((level, *area, *[None] * (3 - len(area)), end), []).append(price)
    expected = {}
    for (*area, end), values in inside.items():
        before = inside.get((*area, end - 12))
        change = 100 * (statistics.median(values) / statistics.median(before) - 1) if before else None
        expected[*area, f"{end // 12}-{end % 12 + 1:02}"] = (len(values), statistics.median(values), pytest.approx(change) if before else None)
    assert found == expected


def test_status_history_keeps_changes_only(spark):
    lines = [  # dataset, key, file, day of the last change, status, list price, close price
        ("Listing", 1, 1, 1, "Active", 10.0, None), ("Listing", 1, 2, 1, "Stale", 10.0, None), ("Listing", 1, 1, 2, "Stale", 10.0, None),
        ("Listing", 1, 1, 3, "Active", 9.0, None), ("Listing", 1, 1, 3, "Active", 9.0, None), ("Listing", 1, 1, 5, "Stale", 10.0, None),
        ("Sold", 1, 3, 4, "Closed", 9.0, "8.5"), ("Sold", 1, 3, 6, "Closed", 9.0, "8.50"), ("Sold", 1, 3, 7, "Closed", 9.0, "9"),
        ("Sold", 2, 3, 1, "Closed", None, "x"), ("Listing", 2, 1, 1, "Active", 3.0, None), ("Sold", 3, 1, 1, "Closed", 1.0, "1"),
    ]
    rows = [(*x[:3], dt.datetime(2024, 1, x[3]), *x[4:], "Residential") for x in lines]
    export = spark.createDataFrame(rows, "dataset string, ListingKey long, file_id long, ModificationTimestamp timestamp_ntz, MlsStatus string, ListPrice double, ClosePrice string, PropertyType string")
    manifest = spark.createDataFrame([(1, "Listing"), (2, "Listing"), (3, "Sold")], "file_id long, dataset string")
    found = sorted(history.listing_status_history(export, manifest).collect())
    day = lambda n: n and dt.datetime(2024, 1, n)
    assert [tuple(r) for r in found] == [
        (1, 1, day(1), day(3), "Stale", 10.0, None), (1, 2, day(3), day(4), "Active", 9.0, None),
        (1, 3, day(4), day(7), "Closed", 9.0, 8.5), (1, 4, day(7), None, "Closed", 9.0, 9.0),
        (2, 1, day(1), None, "Closed", None, None)]


def test_figures_as_known_before_a_filled_file_arrived(spark):
    manifest = spark.createDataFrame(
        [(i, "b", "Sold", "202401", variant, _at(staged), "ListingKey") for i, variant, staged in (
            (1, "plain", "2024-02-10"), (2, "plain", "2024-02-20"), (3, "filled", "2024-05-01"), (4, "plain", "2024-06-01"))],
        "file_id long, board string, dataset string, period string, variant string, staged_at timestamp_ntz, header string")
    spells = files.file_spells(manifest)
    assert sorted(tuple(r) for r in spells.select("file_id", "replaced_at").collect()) == [
        (1, _at("2024-02-20")), (2, _at("2024-05-01")), (3, None)]
    sales = [(1, "C", 1.0), (2, "C", 10.0), (2, "C", 30.0), (3, "C", 10.0), (3, "C", 20.0), (3, "C", 20.0), (3, "C", 90.0), (3, None, 5.0), (3, "C", 0.0)]
    sold = spark.createDataFrame([(*x, _at("2024-01-31T23:00")) for x in sales], "file_id long, CountyOrParish string, ClosePrice double, CloseDate timestamp_ntz")
    found = sorted(tuple(r) for r in history.market_figure_revisions(sold, spells).collect())
    # The filled file lands at the very instant of the third date and so isn't known by then.
    early, late = (2, 20.0, 4, 20.0, 0.5), (4, 20.0, 4, 20.0, 1.0)
    assert found == [("C", "2024-01", m, *(early if m <= 3 else late)) for m in range(1, 7)]
    unknown = history.market_figure_revisions(sold.where("file_id = 3"), spells).where("months_after = 1").collect()
    assert [tuple(r) for r in unknown] == [("C", "2024-01", 1, 0, None, 4, 20.0, 0.0)]


def test_unsold_share_falls_with_each_sale(spark):
    rows = [("C", "2024-01-01", "2024-01-11", None, "Closed", None), ("C", "2024-01-01", None, "2024-01-21", "Closed", None),
            ("C", "2024-01-01", None, None, "Expired", "2024-01-15"), ("C", "2024-01-01", None, None, "Active", "2024-01-02"),
            ("C", "2024-01-05", "2024-01-02", None, "Closed", None), ("C", "2023-12-31", "2024-01-02", None, "Closed", None)]
    schema = ", ".join(["CountyOrParish string", *[f"{c} timestamp_ntz" for c in ("ListingContractDate", "PurchaseContractDate", "CloseDate")],
                        "MlsStatus string", "ContractStatusChangeDate timestamp_ntz", "file_id long"])
    current = spark.createDataFrame([(r[0], *map(_at, r[1:4]), r[4], _at(r[5]), 1) for r in rows], schema)
    manifest = spark.createDataFrame([(1, _at("2024-03-01"))], "file_id long, staged_at timestamp_ntz")
    found = [tuple(r) for r in history.days_to_sell_curve(current, manifest).orderBy("days").collect()]
    assert found == [("C", 10, 4, 1, 0.75), ("C", 20, 2, 1, 0.375)]

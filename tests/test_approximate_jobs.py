"""Approximate jobs: same rows and exact columns as the exact jobs; quantiles within the rank band.

An approximate quantile at p is accepted when it lies between the exact
interpolated quantiles at p - 0.01 and p + 0.01 of the same values.
"""

import os

import numpy as np
import pytest

from casametrics.functions.expressions import round_half_even
from casametrics.plans import jobs
from casametrics.plans.derived import MarketData
from casametrics.plans.refresh import stages


def _band(values, p, places=None):
    arr = np.array(sorted(values), dtype=float)
    lo = float(np.quantile(arr, max(p - 0.01, 0.0), method="linear"))
    hi = float(np.quantile(arr, min(p + 0.01, 1.0), method="linear"))
    if places is not None:
        lo, hi = round(lo, places), round(hi, places)
    return lo - 1e-9, hi + 1e-9


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "odd")


def test_approx_iqr_bounds(spark, data_dir):
    features = stages(spark, data_dir).features()
    approx = {r.field: r for r in jobs.approx_iqr_bounds(spark, data_dir).collect()}
    for field, r in approx.items():
        values = [x[0] for x in features.select(field).collect() if x[0] is not None]
        assert _band(values, 0.25)[0] <= r.q1 <= _band(values, 0.25)[1]
        assert _band(values, 0.75)[0] <= r.q3 <= _band(values, 0.75)[1]
        assert r.iqr == r.q3 - r.q1
        assert r.lower == r.q1 - 1.5 * r.iqr and r.upper == r.q3 + 1.5 * r.iqr


def test_approx_market_summary(spark, data_dir):
    exact = {tuple(r[:5]): r for r in jobs.market_summary(spark, data_dir).collect()}
    approx = {tuple(r[:5]): r for r in jobs.approx_market_summary(spark, data_dir).collect()}
    assert exact.keys() == approx.keys()
    for key, a in approx.items():
        e = exact[key]
        assert (a.NewListings, a.ClosedSales, a.AvgDaysOnMarket, a.AvgCloseToOriginalListRatio) == (
            e.NewListings, e.ClosedSales, e.AvgDaysOnMarket, e.AvgCloseToOriginalListRatio)
        assert (a.MedianClosePrice is None) == (a.ClosedSales == 0)


def test_approx_segment_by_office(spark, data_dir):
    exact = {tuple(r[:2]): r for r in jobs.segment_by_office(spark, data_dir).collect()}
    approx = {tuple(r[:2]): r for r in jobs.approx_segment_by_office(spark, data_dir).collect()}
    assert exact.keys() == approx.keys()
    for key, a in approx.items():
        e = exact[key]
        for m in ("PriceRatio", "PricePerSqFt", "DaysOnMarket", "ListingToContractDays", "ContractToCloseDays"):
            assert a[f"{m}_count"] == e[f"{m}_count"]
            assert (a[f"{m}_mean"] is None) == (e[f"{m}_mean"] is None)
            if e[f"{m}_mean"] is not None:
                assert abs(a[f"{m}_mean"] - e[f"{m}_mean"]) <= 1e-9 * max(1.0, abs(e[f"{m}_mean"]))
            assert (a[f"{m}_median"] is None) == (a[f"{m}_count"] == 0)


def test_approx_numeric_distribution(spark, data_dir):
    exact = {(r.dataset, r.field): r for r in jobs.numeric_distribution(spark, data_dir).collect()}
    approx = {(r.dataset, r.field): r for r in jobs.approx_numeric_distribution(spark, data_dir).collect()}
    assert exact.keys() == approx.keys()
    for key, a in approx.items():
        e = exact[key]
        assert (a.value_count, a.mean, a.std, a.min, a.max) == (e.value_count, e.mean, e.std, e.min, e.max)


def test_rounding_helper_matches_python_half_even(spark):
    df = spark.createDataFrame([(0.125,), (0.375,), (2.5,), (-2.5,)], "x double")
    got = [r.r for r in df.select(round_half_even("x", 2).alias("r")).collect()]
    assert got == [0.12, 0.38, 2.5, -2.5]


def test_approx_summary_medians_within_band(spark, data_dir):
    from casametrics.operators.summary import market_rows

    data = MarketData(spark, data_dir)
    rows = market_rows(data.cleaned_listing, data.cleaned_sold).where("is_listing = 0 AND price IS NOT NULL")
    prices = {}
    for r in rows.select("City", "CountyOrParish", "PostalCode", "PropertySubType", "YrMo", "price").collect():
        prices.setdefault(tuple(r[:5]), []).append(r.price)
    approx = {tuple(r[:5]): r.MedianClosePrice for r in jobs.approx_market_summary(spark, data_dir).collect()}
    for key, values in prices.items():
        lo, hi = _band(values, 0.5, places=0)
        assert lo - 1 <= approx[key] <= hi + 1, key


def test_approx_distribution_percentiles_within_band(spark, data_dir):
    from casametrics import presets
    from casametrics.functions.expressions import parse_number_text

    combined = MarketData(spark, data_dir).combined
    approx = {(r.dataset, r.field): r for r in jobs.approx_numeric_distribution(spark, data_dir).collect()}
    for field in presets.DISTRIBUTION_FIELDS:
        column = parse_number_text(field) if field in presets.NUMERIC_COLUMNS else combined[field]
        for dataset in presets.DATASETS:
            values = [r[0] for r in combined.where(combined.dataset == dataset).select(column).collect()
                      if r[0] is not None]
            if not values:
                continue
            row = approx[(dataset, field)]
            for name, p in zip(("p25", "p50", "p75", "p90", "p95"), presets.DISTRIBUTION_PERCENTILES):
                lo, hi = _band(values, p, places=2)
                assert lo - 0.01 <= row[name] <= hi + 0.01, (dataset, field, name)

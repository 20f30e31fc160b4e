"""The distributed exact quantiles against a brute-force computation, hot groups included."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from casametrics.operators import quantiles
from casametrics.operators.quantiles import approx_quantiles, column_quantiles, exact_quantiles

PROBS = [0.0, 0.25, 0.5, 0.75, 0.9, 0.95, 1.0]


def _brute(values, p):
    return float(np.quantile(np.array(sorted(values)), p, method="linear"))


def test_exact_quantiles_match_brute_force_with_a_hot_group(spark):
    rng = random.Random(7)
    rows = []
    # One group holds about a third of the rows; values repeat and include nulls.
    for _ in range(6000):
        g = "hot" if rng.random() < 0.34 else f"g{rng.randint(0, 40)}"
        v = None if rng.random() < 0.05 else float(rng.randint(-50, 400)) / rng.choice([1, 4])
        rows.append((g, v))
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", PROBS).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, values in groups.items():
        assert got[g].n == len(values)
        for i, p in enumerate(PROBS):
            assert abs(got[g][f"q{i}"] - _brute(values, p)) < 1e-9


def test_global_quantiles_and_weights(spark):
    rows = [(1.0, 3), (2.0, 1), (10.0, 2)]  # expands to 1, 1, 1, 2, 10, 10
    df = spark.createDataFrame(rows, "v double, w long")
    out = exact_quantiles(df, [], "v", [0.25, 0.5, 0.75], weight="w").first()
    expanded = [1.0, 1.0, 1.0, 2.0, 10.0, 10.0]
    assert out.n == 6
    assert [out.q0, out.q1, out.q2] == [_brute(expanded, p) for p in (0.25, 0.5, 0.75)]


def test_small_cases(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "v double")
    out = exact_quantiles(df, [], "v", [0.25, 0.5, 0.75]).first()
    assert (out.n, out.q0, out.q1, out.q2) == (4, 1.75, 2.5, 4.75)
    single = spark.createDataFrame([(5.0,)], "v double")
    assert exact_quantiles(single, [], "v", [0.5]).first().q0 == 5.0
    empty = spark.createDataFrame([(None,)], "v double")
    assert exact_quantiles(empty, [], "v", [0.5]).count() == 0


def test_column_quantiles_one_pass_over_fields(spark):
    rows = [("a", float(i), float(i % 7)) for i in range(101)] + [("b", None, 3.0)]
    df = spark.createDataFrame(rows, "g string, x double, y double")
    got = {(r.g, r.field): r.q0 for r in column_quantiles(df, ["g"], ["x", "y"], [0.5]).collect()}
    assert got[("a", "x")] == 50.0
    assert got[("a", "y")] == _brute([float(i % 7) for i in range(101)], 0.5)
    assert got[("b", "y")] == 3.0
    assert ("b", "x") not in got


def test_approx_quantiles_within_rank_tolerance(spark):
    values = [float(v) for v in range(1000)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    out = approx_quantiles(df, [], "v", [0.25, 0.5, 0.75]).first()
    for value, p in zip(out, (0.25, 0.5, 0.75)):
        assert _brute(values, p - 0.01) <= value <= _brute(values, p + 0.01)


def test_rows_with_a_null_key_are_ignored(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 3.0), ("a", 5.0)], "g string, v double")
    got = {r.g: (r.n, r.q0) for r in exact_quantiles(df, ["g"], "v", [0.5]).collect()}
    assert got == {"a": (1, 5.0)}


@pytest.mark.parametrize("size", [1, 2, 3, 7, 100, 1000, 30_000])
def test_sketch_quantiles_stay_near_the_exact_ones(spark, size):
    probs = [0.25, 0.5, 0.9, 0.95]
    values = np.random.default_rng(size).lognormal(size=size)
    df = spark.createDataFrame([(float(x),) for x in values] + [(None,)], "x double").repartition(5)
    sketched = df.agg(quantiles.quantile_sketch("x").alias("s"), F.count("x").alias("n"))
    found = sketched.select(quantiles.sketch_quantiles("s", "n", probs)).first()
    for p, value in zip(probs, found, strict=True):
        # Up to a thousand values are all kept, and the quantiles exact.
        band = 0.01 if size > 1000 else 0
        assert np.quantile(values, max(0, p - band)) * (1 - 1e-9) <= value <= np.quantile(values, min(1, p + band)) * (1 + 1e-9)


def test_large_groups_are_narrowed_down_to_the_same_quantiles(spark, monkeypatch):
    source = np.random.default_rng(8)
    values = {"a": source.lognormal(3, 2, 3000), "b": np.repeat([5.0, 7.0], 400), "c": np.array([1.0, 2.0, 4.0]),
              "d": np.append(source.normal(0, 1, 500), [1e308, -1e308])}
    df = spark.createDataFrame([(g, float(v)) for g, vs in values.items() for v in vs], "g string, v double")
    monkeypatch.setattr(quantiles, "GROUP_ROWS", 100)
    monkeypatch.setattr(quantiles, "BINS", 16)
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", PROBS, sum_name="total").collect()}
    assert set(got) == set(values)
    for g, vs in values.items():
        assert got[g].n == len(vs) and got[g].total == pytest.approx(vs.sum(), abs=1e293 if g == "d" else 1e-6)
        assert [got[g][f"q{i}"] for i in range(len(PROBS))] == pytest.approx(np.quantile(vs, PROBS).tolist())
    every = np.concatenate(list(values.values()))
    assert exact_quantiles(df, [], "v", [0.5], store=False).first().q0 == pytest.approx(np.median(every))


def test_rows_that_are_not_stored_leave_counts_only(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(quantiles, "GROUP_ROWS", 100)
    monkeypatch.setattr(quantiles, "materialize", lambda df, write=quantiles.materialize: stored.append(write(df)) or stored[-1])
    df = spark.range(5000).select((F.col("id") * 1.5).alias("v"))
    assert exact_quantiles(df, [], "v", [0.5], store=False).first().q0 == 3748.5 + 0.75
    assert max(x.count() for x in stored) <= 2


@pytest.mark.parametrize("group_rows", [100, 10_000])
def test_columns_are_stored_side_by_side_and_narrowed_in_few_passes(spark, monkeypatch, group_rows):
    source = np.random.default_rng(9)
    # A few extreme values leave nearly all others in one of many equal ranges.
    x, y = np.append(source.lognormal(3, 1, 2990), [1e12] * 10), source.normal(0, 5, 3000)
    df = spark.createDataFrame([("a", float(v), float(w)) for v, w in zip(x, y, strict=True)], "g string, x double, y double")
    stored = []
    monkeypatch.setattr(quantiles, "GROUP_ROWS", group_rows)
    monkeypatch.setattr(quantiles, "materialize", lambda df, write=quantiles.materialize: stored.append(write(df)) or stored[-1])
    got = {r.field: r for r in column_quantiles(df, ["g"], ["x", "y"], [0.25, 0.5], sum_name="total").collect()}
    for name, values in (("x", x), ("y", y)):
        assert got[name].n == 3000 and got[name].total == pytest.approx(values.sum())
        assert [got[name].q0, got[name].q1] == pytest.approx(np.quantile(values, [0.25, 0.5]).tolist())
    assert max(t.count() for t in stored) == 3000
    assert len(stored) <= 6


def test_weights_that_mislead_the_first_cuts_leave_quantiles_exact(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "GROUP_ROWS", 100)
    values, weights = np.arange(1000.0), np.where(np.arange(1000) < 990, 1, 500)
    df = spark.createDataFrame([(float(v), int(w)) for v, w in zip(values, weights, strict=True)], "v double, w long")
    out = exact_quantiles(df, [], "v", [0.1, 0.5], weight="w").first()
    assert [out.q0, out.q1] == pytest.approx(np.quantile(np.repeat(values, weights), [0.1, 0.5]).tolist())

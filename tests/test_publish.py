"""Published CSV files hold exactly the rows of their tables, and a new run replaces them."""

import datetime as dt
import os
import tempfile
from casametrics.plans.store import CsvStore

# Made-up values that plain CSV writing loses or mixes up.
TEXTS = [None, "", "NaT", " ", " a ", 'say "hi"', '""', "a,b", "a\nb", "a\r\nb", "\\", "Español — 漢", "null", "\t"]


def test_hard_values_survive(spark):
    moment = dt.datetime(2024, 5, 6, 7, 8, 9, 123456)
    rows = [(k, a, b, moment, 0.1 + k, None) for k, a in enumerate(TEXTS) for b in TEXTS] * 2
    df = spark.createDataFrame(rows, "k long, a string, b string, t timestamp_ntz, x double, n boolean").repartition(3)
    store = CsvStore(spark, tempfile.mkdtemp(prefix="run-"))
    store.write("values", "v1", df)
    assert sorted(map(repr, store.latest("values").collect())) == sorted(map(repr, df.collect()))
    store.write("values", "v2", df.limit(3))
    assert store.latest("values").count() == 3


def test_rows_are_counted_while_they_are_written(spark, monkeypatch):
    df = spark.range(1000).selectExpr("id", "concat('line', chr(10), id) as text").repartition(3)
    store = CsvStore(spark, tempfile.mkdtemp(prefix="run-"))

    def read_again(self):
        raise AssertionError("the files were parsed only to count them")

    with monkeypatch.context() as patched:
        patched.setattr(type(df), "count", read_again)
        store.write("lines", "v1", df)
        store.write("lines", "v2", df.where("id < 0"))
    assert sorted((r.version, r.row_count) for r in store.commits("lines").collect()) == [("v1", 1000), ("v2", 0)]

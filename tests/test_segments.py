"""Segment summaries with expected rows worked out by hand."""

import os
import tempfile

from casametrics import presets
from casametrics.operators import segments
from casametrics.plans import jobs
from casametrics.plans.refresh import MonthlyRefresh
from tests.helpers import as_multiset

SCHEMA = "a string, b string, year int, PriceRatio double, DaysOnMarket double"
ROWS = [("x", "p", 1, 1.0, 10.0), ("x", "p", 1, 2.0, None), ("x", "q", 2, 6.0, 3.0), ("y", None, 2, 5.0, 4.0), (None, "q", None, 9.0, 8.0), ("z", "r", 3, None, None)]


def test_counts_means_and_medians(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    found = segments.segment_summary(df, ["a"]).collect()
    assert [tuple(r) for r in found] == [("x", 3, 3.0, 2.0, 2, 6.5, 6.5), ("y", 1, 5.0, 5.0, 1, 4.0, 4.0), ("z", 0, None, None, 0, None, None)]


def test_one_pass_equals_a_summary_per_grouping(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    groupings = {"pair": ("a", "b"), "year": ("year",), "absent": ("nowhere",), "one": ("b", "nowhere")}
    found = segments.segment_summaries(df, groupings)
    assert set(found) == {"pair", "year", "one"}
    for name, summary in found.items():
        expected = segments.segment_summary(df, groupings[name])
        assert summary.dtypes == expected.dtypes
        assert as_multiset(summary.collect()) == as_multiset(expected.collect())


def test_stage_and_single_jobs_agree(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    run = MonthlyRefresh(spark, data_dir, tempfile.mkdtemp(prefix="run-"))
    run.engineer(run.data.cleaned_sold)
    for label in presets.SEGMENTS:
        single = getattr(jobs, f"segment_{label}")(spark, data_dir)
        assert single.columns == run.stored(f"segment_{label}").columns
        assert as_multiset(run.stored(f"segment_{label}").collect()) == as_multiset(single.collect())

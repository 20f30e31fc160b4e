"""Plan checks: no Python in the data path, no nested-loop or cartesian join, pruned scans."""

import os

import pytest

from casametrics.operators import summary
from casametrics.plans import jobs
from casametrics.plans.derived import MarketData

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "BroadcastNestedLoopJoin", "CartesianProduct")
JOBS = sorted(n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
              and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__)


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", JOBS)
def test_plan_stays_in_the_jvm(spark, data_root, capsys, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df, capsys)
    for operator in FORBIDDEN:
        assert operator not in plan, f"{name} plans {operator}"


def test_summary_scans_read_only_needed_columns(spark, data_root, capsys):
    data = MarketData(spark, os.path.join(data_root, "sf0.001"))
    rows = summary.market_partials(summary.market_rows(data.cleaned_listing, data.cleaned_sold))
    schemas = [line for line in _plan(rows, capsys).splitlines() if line.startswith("ReadSchema")]
    assert any("OriginalListPrice" in line for line in schemas), "expected the export scans"
    assert all("PublicRemarks" not in line and "ListingKey" not in line for line in schemas)

"""Every job with a reference statement returns exactly the statement's rows and columns."""

import os

import pytest

from casametrics.plans import jobs
from casametrics.reference_sql import statements
from tests.helpers import as_multiset, duckdb_over

# Tables with nulls, repeated rows and repeated keys exercise every rule; the
# smallest scale factor checks a second, cleaner input for the headline jobs.
HEADLINE = ("market_summary", "clean_exports", "engineer_sold_features", "detect_sold_outliers",
            "segment_by_office", "numeric_distribution", "enrich_with_mortgage_rates")


def _cases():
    names = sorted(statements())
    return [("odd", n) for n in names] + [("sf0.001", n) for n in HEADLINE]


@pytest.fixture(scope="module")
def connections(data_root):
    cache = {}

    def get(folder):
        if folder not in cache:
            cache[folder] = duckdb_over(os.path.join(data_root, folder))
        return cache[folder]

    return get


@pytest.mark.parametrize("folder,name", _cases())
def test_job_matches_reference_sql(spark, data_root, connections, folder, name):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    result = getattr(jobs, name)(spark, data_dir)
    cursor = connections(folder).execute(statements()[name])
    expected_columns = [c[0] for c in cursor.description]
    expected = cursor.fetchall()
    assert result.columns == expected_columns
    assert as_multiset(result.collect()) == as_multiset(expected)

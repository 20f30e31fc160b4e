"""Audit counts taken while the cleaned table is written equal the reports over the whole input."""

import os
import tempfile

from casametrics.operators import cleaning
from casametrics.plans.derived import MarketData
from casametrics.plans.refresh import MonthlyRefresh
from tests.helpers import as_multiset

REPORTS = {
    cleaning.MISMATCHES: cleaning.repeated_column_mismatches,
    cleaning.FILLS: cleaning.fill_counts,
    cleaning.PARSE_FAILURES: cleaning.date_parse_failures,
}


def test_counts_of_the_write_equal_the_reports(spark, data_root):
    combined = MarketData(spark, os.path.join(data_root, "odd")).combined
    for rows in (combined, combined.where("dataset = 'Sold'"), combined.limit(0)):
        audited = cleaning.AuditedCleaning(rows)
        path = os.path.join(tempfile.mkdtemp(prefix="run-"), "cleaned")
        audited.rows.write.parquet(path)
        for name, report in REPORTS.items():
            found = audited.report(name)
            assert found.columns == report(rows).columns
            assert as_multiset(found.collect()) == as_multiset(report(rows).collect()), name
        flags = cleaning.flag_counts(spark.read.parquet(path))
        assert as_multiset(audited.report(cleaning.FLAGS).collect()) == as_multiset(flags.collect())


def test_the_exports_are_scanned_once_to_clean_them(spark, data_root, capsys):
    cleaning.AuditedCleaning(MarketData(spark, os.path.join(data_root, "odd")).combined).rows.explain("formatted")
    plan = capsys.readouterr().out
    tree = plan[: plan.index("\n\n(1)")]
    assert tree.count("Scan parquet") == 3 and tree.count("CollectMetrics") == 2  # listings, sales and the manifest
    assert "SortMergeJoin" not in tree


def test_reports_are_made_up_for_after_a_stop(spark, data_root):
    refresh = MonthlyRefresh(spark, os.path.join(data_root, "odd"), tempfile.mkdtemp(prefix="run-"))
    combined = refresh.data.combined
    refresh.store.write("cleaned", refresh.version("cleaned"), cleaning.clean_exports(combined), ("dataset",))
    refresh.clean(combined)
    assert as_multiset(refresh.stored(cleaning.FILLS).collect()) == as_multiset(cleaning.fill_counts(combined).collect())

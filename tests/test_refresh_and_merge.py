"""The restartable refresh and the incremental merge equal their one-shot jobs."""

import os
import tempfile

from pyspark.sql import functions as F

from casametrics.plans import jobs
from casametrics.plans.incremental import IncrementalMerge
from casametrics.plans.refresh import MonthlyRefresh
from casametrics.plans.store import TableStore
from casametrics.sources.tables import MarketTables
from tests.helpers import as_multiset


def test_incremental_merge_in_arrival_order_with_reapply(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    out = tempfile.mkdtemp(prefix="run-")
    merge = IncrementalMerge(spark, MarketTables(spark, data_dir), out)
    order = [r.file_id for r in merge.pending().orderBy("staged_at", "file_id").collect()]
    half = len(order) // 2
    merge.apply(order[:half])
    merge.apply(order[:half])  # applying the same files again changes nothing
    assert merge.pending().count() == len(order) - half
    merge.apply(order[half:])
    expected = as_multiset(jobs.combine_monthly_exports(spark, data_dir).collect())
    assert as_multiset(merge.current().collect()) == expected
    again = IncrementalMerge(spark, MarketTables(spark, data_dir), out)  # a restart
    assert again.apply_pending() == 0
    assert as_multiset(again.current().collect()) == expected


def test_table_can_be_read_as_it_stood_after_each_file(spark, data_root):
    tables = MarketTables(spark, os.path.join(data_root, "odd"))
    merge = IncrementalMerge(spark, tables, tempfile.mkdtemp(prefix="run-"))
    twice = merge.wanted_files().groupBy("board", "dataset", "period").agg(
        F.sort_array(F.collect_list(F.struct("staged_at", "file_id", "variant"))).alias("files"))
    first, second = twice.where(F.size("files") > 1).orderBy("period").first().files[:2]
    merge.apply([first.file_id, second.file_id])
    serving = second.file_id if second.variant == "filled" or first.variant == "plain" else first.file_id

    def served(last_file):
        return {r.file_id for r in merge.current(last_file).select("file_id").distinct().collect()}

    assert served(first.file_id) <= {first.file_id}
    assert served(second.file_id) <= {serving}
    assert served(first.file_id) | served(second.file_id)


def test_refresh_resumes_and_matches_jobs(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="run-")
    refresh = MonthlyRefresh(spark, data_dir, out)
    # A stop after the first stages: only some tables are committed.
    store = TableStore(spark, out)
    refresh.combine()
    summary = [tuple(r) for r in refresh.run().collect()]
    assert summary == [tuple(r) for r in jobs.market_summary(spark, data_dir).collect()]
    assert store.commits("combined").count() == 1
    for table, job in (("cleaned", jobs.clean_exports), ("flagged", jobs.detect_sold_outliers),
                       ("segment_by_office", jobs.segment_by_office)):
        stored = refresh.stored(table)
        assert as_multiset(stored.collect()) == as_multiset(job(spark, data_dir).collect()), table
    rerun = [tuple(r) for r in MonthlyRefresh(spark, data_dir, out).run().collect()]
    assert rerun == summary
    assert store.commits("market_summary").count() == 1

"""Streams and the merge follow tables that are rewritten in place, and go on with new files."""

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from casametrics.operators.combine import line_digests
from casametrics.plans import jobs
from tests.helpers import as_multiset

PAIRS = [
    (jobs.incremental_month_merge, jobs.combine_monthly_exports, None),
    (jobs.streaming_flag_counts, jobs.flag_counts, None),
    (jobs.streaming_new_listings, jobs.new_listings_by_month, None),
    (jobs.streaming_market_summary, jobs.market_summary, None),
    (jobs.streaming_rate_enrichment, jobs.join_monthly_rates, "dataset = 'Sold'"),
]


def _write(spark, folder, name, table):
    pq.write_table(table, f"{folder}/{name}.parquet")
    spark.catalog.refreshByPath(f"{folder}/{name}.parquet")


@pytest.mark.parametrize("kept, batch, part", PAIRS, ids=[x[0].__name__ for x in PAIRS])
def test_results_follow_rewritten_tables(spark, data_root, kept, batch, part):
    folder = tempfile.mkdtemp(prefix="run-")
    names = ("export_files", "listing_export", "sold_export", "mortgage_rates")
    tables = {n: pq.read_table(os.path.join(data_root, "odd", f"{n}.parquet")) for n in names}
    for name, table in tables.items():
        _write(spark, folder, name, table)

    def equal():
        expected = batch(spark, folder)
        return as_multiset(kept(spark, folder).collect()) == as_multiset((expected.where(part) if part else expected).collect())

    assert equal()
    # Fewer lines, all of one price, and a manifest without its last files.
    for name in ("listing_export", "sold_export"):
        table = tables[name].slice(0, tables[name].num_rows // 2)
        price = table.schema.get_field_index("ClosePrice")
        _write(spark, folder, name, table.set_column(price, "ClosePrice", pc.if_else(True, "-5", table.column("ClosePrice"))))
    _write(spark, folder, "export_files", tables["export_files"].slice(0, tables["export_files"].num_rows - 5))
    assert equal()
    if kept is jobs.incremental_month_merge:
        for name, table in tables.items():
            _write(spark, folder, name, table)
        assert equal()


def test_digests_of_parts_add_up_and_show_changes(spark):
    rows = [(1, "a", "b"), (1, "a", "b"), (1, None, "c"), (2, "x", "y")]
    whole, *parts = [{r.file_id: (r.line_count, r.line_hash) for r in line_digests(spark.createDataFrame(x, "file_id long, p string, q string")).collect()}
                     for x in (rows, rows[:1], rows[1:], [(1, "b", "a"), *rows[1:]], rows[1:] + rows[:1])]
    first, rest, swapped, moved = parts
    assert whole[1] == tuple(a + b for a, b in zip(first[1], rest[1], strict=True))
    assert moved == whole and swapped[1] != whole[1] and swapped[2] == whole[2]

"""Features, office segments and the market summary of an extract that lacks columns.

Partners pass on cleaned listings and sales without some of their columns or
quality flags. What such an extract allows is derived and stored as usual; what it
can't have is left out and listed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casametrics import presets
from casametrics.operators import features, segments, spatial, summary
from casametrics.plans.store import TableStore, fingerprint, input_fingerprint

SKIPPED_PARTS, FEATURES, OFFICE_SEGMENTS, MARKET_SUMMARY = "skipped_parts", "features", "segment_by_office", "market_summary"


def refresh_extract(extract: DataFrame, output_dir: str, districts: DataFrame | None = None) -> DataFrame:
    """Derive and store what ``extract`` (cleaned lines of both datasets) allows; the market summary.

    The tables in ``output_dir`` are ``skipped_parts`` (every metric, group column and
    join that is left out, with the columns it misses), ``features`` (all sales),
    ``segment_by_office`` (by the office columns that are there; not written without
    any) and ``market_summary``, for which a sale without a validity flag is valid.
    Sales get their school district if they have coordinates and ``districts`` are
    given. Tables stored for the same files and columns are reused.
    """
    spark = extract.sparkSession
    store = TableStore(spark, output_dir)
    version = fingerprint(extract.columns, input_fingerprint(spark, extract, *([districts] if districts is not None else [])))
    sold = extract.where(F.col("dataset") == presets.SOLD)
    store.write(SKIPPED_PARTS, version, lambda: features.skipped_parts(spark, sold.columns))

    def sold_features() -> DataFrame:
        rows = features.sold_metrics(sold)
        if districts is None or not features.can_derive("SchoolDistrict", rows.columns):
            return rows
        return spatial.join_school_districts(rows, districts)

    rows = store.write(FEATURES, version, sold_features)
    keys = [k for k in presets.SEGMENTS["by_office"] if features.can_derive(k, rows.columns)]
    if keys:
        store.write(OFFICE_SEGMENTS, version, lambda: segments.segment_summary(rows, keys))
    listing = extract.where(F.col("dataset") == presets.LISTING)
    stored = store.write(MARKET_SUMMARY, version, lambda: summary.market_summary(listing, sold))
    return stored.orderBy(*summary.KEYS, summary.MONTH)

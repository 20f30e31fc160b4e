"""Segment summaries: count, mean and median of the price and timing metrics per segment.

Counts, means and medians of all metrics come from one pass of the distributed
quantile operator, which never gathers a large segment in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casametrics import presets
from casametrics.operators.quantiles import approx_median, wide_quantiles
from casametrics.session import materialize


PRESENCE = "__rows"


def segment_summary(
    features: DataFrame,
    keys,
    metrics=presets.SEGMENT_METRICS,
    approximate_median: bool = False,
) -> DataFrame:
    """One row per distinct non-null key combination with ``<metric>_count``,
    ``<metric>_mean`` and ``<metric>_median``; absent metrics and keys are skipped
    (at least one key must be there).

    Exact medians, counts and sums of all metrics come from one pass of the
    quantile operator; a constant presence field keeps segments whose metrics are
    all missing. Approximate medians need a single aggregation instead.
    """
    summary = _unsorted_summary(features, keys, metrics, approximate_median)
    return summary.orderBy(*[k for k in keys if k in features.columns])


def _unsorted_summary(features: DataFrame, keys, metrics, approximate_median: bool = False) -> DataFrame:
    keys = [k for k in keys if k in features.columns]
    if not keys:
        raise ValueError("none of the segment's group columns is there")
    metrics = [m for m in metrics if m in features.columns]
    rows = features.dropna(subset=keys).select(*keys, *metrics, F.lit(0.0).alias(PRESENCE))
    if approximate_median:
        wide = rows.groupBy(*keys).agg(*[
            agg for m in metrics
            for agg in (F.count(m).alias(f"{m}_n"), F.sum(m).alias(f"{m}_total"), approx_median(m).alias(f"{m}_median"))
        ])
    else:
        wide = wide_quantiles(rows, keys, [*metrics, PRESENCE], [0.5]).select(*keys, *[
            value for m in metrics
            for value in (F.col(m)["n"].alias(f"{m}_n"), F.col(m)["total"].alias(f"{m}_total"), F.col(m)["found"][0].alias(f"{m}_median"))
        ])
    ordered = []
    for m in metrics:
        n = F.coalesce(F.col(f"{m}_n"), F.lit(0)).cast("long")
        ordered += [
            n.alias(f"{m}_count"),
            F.try_divide(F.col(f"{m}_total"), F.col(f"{m}_n")).alias(f"{m}_mean"),
            F.col(f"{m}_median"),
        ]
    return wide.select(*keys, *ordered)


def segment_summaries(features: DataFrame, groupings: dict[str, tuple[str, ...]], metrics=presets.SEGMENT_METRICS) -> dict[str, DataFrame]:
    """``segment_summary`` of every one of ``groupings`` (name to group columns), from one pass over the rows.

    Each row is counted once per grouping, as with grouping sets, so all their medians
    come from a single run of the quantile operator. Its result is stored, and each
    summary is a part of that. Absent group columns are skipped, as are groupings
    without any.
    """
    groupings = {name: [k for k in keys if k in features.columns] for name, keys in groupings.items()}
    groupings = {name: keys for name, keys in groupings.items() if keys}
    if not groupings:
        return {}
    width = max(map(len, groupings.values()))
    slots = [f"__key{i}" for i in range(width)]

    def group(name: str, keys: list[str]):
        # Text stands in for values of any type; a grouping with fewer columns leaves the last slots empty.
        values = [F.col(f"`{k}`").cast("string") for k in keys] + [F.lit("")] * (width - len(keys))
        return F.struct(F.lit(name).alias("__grouping"), *[v.alias(slot) for v, slot in zip(values, slots, strict=True)])

    present = [m for m in metrics if m in features.columns]
    rows = features.select(F.explode(F.array(*[group(*x) for x in groupings.items()])).alias("__group"), *present)
    found = materialize(_unsorted_summary(rows.select("__group.*", *present), ["__grouping", *slots], metrics))
    types = {f.name: f.dataType for f in features.schema.fields}
    return {
        name: found.where(F.col("__grouping") == name).select(
            *[F.col(slot).cast(types[k]).alias(k) for k, slot in zip(keys, slots, strict=False)],
            *[c for c in found.columns if c not in ("__grouping", *slots)],
        )
        for name, keys in groupings.items()
    }


# ---- reference SQL (DuckDB) over the staged tables, used to test the jobs ----------


def segment_sql(keys) -> str:
    from casametrics.operators.spatial import FEATURES_CTES

    stats = ", ".join(
        f"count({m}) AS {m}_count, avg({m}) AS {m}_mean, median({m}) AS {m}_median" for m in presets.SEGMENT_METRICS
    )
    not_null = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    return f"""WITH {FEATURES_CTES}
SELECT {", ".join(keys)}, {stats} FROM features WHERE {not_null} GROUP BY ALL"""


SEGMENT_BY_PROPERTY_TYPE_SQL = segment_sql(presets.SEGMENTS["by_property_type"])
SEGMENT_BY_COUNTY_AREA_SQL = segment_sql(presets.SEGMENTS["by_county_area"])
SEGMENT_BY_OFFICE_SQL = segment_sql(presets.SEGMENTS["by_office"])

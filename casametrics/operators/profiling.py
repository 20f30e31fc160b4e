"""Profiling of the combined datasets: category counts, missing values, distributions.

Each report is a single aggregation grouped by dataset (map-side partial
aggregates), reshaped with ``unpivot``. Percentiles come from the distributed
exact quantile operator over all fields at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casametrics import presets
from casametrics.functions.expressions import parse_number_text, round_half_even
from casametrics.operators.quantiles import FIELD, column_quantiles, quantile_sketch, sketch_quantiles
from casametrics.session import materialize


def property_type_counts(combined: DataFrame, columns=("PropertyType", "PropertySubType")) -> DataFrame:
    """Rows per dataset and distinct non-null value of each category column, largest first."""
    long = combined.select("dataset", *columns).unpivot("dataset", list(columns), "column_name", "value")
    return (
        long.where(F.col("value").isNotNull())
        .groupBy("dataset", "column_name", "value")
        .agg(F.count("*").alias("row_count"))
        .orderBy("dataset", "column_name", F.col("row_count").desc(), "value")
    )


def missing_value_report(combined: DataFrame, high_threshold: float = 90.0) -> DataFrame:
    """Per dataset and column with nulls: null count, percentage (2 places) and whether it is high."""
    columns = [c for c in combined.columns if c != "dataset"]
    aliases = {f"m{i}": c for i, c in enumerate(columns)}
    wide = combined.groupBy("dataset").agg(
        F.count("*").alias("__rows"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(a) for a, c in aliases.items()],
    )
    names = F.create_map(*[F.lit(x) for kv in aliases.items() for x in kv])
    long = wide.unpivot(["dataset", "__rows"], list(aliases), "__slot", "missing_count")
    pct = round_half_even(F.col("missing_count") * 100.0 / F.col("__rows"), 2)
    return long.where(F.col("missing_count") > 0).select(
        "dataset",
        names[F.col("__slot")].alias("column_name"),
        "missing_count",
        pct.alias("missing_pct"),
        (pct > F.lit(high_threshold)).alias("high_missing"),
    ).orderBy("dataset", F.col("missing_pct").desc(), "column_name")


def high_missing_columns(report: DataFrame) -> DataFrame:
    """Report rows whose rounded missing percentage is above the threshold."""
    return report.where(F.col("high_missing")).drop("high_missing")


def numeric_distribution(
    combined: DataFrame,
    fields=presets.DISTRIBUTION_FIELDS,
    percentiles=presets.DISTRIBUTION_PERCENTILES,
    places: int = 2,
    approximate: bool = False,
) -> DataFrame:
    """Count, mean, sample deviation, min, percentiles and max of each field per dataset.

    Text measures are parsed as in cleaning; all statistics but the count are rounded.
    With ``approximate`` the percentiles come from mergeable sketches, so all statistics
    take one aggregation; otherwise they are exact.
    """
    fields = [f for f in fields if f in combined.columns]
    parsed = combined.select(
        "dataset",
        *[
            (parse_number_text(f) if f in presets.NUMERIC_COLUMNS else F.col(f)).cast("double").alias(f)
            for f in fields
        ],
    )
    if not approximate:
        # Read several times below, while parsing takes longest.
        parsed = materialize(parsed)
    keys = ["dataset", FIELD]
    # One row per dataset holds every field's statistics; only the percentiles need single values.
    wide = parsed.groupBy("dataset").agg(*[
        F.struct(
            F.count(f).alias("value_count"), F.avg(f).alias("mean"), F.stddev_samp(f).alias("std"),
            F.min(f).alias("min"), F.max(f).alias("max"), *([quantile_sketch(f).alias("sketch")] if approximate else []),
        ).alias(f)
        for f in fields
    ])
    stats = wide.unpivot("dataset", fields, FIELD, "stats").select(*keys, "stats.*")
    names = [f"p{int(round(p * 100))}" for p in percentiles]
    if approximate:
        found = sketch_quantiles("sketch", "value_count", percentiles)
        stats = stats.select("*", *[q.alias(n) for q, n in zip(found, names, strict=True)]).drop("sketch")
    else:
        found = column_quantiles(parsed, ["dataset"], fields, percentiles, names, store=False).drop("n")
        stats = stats.join(found, keys, "left")
    datasets, names_of = ([F.lit(x) for x in group] for group in ((presets.LISTING, presets.SOLD), fields))
    every = combined.sparkSession.range(1).select(F.explode(F.array(*datasets)).alias("dataset"))
    every = every.select("dataset", F.explode(F.array(*names_of)).alias(FIELD))
    out = every.join(stats, keys, "left").fillna(0, subset=["value_count"])

    def r(c: str):
        return round_half_even(F.col(c), places).alias(c)

    return out.select(
        "dataset", FIELD, "value_count", r("mean"), r("std"), r("min"), *[r(n) for n in names], r("max")
    )


# ---- reference SQL (DuckDB) over the staged tables, used to test the jobs ----------


def _profiling_sql() -> dict[str, str]:
    from casametrics.operators.cleaning import sql_parse_number
    from casametrics.operators.combine import COMBINED_EXPORTS_CTES
    from casametrics.sources.tables import export_columns

    names = [n for n, _ in export_columns()]
    report = f"""WITH {COMBINED_EXPORTS_CTES},
wide AS (SELECT dataset, count(*) AS total_rows, {", ".join(f"count_if({n} IS NULL) AS {n}" for n in names)}
         FROM combined GROUP BY dataset),
report AS (
  SELECT dataset, column_name, missing_count,
         round_even(missing_count * 100.0 / total_rows * 100, 0) / 100 AS missing_pct
  FROM wide UNPIVOT (missing_count FOR column_name IN ({", ".join(names)}))
  WHERE missing_count > 0)"""
    fields = [f for f in presets.DISTRIBUTION_FIELDS]
    parsed = ", ".join(
        f"{sql_parse_number(f) if f in presets.NUMERIC_COLUMNS else f} AS {f}" for f in fields
    )
    probs = ", ".join(str(p) for p in presets.DISTRIBUTION_PERCENTILES)

    def r(expr: str) -> str:
        return f"round_even(({expr}) * 100, 0) / 100"

    pcts = ", ".join(
        f"{r(f'q[{i + 1}]')} AS p{int(round(p * 100))}" for i, p in enumerate(presets.DISTRIBUTION_PERCENTILES)
    )
    distribution = f"""WITH {COMBINED_EXPORTS_CTES},
parsed AS (SELECT dataset, {parsed} FROM combined),
long AS (SELECT * FROM parsed UNPIVOT INCLUDE NULLS (value FOR field IN ({", ".join(fields)}))),
stats AS (SELECT dataset, field, count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS std,
                 min(value) AS min, quantile_cont(value, [{probs}]) AS q, max(value) AS max
          FROM long GROUP BY dataset, field)
SELECT dataset, field, value_count, {r("mean")} AS mean, {r("std")} AS std, {r("min")} AS min, {pcts},
       {r("max")} AS max
FROM stats"""
    counts = f"""WITH {COMBINED_EXPORTS_CTES}
SELECT dataset, column_name, value, count(*) AS row_count
FROM (SELECT dataset, PropertyType, PropertySubType FROM combined)
UNPIVOT (value FOR column_name IN (PropertyType, PropertySubType))
GROUP BY ALL"""
    return {
        "missing": report + "\nSELECT * FROM report",
        "high": report + "\nSELECT * FROM report WHERE missing_pct > 90",
        "profile": report + "\nSELECT *, missing_pct > 90 AS high_missing FROM report",
        "distribution": distribution,
        "counts": counts,
    }


_SQL = _profiling_sql()
MISSING_VALUE_REPORT_SQL = _SQL["missing"]
HIGH_MISSING_COLUMNS_SQL = _SQL["high"]
PROFILE_RESIDENTIAL_EXPORTS_SQL = _SQL["profile"]
NUMERIC_DISTRIBUTION_SQL = _SQL["distribution"]
PROPERTY_TYPE_COUNTS_SQL = _SQL["counts"]

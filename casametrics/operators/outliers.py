"""Interquartile-range outlier screening of sold feature rows.

The fences come from exact quartiles computed by the distributed quantile
operator in one pass over all screened fields. They are six numbers, so they
return to the driver as literals and the flagging itself is a map-only stage:
no join, no shuffle of the feature rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casametrics import presets
from casametrics.functions.expressions import flag
from casametrics.operators.quantiles import FIELD, column_quantiles

FLAG_INVALID_PRICE = "Flag_InvalidClosePrice"
FLAG_ANY = "Flag_AnyOutlier"


def outlier_flag(field: str) -> str:
    return f"Flag_Outlier_{field}"


def _field_list(spark, fields) -> DataFrame:
    return spark.createDataFrame([(f, i) for i, f in enumerate(fields)], f"{FIELD} string, __order int")


def iqr_bounds(
    df: DataFrame,
    fields=presets.OUTLIER_FIELDS,
    multiplier: float = presets.IQR_MULTIPLIER,
    approximate: bool = False,
) -> DataFrame:
    """Quartiles, IQR and fences ``multiplier`` IQRs beyond them, per field over its
    non-null values; a field without values gives a row of nulls."""
    quartiles = column_quantiles(df, [], list(fields), [0.25, 0.75], ["q1", "q3"], approximate=approximate)
    m = F.lit(float(multiplier))
    iqr = F.col("q3") - F.col("q1")
    return (
        _field_list(df.sparkSession, fields)
        .join(quartiles, FIELD, "left")
        .orderBy("__order")
        .select(
            FIELD, "q1", "q3", iqr.alias("iqr"),
            (F.col("q1") - m * iqr).alias("lower"), (F.col("q3") + m * iqr).alias("upper"),
        )
    )


def fences(bounds: DataFrame) -> dict[str, tuple[float | None, float | None]]:
    """The per-field fences as driver-side numbers (one small row per field)."""
    return {r[FIELD]: (r["lower"], r["upper"]) for r in bounds.select(FIELD, "lower", "upper").collect()}


def flag_outliers(df: DataFrame, field_fences: dict, price: str = "ClosePrice") -> DataFrame:
    """Add the invalid-price flag, one outlier flag per field and their OR; never null."""
    flags = {FLAG_INVALID_PRICE: flag(F.col(price) <= 0)}
    for field, (lower, upper) in field_fences.items():
        value = F.col(field)
        outside = F.lit(False)
        if lower is not None:
            outside = outside | flag(value < F.lit(lower))
        if upper is not None:
            outside = outside | flag(value > F.lit(upper))
        flags[outlier_flag(field)] = outside
    out = df.withColumns(flags)
    any_flag = F.lit(False)
    for name in flags:
        any_flag = any_flag | F.col(name)
    return out.withColumn(FLAG_ANY, any_flag)


def detect_outliers(features: DataFrame, fields=presets.OUTLIER_FIELDS, approximate: bool = False) -> DataFrame:
    """Features with the outlier flags, fences taken over all rows (fan-out rows included).

    Nothing is stored: the fences read only the screened fields, and the flags
    are a projection, so a consumer still reads only the columns that it needs.
    """
    return flag_outliers(features, fences(iqr_bounds(features, fields, approximate=approximate)))


def filter_outliers(flagged: DataFrame) -> DataFrame:
    """Rows no rule marks; rows with missing measures stay, as their flags are false."""
    return flagged.where(~F.col(FLAG_ANY))


def outlier_flag_counts(flagged: DataFrame, fields=presets.OUTLIER_FIELDS) -> DataFrame:
    names = [FLAG_INVALID_PRICE, *[outlier_flag(f) for f in fields], FLAG_ANY]
    wide = flagged.agg(*[F.count_if(F.col(n)).alias(n) for n in names])
    return wide.unpivot([], names, "flag", "flagged_count")


def outlier_removal_counts(flagged: DataFrame) -> DataFrame:
    counts = flagged.agg(
        F.count("*").alias("rows_before"), F.count_if(~F.col(FLAG_ANY)).alias("rows_after")
    )
    removed = F.col("rows_before") - F.col("rows_after")
    return counts.select(
        "rows_before", "rows_after", removed.alias("rows_removed"),
        F.try_divide(removed * 100.0, F.col("rows_before")).alias("pct_removed"),
    )


def median_before_after(flagged: DataFrame, fields=presets.OUTLIER_FIELDS) -> DataFrame:
    """Each field's exact median over all rows and over rows kept by the filter, in one pass."""
    scopes = F.when(~F.col(FLAG_ANY), F.array(F.lit("before"), F.lit("after"))).otherwise(
        F.array(F.lit("before"))
    )
    scoped = flagged.select(F.explode(scopes).alias("scope"), *fields)
    medians = column_quantiles(scoped, ["scope"], list(fields), [0.5])
    wide = medians.groupBy(FIELD).pivot("scope", ["before", "after"]).agg(F.first("q0"))
    return (
        _field_list(flagged.sparkSession, fields)
        .join(wide, FIELD, "left")
        .orderBy("__order")
        .select(FIELD, F.col("before").alias("median_before"), F.col("after").alias("median_after"))
    )


# ---- reference SQL (DuckDB) over the staged tables, used to test the jobs ----------


def _outlier_sql() -> dict[str, str]:
    from casametrics.operators.spatial import FEATURES_CTES

    fields = list(presets.OUTLIER_FIELDS)
    quartiles = " UNION ALL ".join(
        f"SELECT '{f}' AS field, {i} AS pos, quantile_cont({f}, 0.25) AS q1, quantile_cont({f}, 0.75) AS q3 FROM features"
        for i, f in enumerate(fields)
    )

    def fence(f: str, side: str) -> str:
        return f"(SELECT {side} FROM fences WHERE field = '{f}')"

    flags = ",\n    ".join(
        f"coalesce({f} < {fence(f, 'lower')} OR {f} > {fence(f, 'upper')}, false) AS {outlier_flag(f)}"
        for f in fields
    )
    any_flag = " OR ".join([FLAG_INVALID_PRICE] + [outlier_flag(f) for f in fields])
    ctes = f"""{FEATURES_CTES},
quartiles AS ({quartiles}),
fences AS (SELECT field, pos, q1, q3, q3 - q1 AS iqr, q1 - {presets.IQR_MULTIPLIER} * (q3 - q1) AS lower,
                  q3 + {presets.IQR_MULTIPLIER} * (q3 - q1) AS upper FROM quartiles),
flag_values AS (
  SELECT *, coalesce(ClosePrice <= 0, false) AS {FLAG_INVALID_PRICE},
    {flags}
  FROM features),
flagged AS (SELECT *, {any_flag} AS {FLAG_ANY} FROM flag_values),
filtered AS (SELECT * FROM flagged WHERE NOT {FLAG_ANY})"""
    names = [FLAG_INVALID_PRICE, *[outlier_flag(f) for f in fields], FLAG_ANY]
    medians = " UNION ALL ".join(
        f"SELECT '{f}' AS field, median({f}) AS median_before, median({f}) FILTER (WHERE NOT {FLAG_ANY}) AS median_after "
        f"FROM flagged" for f in fields
    )
    return {
        "ctes": ctes,
        "bounds": f"WITH {ctes}\nSELECT field, q1, q3, iqr, lower, upper FROM fences ORDER BY pos",
        "flagged": f"WITH {ctes}\nSELECT * FROM flagged",
        "flags": f"WITH {ctes}\nSELECT ListingKey, file_id, SchoolDistrict, {', '.join(names)} FROM flagged",
        "filtered": f"WITH {ctes}\nSELECT * FROM filtered",
        "flag_counts": f"""WITH {ctes}
SELECT * FROM (SELECT {", ".join(f"count_if({n}) AS {n}" for n in names)} FROM flagged)
UNPIVOT (flagged_count FOR flag IN ({", ".join(names)}))""",
        "removal": f"""WITH {ctes},
counts AS (SELECT count(*) AS rows_before, count_if(NOT {FLAG_ANY}) AS rows_after FROM flagged)
SELECT rows_before, rows_after, rows_before - rows_after AS rows_removed,
       CASE WHEN rows_before > 0 THEN (rows_before - rows_after) * 100.0 / rows_before END AS pct_removed
FROM counts""",
        "medians": f"WITH {ctes}\n{medians}",
    }


_SQL = _outlier_sql()
# Feature CTEs followed by ``quartiles``, ``fences``, ``flagged`` and ``filtered``.
FLAGGED_CTES = _SQL["ctes"]
IQR_BOUNDS_SQL = _SQL["bounds"]
DETECT_SOLD_OUTLIERS_SQL = _SQL["flagged"]
FLAG_IQR_OUTLIERS_SQL = _SQL["flags"]
FILTER_OUTLIERS_SQL = _SQL["filtered"]
OUTLIER_FLAG_COUNTS_SQL = _SQL["flag_counts"]
OUTLIER_REMOVAL_COUNTS_SQL = _SQL["removal"]
MEDIAN_BEFORE_AFTER_SQL = _SQL["medians"]

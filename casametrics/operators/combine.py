"""Combine the chosen monthly export files into the two residential datasets.

The record lines of all files sit in one table per dataset, so combining is a
join of the lines with the small manifest of chosen files (broadcast by Spark's
size-based join selection), a per-file header mask and the residential filter.
Nothing shuffles the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casametrics import presets
from casametrics.operators.files import chosen_files

# Columns added by staging, not part of any exported header.
_STAGING_COLUMNS = ("dataset", "file_id")


def _mask_column(name: str) -> str:
    return f"__in_header_{name}"


def lines_of_files(export_lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines of the given files (``file_id``, ``dataset``, ``header_names``), aligned by header name.

    A line counts only when its file belongs to the same dataset. A column the
    file's header does not name is null for that file's lines, whatever the
    staged value, so files with drifting headers stack by column name.
    """
    data_columns = [c for c in export_lines.columns if c not in _STAGING_COLUMNS]
    # One boolean per column and file, evaluated on the manifest rather than per line.
    masks = files.selectExpr(
        "file_id",
        "dataset AS __file_dataset",
        *[f"array_contains(header_names, '{c}') AS `{_mask_column(c)}`" for c in data_columns],
    )
    joined = export_lines.join(masks, "file_id").where("dataset = __file_dataset")
    return joined.selectExpr(
        *[
            c if c in _STAGING_COLUMNS else f"CASE WHEN `{_mask_column(c)}` THEN `{c}` END AS `{c}`"
            for c in export_lines.columns
        ]
    )


def line_digests(lines: DataFrame) -> DataFrame:
    """file_id, line_count and line_hash of every export file among ``lines``.

    The hash is a sum over the lines, so neither their order nor the partitions
    matter, and digests of parts of a file add up to that of the whole. Lines that
    were rewritten, added or removed change it.
    """
    values = [F.col(f"`{c}`") for c in lines.columns]
    # A column's place counts: equal values in two columns must not cancel when they are swapped.
    hashed = F.xxhash64(*[x for k, c in enumerate(values) for x in (F.lit(k), c)])
    return lines.groupBy("file_id").agg(
        F.count("*").alias("line_count"), F.sum(hashed.cast("decimal(28,0)")).cast("decimal(38,0)").alias("line_hash"))


def lines_of_chosen_files(
    export_lines: DataFrame,
    export_files: DataFrame,
    first_period: str = presets.FIRST_PERIOD,
    last_period: str = presets.LAST_PERIOD,
) -> DataFrame:
    """Lines of the files chosen for each board, dataset and month, aligned by header name."""
    return lines_of_files(export_lines, chosen_files(export_files, first_period, last_period))


def filter_residential(lines: DataFrame, value: str = presets.RESIDENTIAL) -> DataFrame:
    """Keep lines whose PropertyType equals ``value`` exactly; case, spaces and null count."""
    return lines.where(F.col("PropertyType") == F.lit(value))


def combine_monthly_exports(
    export_lines: DataFrame,
    export_files: DataFrame,
    first_period: str = presets.FIRST_PERIOD,
    last_period: str = presets.LAST_PERIOD,
) -> DataFrame:
    """Residential lines of the chosen files of both datasets; repeated lines stay."""
    return filter_residential(
        lines_of_chosen_files(export_lines, export_files, first_period, last_period)
    )


def for_every_dataset(per_dataset: DataFrame, *counts: str) -> DataFrame:
    """One row for each dataset, those without any line included; their ``counts`` are 0, all else null."""
    names = F.explode(F.array(F.lit(presets.LISTING), F.lit(presets.SOLD))).alias("dataset")
    every = per_dataset.sparkSession.range(1).select(names).join(per_dataset, "dataset", "left")
    return every.fillna(0, subset=list(counts)).select(per_dataset.columns)


def property_type_share(chosen_lines: DataFrame) -> DataFrame:
    """Share of each PropertyType (null forms its own row) among all chosen lines of a dataset."""
    counts = chosen_lines.groupBy("dataset", "PropertyType").agg(F.count("*").alias("row_count"))
    total = F.sum("row_count").over(Window.partitionBy("dataset"))
    return counts.select(
        "dataset", "PropertyType", "row_count", (F.col("row_count") / total).alias("share")
    )


def row_counts_by_dataset(df: DataFrame, stage: str) -> DataFrame:
    """``(stage, dataset, row_count)`` for one stage of the refresh."""
    counts = df.groupBy("dataset").agg(F.count("*").alias("row_count"))
    return for_every_dataset(counts, "row_count").select(
        F.lit(stage).alias("stage"), "dataset", "row_count"
    )


def union_and_residential_counts(chosen_lines: DataFrame) -> DataFrame:
    """Row counts before and after the residential filter, from one pass over the lines."""
    per_dataset = chosen_lines.groupBy("dataset").agg(
        F.count("*").alias("union"),
        F.count_if(F.col("PropertyType") == F.lit(presets.RESIDENTIAL)).alias("residential"),
    )
    per_dataset = for_every_dataset(per_dataset, "union", "residential")
    return per_dataset.unpivot("dataset", ["union", "residential"], "stage", "row_count").select(
        "stage", "dataset", "row_count"
    )


# ---- reference SQL (DuckDB) over the staged tables, used to test the jobs ----------

def _combined_sql() -> str:
    from casametrics.sources.tables import export_columns

    tokens = ", ".join(f"'{t}'" for t in presets.MISSING_TOKENS)
    cols = export_columns()
    cleaned_values = ", ".join(
        f"CASE WHEN {n} IN ({tokens}) THEN NULL ELSE {n} END AS {n}" if t == "string"
        else (f"CASE WHEN isnan({n}) THEN NULL ELSE {n} END AS {n}" if t == "double" else n)
        for n, t in cols
    )
    masked = ", ".join(
        f"l.{n}" if n in _STAGING_COLUMNS else f"CASE WHEN list_contains(f.header_names, '{n}') THEN l.{n} END AS {n}"
        for n, _ in cols
    )
    return f"""
chosen_files AS (
  SELECT file_id, board, dataset, period, string_split(header, ',') AS header_names
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY board, dataset, period
      ORDER BY variant = '{presets.FILLED}' DESC, staged_at DESC, file_id DESC) AS pick
    FROM export_files
    WHERE variant IN ('{presets.FILLED}', '{presets.PLAIN}') AND dataset IN ('{presets.LISTING}', '{presets.SOLD}')
      AND period BETWEEN '{presets.FIRST_PERIOD}' AND '{presets.LAST_PERIOD}'
  ) WHERE pick = 1
),
export_lines AS (
  SELECT dataset, {cleaned_values}
  FROM (SELECT '{presets.LISTING}' AS dataset, * FROM listing_export
        UNION ALL BY NAME SELECT '{presets.SOLD}' AS dataset, * FROM sold_export)
),
chosen_lines AS (
  SELECT l.dataset, {masked}
  FROM export_lines l JOIN chosen_files f ON l.file_id = f.file_id AND l.dataset = f.dataset
),
combined AS (SELECT * FROM chosen_lines WHERE PropertyType = '{presets.RESIDENTIAL}')"""


# CTEs ``chosen_files``, ``export_lines``, ``chosen_lines`` and ``combined``.
COMBINED_EXPORTS_CTES = _combined_sql()

COMBINE_MONTHLY_EXPORTS_SQL = f"WITH {COMBINED_EXPORTS_CTES}\nSELECT * FROM combined"

PROPERTY_TYPE_SHARE_SQL = f"""WITH {COMBINED_EXPORTS_CTES}
SELECT dataset, PropertyType, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY dataset) AS share
FROM chosen_lines GROUP BY dataset, PropertyType"""

READ_EXPORTS_SQL = f"WITH {COMBINED_EXPORTS_CTES}\nSELECT * FROM export_lines"

FILTER_RESIDENTIAL_SQL = f"WITH {COMBINED_EXPORTS_CTES}\nSELECT dataset, ListingKey, file_id FROM combined"

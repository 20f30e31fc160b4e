"""Export-file manifest operators: which file serves each month, and how headers drift.

These work on the manifest (one row per staged file), never on record lines,
so their cost grows with the number of files, not with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casametrics import presets


def wanted_periods(first_period: str, last_period: str) -> F.Column:
    """Array of ``yyyyMM`` periods from ``first_period`` to ``last_period`` inclusive."""
    months = F.sequence(
        F.to_date(F.lit(first_period), "yyyyMM"),
        F.to_date(F.lit(last_period), "yyyyMM"),
        F.expr("INTERVAL 1 MONTH"),
    )
    return F.transform(months, lambda m: F.date_format(m, "yyyyMM"))


def _candidates(export_files: DataFrame, first_period: str, last_period: str, datasets) -> DataFrame:
    return export_files.where(
        F.col("variant").isin(presets.FILLED, presets.PLAIN)
        & F.col("dataset").isin(*datasets)
        & F.col("period").between(first_period, last_period)
    )


def _picks(export_files: DataFrame, first_period: str, last_period: str, datasets) -> DataFrame:
    """One row per board, dataset and wanted period that has a file: the winning file as ``pick``."""
    candidates = _candidates(export_files, first_period, last_period, datasets)
    rank = F.struct(
        (F.col("variant") == presets.FILLED).alias("is_filled"),
        F.col("staged_at"),
        F.col("file_id"),
    )
    pick = F.struct("file_id", "file_name", "variant", "staged_at", "header")
    return candidates.groupBy("board", "dataset", "period").agg(F.max_by(pick, rank).alias("pick"))


def select_monthly_files(
    export_files: DataFrame,
    first_period: str = presets.FIRST_PERIOD,
    last_period: str = presets.LAST_PERIOD,
    datasets=presets.DATASETS,
) -> DataFrame:
    """For every board, dataset and wanted month pick the file that serves it.

    A ``filled`` re-export beats the ``plain`` file; among files of the chosen
    variant the latest ``staged_at`` wins, then the largest ``file_id``. Months
    with neither get ``status = 'missing'`` and null file columns, which is the
    report of missing months. Other variants and periods are never chosen.
    """
    chosen = _picks(export_files, first_period, last_period, datasets)
    calendar = (
        export_files.select("board").distinct()
        .select(
            "board",
            F.explode(F.array(*[F.lit(d) for d in datasets])).alias("dataset"),
            F.explode(wanted_periods(first_period, last_period)).alias("period"),
        )
    )
    return calendar.join(chosen, ["board", "dataset", "period"], "left").select(
        "board",
        "dataset",
        "period",
        F.col("pick.file_id").alias("file_id"),
        F.col("pick.file_name").alias("file_name"),
        F.coalesce(F.col("pick.variant"), F.lit("missing")).alias("status"),
    )


def header_names(header: str | F.Column = "header") -> F.Column:
    h = F.col(header) if isinstance(header, str) else header
    return F.split(h, ",")


def chosen_files(
    export_files: DataFrame,
    first_period: str = presets.FIRST_PERIOD,
    last_period: str = presets.LAST_PERIOD,
) -> DataFrame:
    """Manifest rows of the chosen files only, with their header names.

    The same choice as ``select_monthly_files`` without the calendar of missing
    months, so it is one small aggregation of the manifest.
    """
    return _picks(export_files, first_period, last_period, presets.DATASETS).select(
        F.col("pick.file_id").alias("file_id"), "board", "dataset", "period",
        F.col("pick.variant").alias("variant"), F.col("pick.staged_at").alias("staged_at"),
        header_names("pick.header").alias("header_names"),
    )


def file_spells(
    export_files: DataFrame,
    first_period: str = presets.FIRST_PERIOD,
    last_period: str = presets.LAST_PERIOD,
) -> DataFrame:
    """Every file that was the chosen one for a time: from ``staged_at`` until ``replaced_at``, null for the present ones.

    A file is replaced when the first one that ``select_monthly_files`` prefers to it arrives.
    """
    better_first = Window.partitionBy("board", "dataset", "period").orderBy(
        (F.col("variant") == presets.FILLED).desc(), F.desc("staged_at"), F.desc("file_id"))
    replaced_at = F.min("staged_at").over(better_first.rowsBetween(Window.unboundedPreceding, -1))
    return _candidates(export_files, first_period, last_period, presets.DATASETS).withColumn("replaced_at", replaced_at).where(
        F.col("replaced_at").isNull() | (F.col("replaced_at") > F.col("staged_at"))
    ).select("file_id", "dataset", "staged_at", "replaced_at", header_names("header").alias("header_names"))


def header_drift_report(export_files: DataFrame) -> DataFrame:
    """Per export file: its column count, the names other headers of the same
    dataset and board have but it lacks, and whether its shared names are in a
    different order than in the earliest-period file of that dataset and board."""
    files = export_files.select(
        "file_id", "board", "dataset", "period", header_names("header").alias("names")
    )
    per_board = files.groupBy("dataset", "board").agg(
        F.array_distinct(F.flatten(F.collect_list("names"))).alias("all_names"),
        F.min_by("names", F.struct("period", "file_id")).alias("first_names"),
    )
    joined = files.join(per_board, ["dataset", "board"])
    own_order = F.filter("names", lambda n: F.array_contains("first_names", n))
    first_order = F.filter("first_names", lambda n: F.array_contains("names", n))
    return joined.select(
        "file_id",
        "dataset",
        "period",
        F.size("names").cast("long").alias("column_count"),
        F.array_sort(F.array_except("all_names", "names")).alias("missing_columns"),
        (own_order != first_order).alias("reordered"),
    )


# ---- reference SQL (DuckDB) over the staged tables, used to test the jobs ----------

SELECT_MONTHLY_FILES_SQL = f"""
WITH picks AS (
  SELECT board, dataset, period, file_id, file_name, variant FROM (
    SELECT *, row_number() OVER (
      PARTITION BY board, dataset, period
      ORDER BY variant = '{presets.FILLED}' DESC, staged_at DESC, file_id DESC) AS pick
    FROM export_files
    WHERE variant IN ('{presets.FILLED}', '{presets.PLAIN}') AND dataset IN ('{presets.LISTING}', '{presets.SOLD}')
      AND period BETWEEN '{presets.FIRST_PERIOD}' AND '{presets.LAST_PERIOD}'
  ) WHERE pick = 1
),
months AS (
  SELECT strftime(m, '%Y%m') AS period
  FROM generate_series(strptime('{presets.FIRST_PERIOD}', '%Y%m'), strptime('{presets.LAST_PERIOD}', '%Y%m'),
                       INTERVAL 1 MONTH) t(m)
),
calendar AS (
  SELECT b.board, d.dataset, m.period
  FROM (SELECT DISTINCT board FROM export_files) b,
       (VALUES ('{presets.LISTING}'), ('{presets.SOLD}')) d(dataset), months m
)
SELECT c.board, c.dataset, c.period, p.file_id, p.file_name, coalesce(p.variant, 'missing') AS status
FROM calendar c LEFT JOIN picks p USING (board, dataset, period)"""

HEADER_DRIFT_REPORT_SQL = """
WITH files AS (SELECT file_id, board, dataset, period, string_split(header, ',') AS names FROM export_files),
per_board AS (
  SELECT dataset, board, list_distinct(flatten(list(names))) AS all_names,
         arg_min(names, (period, file_id)) AS first_names
  FROM files GROUP BY dataset, board
)
SELECT f.file_id, f.dataset, f.period, len(f.names)::BIGINT AS column_count,
  list_sort(list_filter(p.all_names, lambda n: NOT list_contains(f.names, n))) AS missing_columns,
  list_filter(f.names, lambda n: list_contains(p.first_names, n))
    <> list_filter(p.first_names, lambda n: list_contains(f.names, n)) AS reordered
FROM files f JOIN per_board p USING (dataset, board)"""

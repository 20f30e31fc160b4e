"""Quality reports on the staged exports: file coverage, re-export changes, city spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casametrics import presets
from casametrics.operators.files import wanted_periods


def board_file_health(
    export_files: DataFrame, export_lines: DataFrame,
    first_period: str = presets.FIRST_PERIOD, last_period: str = presets.LAST_PERIOD,
) -> DataFrame:
    """Per board and dataset: its files, wanted months without one, filled months and lines per file."""
    lines = export_lines.groupBy("dataset", "file_id").agg(F.count("*").alias("line_count"))
    files = export_files.join(lines, ["dataset", "file_id"], "left").fillna(0, subset=["line_count"])
    wanted = wanted_periods(first_period, last_period)
    usable = F.col("variant").isin(presets.PLAIN, presets.FILLED)
    found = files.groupBy("board", "dataset").agg(
        F.count("*").alias("file_count"),
        F.collect_set(F.when(usable, F.col("period"))).alias("present"),
        F.collect_set(F.when(F.col("variant") == presets.FILLED, F.col("period"))).alias("filled"),
        F.sum("line_count").alias("line_count"),
        F.sort_array(F.collect_list(F.struct("file_id", "file_name", "line_count"))).alias("lines_per_file"),
    )
    datasets = F.explode(F.array(*[F.lit(d) for d in presets.DATASETS])).alias("dataset")
    every = export_files.select("board").distinct().select("board", datasets)
    none = F.array().cast("array<string>")
    return every.join(found, ["board", "dataset"], "left").select(
        "board", "dataset",
        F.coalesce("file_count", F.lit(0)).cast("long").alias("file_count"),
        F.array_except(wanted, F.coalesce("present", none)).alias("missing_months"),
        F.array_intersect(wanted, F.coalesce("filled", none)).alias("filled_months"),
        F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count"),
        F.coalesce("lines_per_file", F.array().cast("array<struct<file_id:bigint,file_name:string,line_count:bigint>>"))
        .alias("lines_per_file"),
    )


def filled_export_changes(export_files: DataFrame, export_lines: DataFrame) -> DataFrame:
    """Per board, dataset, month and column: values that the filled re-export added, emptied or changed.

    Records of the two files meet in one grouping by listing; all columns are
    then counted side by side in a second one.
    """
    month = ["board", "dataset", "period"]
    latest = F.struct("staged_at", "file_id")
    pairs = (
        export_files.where(F.col("dataset").isin(*presets.DATASETS)).groupBy(*month)
        .agg(*[F.max(F.when(F.col("variant") == v, latest)).alias(v) for v in (presets.PLAIN, presets.FILLED)])
        .where(F.col(presets.PLAIN).isNotNull() & F.col(presets.FILLED).isNotNull())
    )
    sides = F.inline(F.array(*[
        F.struct(F.col(f"{v}.file_id").alias("file_id"), F.lit(v).alias("variant")) for v in (presets.PLAIN, presets.FILLED)
    ]))
    columns = [c for c in export_lines.columns if c not in ("dataset", "file_id", "ListingKey")]
    record = F.struct("ListingKey", *columns)
    records = export_lines.join(pairs.select(*month, sides), ["dataset", "file_id"]).groupBy(*month, "ListingKey").agg(*[
        F.first(F.when(F.col("variant") == v, record), ignorenulls=True).alias(side)
        for v, side in ((presets.PLAIN, "old"), (presets.FILLED, "new"))
    ])
    no_old, no_new = F.col("old").isNull(), F.col("new").isNull()
    matched = ~no_old & ~no_new

    def counts(name, filled_in, emptied, changed):
        return F.struct(F.lit(name).alias("column_name"), F.count_if(filled_in).alias("filled_in"),
                        F.count_if(emptied).alias("emptied"), F.count_if(changed).alias("changed"))

    found = [counts("ListingKey", no_old, no_new, F.lit(False))]
    for c in columns:
        old, new = F.col(f"old.{c}"), F.col(f"new.{c}")
        found.append(counts(c, matched & old.isNull() & new.isNotNull(), matched & old.isNotNull() & new.isNull(),
                            matched & (old != new)))
    changes = records.groupBy(*month).agg(F.array(*found).alias("found")).select(*month, F.inline("found"))
    return changes.where("filled_in + emptied + changed > 0")


# Text of Latin-1 characters whose codes are valid UTF-8 was decoded wrongly once; decode it again.
_REPAIRED = r"""CASE WHEN City RLIKE '^[\\x00-\\xFF]*\\z'
    THEN coalesce(try_validate_utf8(CAST(encode(City, 'ISO-8859-1') AS STRING)), City) ELSE City END"""


def standard_city_names(combined: DataFrame) -> DataFrame:
    """Every spelling of a city with its rows and the city's most frequent well-formed name.

    Spellings that differ only in case, white space or a wrongly decoded accent are one city.
    """
    spellings = combined.where(F.col("City").isNotNull()).groupBy("City").agg(F.count("*").alias("row_count"))
    spaced = F.regexp_replace(F.expr(_REPAIRED), r"(?U)\s+", " ")
    forms = spellings.withColumn("form", F.regexp_replace(spaced, r"^ | \z", "")).withColumn("same", F.lower("form"))
    names = (
        forms.groupBy("same", "form").agg(F.sum("row_count").alias("n"))
        .groupBy("same").agg(F.min_by("form", F.struct(-F.col("n"), "form")).alias("standard_name"))
    )
    return forms.join(names, "same").select("City", "row_count", "standard_name")

"""Cleaning of the combined datasets: drop, fill, coerce and flag, keeping every row.

Each step is a projection, so the whole cleaning chain is one narrow stage
fused by whole-stage code generation. The audit reports (mismatches, fills,
parse failures, flag totals) are single aggregations grouped by dataset whose
partial aggregates combine map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from casametrics import presets
from casametrics.functions.expressions import date_text_sql, number_text_sql, parse_date_text
from casametrics.operators.combine import for_every_dataset


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def repeated_columns(df: DataFrame, suffix: str = presets.REPEATED_SUFFIX) -> list[str]:
    return [c for c in df.columns if c.endswith(suffix)]


def select_present_columns(df: DataFrame, columns) -> DataFrame:
    """Project the wanted columns that exist, in the given order; absent ones are skipped."""
    present = set(df.columns)
    return df.select(*[_q(c) for c in columns if c in present])


def drop_repeated_columns(df: DataFrame, suffix: str = presets.REPEATED_SUFFIX) -> DataFrame:
    """Drop every column whose name ends in ``suffix``; the original keeps its values."""
    return df.drop(*repeated_columns(df, suffix))


def drop_unneeded_columns(df: DataFrame, names=presets.UNNEEDED_COLUMNS) -> DataFrame:
    """Drop the named columns that are present; absent names are ignored."""
    return df.drop(*[c for c in names if c in df.columns])


def fill_missing_defaults(df: DataFrame, defaults=None) -> DataFrame:
    """Replace nulls of the present default columns with their default value."""
    defaults = presets.FILL_DEFAULTS if defaults is None else defaults
    present = {c: v for c, v in defaults.items() if c in df.columns}
    return df.withColumns({c: F.coalesce(_q(c), F.lit(v)) for c, v in present.items()})


def coerce_dates_and_numbers(
    df: DataFrame,
    date_columns=presets.DATE_COLUMNS,
    number_columns=presets.NUMERIC_COLUMNS,
) -> DataFrame:
    """Parse date text into ``timestamp_ntz`` and number text into doubles; failures become null."""
    return df.selectExpr(*[_parsed(c, date_columns, number_columns) for c in df.columns])


def _parsed(name: str, date_columns=presets.DATE_COLUMNS, number_columns=presets.NUMERIC_COLUMNS) -> str:
    if name in date_columns:
        return f"{date_text_sql(name)} AS `{name}`"
    if name in number_columns:
        return f"{number_text_sql(name)} AS `{name}`"
    return f"`{name}`"


def _number_flags(columns) -> list[str]:
    """The four number flags; an absent measure flags nothing."""
    def v(name: str) -> str:
        return f"`{name}`" if name in columns else "CAST(NULL AS DOUBLE)"

    return [
        f"coalesce({v('ClosePrice')} <= 0, false) AS invalid_price_flag",
        f"coalesce({v('LivingArea')} <= 0, false) AS invalid_area_flag",
        f"coalesce({v('DaysOnMarket')} < 0, false) AS invalid_dom_flag",
        f"coalesce({v('BedroomsTotal')} < 0, false) OR coalesce({v('BathroomsTotalInteger')} < 0, false)"
        " AS invalid_beds_baths_flag",
    ]


# Date-order flags; the three compared dates must exist. Equal timestamps pass.
_DATE_ORDER_FLAGS = [
    "coalesce(ListingContractDate > CloseDate, false) AS listing_after_close_flag",
    "coalesce(PurchaseContractDate > CloseDate, false) AS purchase_after_close_flag",
    "coalesce(ListingContractDate > PurchaseContractDate, false) AS negative_timeline_flag",
]


def _coordinate_flags(lat_range=presets.LAT_RANGE, lng_range=presets.LNG_RANGE) -> list[str]:
    """Coordinate flags; a missing coordinate counts as out of bounds."""
    return [
        "Latitude IS NULL OR Longitude IS NULL AS missing_coord_flag",
        "coalesce(Latitude = 0, false) OR coalesce(Longitude = 0, false) AS zero_coord_flag",
        "coalesce(Longitude > 0, false) AS positive_lng_flag",
        f"NOT coalesce(Latitude BETWEEN {lat_range[0]!r} AND {lat_range[1]!r} "
        f"AND Longitude BETWEEN {lng_range[0]!r} AND {lng_range[1]!r}, false) AS out_of_ca_bounds_flag",
    ]


def flag_invalid_numbers(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *_number_flags(set(df.columns)))


def flag_date_order(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *_DATE_ORDER_FLAGS)


def flag_coordinates(df: DataFrame, lat_range=presets.LAT_RANGE, lng_range=presets.LNG_RANGE) -> DataFrame:
    return df.selectExpr("*", *_coordinate_flags(lat_range, lng_range))


def clean_exports(combined: DataFrame) -> DataFrame:
    """Drop repeated and unneeded columns, fill defaults, parse, and add the eleven flags.

    One projection does the drops, fills and parsing and a second adds the flags,
    the same rules as the single-step operators above.
    """
    columns = combined.columns
    kept = [c for c in columns if not c.endswith(presets.REPEATED_SUFFIX) and c not in presets.UNNEEDED_COLUMNS]
    values = []
    for c in kept:
        if c in presets.FILL_DEFAULTS:
            default = presets.FILL_DEFAULTS[c]
            literal = f"'{default}'" if isinstance(default, str) else repr(float(default))
            values.append(f"coalesce(`{c}`, {literal}) AS `{c}`")
        else:
            values.append(_parsed(c))
    flags = [*_number_flags(set(kept)), *_DATE_ORDER_FLAGS, *_coordinate_flags()]
    return combined.selectExpr(*values).selectExpr("*", *flags)


# ---- audit reports -------------------------------------------------------------


# Names of the four reports.
MISMATCHES, FILLS, PARSE_FAILURES, FLAGS = "repeated_column_mismatches", "fill_counts", "date_parse_failures", "flag_counts"
_REPORT_COLUMNS = {
    MISMATCHES: ("column_name", "mismatch_count"),
    FILLS: ("column_name", "filled_count"),
    PARSE_FAILURES: ("column_name", "failed_count"),
    FLAGS: ("flag", "flagged_count"),
}


def _mismatches(combined: DataFrame, suffix: str = presets.REPEATED_SUFFIX) -> dict[str, Column]:
    types = {f.name: f.dataType for f in combined.schema.fields}

    def differs(copy: str, original: str) -> Column:
        a, b = _q(original), _q(copy)
        if types[copy] != types[original]:
            a, b = a.cast(StringType()), b.cast(StringType())
        return a.isNotNull() & b.isNotNull() & (a != b)

    pairs = [(c, c[: -len(suffix)]) for c in repeated_columns(combined, suffix)]
    return {c: differs(c, o) for c, o in pairs if o in combined.columns}


def _fills(combined: DataFrame, defaults=None) -> dict[str, Column]:
    defaults = presets.FILL_DEFAULTS if defaults is None else defaults
    return {c: _q(c).isNull() for c in defaults if c in combined.columns}


def _parse_failures(combined: DataFrame, date_columns=presets.DATE_COLUMNS) -> dict[str, Column]:
    return {c: _q(c).isNotNull() & parse_date_text(c).isNull() for c in date_columns if c in combined.columns}


def _flags(cleaned: DataFrame, flags=presets.QUALITY_FLAGS) -> dict[str, Column]:
    return {f: _q(f) for f in flags if f in cleaned.columns}


def _report(name: str, df: DataFrame, conditions: dict[str, Column]) -> DataFrame:
    """One aggregation by dataset that counts each condition, returned long: one row per count."""
    name_col, value_col = _REPORT_COLUMNS[name]
    if not conditions:
        return df.sparkSession.createDataFrame([], f"dataset string, {name_col} string, {value_col} bigint")
    aliases = {f"c{i}": key for i, key in enumerate(conditions)}
    wide = df.groupBy("dataset").agg(*[F.count_if(c).alias(a) for a, c in zip(aliases, conditions.values())])
    long = for_every_dataset(wide, *aliases).unpivot("dataset", list(aliases), "__slot", value_col)
    mapping = F.create_map(*[F.lit(x) for kv in aliases.items() for x in kv])
    return long.select("dataset", mapping[F.col("__slot")].alias(name_col), value_col)


def _with_originals(mismatches: DataFrame, suffix: str = presets.REPEATED_SUFFIX) -> DataFrame:
    original = F.expr(f"left(column_name, length(column_name) - {len(suffix)})")
    return mismatches.select("dataset", "column_name", original.alias("original_column"), "mismatch_count")


def repeated_column_mismatches(combined: DataFrame, suffix: str = presets.REPEATED_SUFFIX) -> DataFrame:
    """Per dataset and repeated column: rows where both copies are filled and differ.

    Text compares exactly (``2775`` and ``2775.0`` differ); numbers by value.
    """
    return _with_originals(_report(MISMATCHES, combined, _mismatches(combined, suffix)), suffix)


def fill_counts(combined: DataFrame, defaults=None) -> DataFrame:
    """Per dataset and default column: the nulls that filling replaces."""
    return _report(FILLS, combined, _fills(combined, defaults))


def date_parse_failures(combined: DataFrame, date_columns=presets.DATE_COLUMNS) -> DataFrame:
    """Per dataset and date column: values present as text that do not parse."""
    return _report(PARSE_FAILURES, combined, _parse_failures(combined, date_columns))


def flag_counts(cleaned: DataFrame, flags=presets.QUALITY_FLAGS) -> DataFrame:
    """Per dataset and quality flag: rows where it is true."""
    return _report(FLAGS, cleaned, _flags(cleaned, flags))


class AuditedCleaning:
    """``clean_exports`` whose four audit reports are counted while the cleaned rows are written.

    Write ``rows`` once; ``report`` then gives the counts of that write, without
    reading the input again. Cleaning and writing are one stage without a shuffle,
    so a task that runs again after a lost executor counts once.
    """

    def __init__(self, combined: DataFrame):
        self.before, self.after = Observation(), Observation()
        cleaned = clean_exports(combined)
        self.counts = {MISMATCHES: _mismatches(combined), FILLS: _fills(combined), PARSE_FAILURES: _parse_failures(combined)}
        watched = combined.observe(self.before, F.count("*").alias("rows"), *self._aggregates())
        self.counts[FLAGS] = _flags(cleaned)
        self.rows = clean_exports(watched).observe(self.after, F.count("*").alias("rows"), *self._aggregates(FLAGS))
        self.spark = combined.sparkSession

    def _aggregates(self, *reports: str) -> list[Column]:
        return [
            F.count_if(condition & (F.col("dataset") == dataset)).alias(f"{report}/{dataset}/{name}")
            for report in reports or self.counts for name, condition in self.counts[report].items() for dataset in presets.DATASETS
        ]

    def report(self, name: str) -> DataFrame:
        """The audit report ``name`` of the rows written."""
        found = (self.after if name == FLAGS else self.before).get
        name_col, value_col = _REPORT_COLUMNS[name]
        rows = [(dataset, key, found[f"{name}/{dataset}/{key}"]) for key in self.counts[name] for dataset in presets.DATASETS]
        report = self.spark.createDataFrame(rows, f"dataset string, {name_col} string, {value_col} bigint")
        return _with_originals(report) if name == MISMATCHES else report


# ---- reference SQL (DuckDB) over the staged tables, used to test the jobs ----------

_DATE_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?$"
_NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def sql_parse_date(column: str) -> str:
    return (f"CASE WHEN regexp_full_match({column}, '{_DATE_PATTERN}') "
            f"THEN TRY_CAST(replace({column}, 'T', ' ') AS TIMESTAMP) END")


def sql_parse_number(column: str) -> str:
    trimmed = f"regexp_replace({column}, '^\\s+|\\s+$', '', 'g')"
    return f"CASE WHEN regexp_full_match({trimmed}, '{_NUMBER_PATTERN}') THEN TRY_CAST({trimmed} AS DOUBLE) END"


def _cleaned_sql() -> str:
    from casametrics.sources.tables import export_columns

    kept = []
    for name, _ in export_columns():
        if name.endswith(presets.REPEATED_SUFFIX) or name in presets.UNNEEDED_COLUMNS:
            continue
        if name in presets.DATE_COLUMNS:
            kept.append(f"{sql_parse_date(name)} AS {name}")
        elif name in presets.NUMERIC_COLUMNS:
            kept.append(f"{sql_parse_number(name)} AS {name}")
        elif name in presets.FILL_DEFAULTS:
            default = presets.FILL_DEFAULTS[name]
            literal = f"'{default}'" if isinstance(default, str) else repr(default)
            kept.append(f"coalesce({name}, {literal}) AS {name}")
        else:
            kept.append(name)
    return f"""
cleaned_values AS (SELECT dataset, {", ".join(kept)} FROM combined),
cleaned AS (
  SELECT *,
    coalesce(ClosePrice <= 0, false) AS invalid_price_flag,
    coalesce(LivingArea <= 0, false) AS invalid_area_flag,
    coalesce(DaysOnMarket < 0, false) AS invalid_dom_flag,
    coalesce(BedroomsTotal < 0, false) OR coalesce(BathroomsTotalInteger < 0, false) AS invalid_beds_baths_flag,
    coalesce(ListingContractDate > CloseDate, false) AS listing_after_close_flag,
    coalesce(PurchaseContractDate > CloseDate, false) AS purchase_after_close_flag,
    coalesce(ListingContractDate > PurchaseContractDate, false) AS negative_timeline_flag,
    Latitude IS NULL OR Longitude IS NULL AS missing_coord_flag,
    coalesce(Latitude = 0, false) OR coalesce(Longitude = 0, false) AS zero_coord_flag,
    coalesce(Longitude > 0, false) AS positive_lng_flag,
    NOT coalesce(Latitude BETWEEN {presets.LAT_RANGE[0]} AND {presets.LAT_RANGE[1]}
                 AND Longitude BETWEEN {presets.LNG_RANGE[0]} AND {presets.LNG_RANGE[1]}, false)
      AS out_of_ca_bounds_flag
  FROM cleaned_values
)"""


def _combined_ctes() -> str:
    from casametrics.operators.combine import COMBINED_EXPORTS_CTES

    return COMBINED_EXPORTS_CTES


def _cleaned_ctes() -> str:
    return _combined_ctes() + "," + _cleaned_sql()


# CTEs of the combined tables followed by ``cleaned_values`` and ``cleaned``.
CLEANED_EXPORTS_CTES = _cleaned_ctes()

CLEAN_EXPORTS_SQL = f"WITH {CLEANED_EXPORTS_CTES}\nSELECT * FROM cleaned"

FLAG_COUNTS_SQL = f"""WITH {CLEANED_EXPORTS_CTES}
SELECT dataset, flag, flagged_count FROM (
  SELECT dataset, {", ".join(f"count_if({f}) AS {f}" for f in presets.QUALITY_FLAGS)}
  FROM cleaned GROUP BY dataset
) UNPIVOT (flagged_count FOR flag IN ({", ".join(presets.QUALITY_FLAGS)}))"""

DATE_PARSE_FAILURES_SQL = f"""WITH {_combined_ctes()}
SELECT dataset, column_name, failed_count FROM (
  SELECT dataset, {", ".join(
      f"count_if({c} IS NOT NULL AND ({sql_parse_date(c)}) IS NULL) AS {c}" for c in presets.DATE_COLUMNS)}
  FROM combined GROUP BY dataset
) UNPIVOT (failed_count FOR column_name IN ({", ".join(presets.DATE_COLUMNS)}))"""

FILL_COUNTS_SQL = f"""WITH {_combined_ctes()}
SELECT dataset, column_name, filled_count FROM (
  SELECT dataset, {", ".join(f"count_if({c} IS NULL) AS {c}" for c in presets.FILL_DEFAULTS)}
  FROM combined GROUP BY dataset
) UNPIVOT (filled_count FOR column_name IN ({", ".join(presets.FILL_DEFAULTS)}))"""

DROP_REPEATED_COLUMNS_SQL = f"""WITH {_combined_ctes()}
SELECT * EXCLUDE ({", ".join(c for c in ("LivingArea_1", "LotSizeAcres_1", "YearBuilt_1"))}) FROM combined"""

DROP_UNNEEDED_COLUMNS_SQL = f"""WITH {_combined_ctes()}
SELECT * EXCLUDE ({", ".join(presets.UNNEEDED_COLUMNS)}) FROM combined"""

FILL_MISSING_DEFAULTS_SQL = f"""WITH {_combined_ctes()}
SELECT dataset, ListingKey, file_id, coalesce(WaterfrontYN, 'N') AS WaterfrontYN,
       coalesce(BasementYN, 'N') AS BasementYN, coalesce(BelowGradeFinishedArea, 0) AS BelowGradeFinishedArea
FROM combined"""

COERCE_DATES_AND_NUMBERS_SQL = f"""WITH {_combined_ctes()}
SELECT dataset, ListingKey, file_id,
  {", ".join(f"{sql_parse_date(c)} AS {c}" for c in presets.DATE_COLUMNS)},
  {", ".join(f"{sql_parse_number(c)} AS {c}" for c in presets.NUMERIC_COLUMNS)}
FROM combined"""

REPEATED_COLUMN_MISMATCHES_SQL = f"""WITH {_combined_ctes()}
SELECT dataset, column_name, replace(column_name, '_1', '') AS original_column, mismatch_count FROM (
  SELECT dataset,
    count_if(LivingArea IS NOT NULL AND LivingArea_1 IS NOT NULL AND LivingArea <> LivingArea_1) AS LivingArea_1,
    count_if(LotSizeAcres IS NOT NULL AND LotSizeAcres_1 IS NOT NULL AND LotSizeAcres <> LotSizeAcres_1)
      AS LotSizeAcres_1,
    count_if(YearBuilt IS NOT NULL AND YearBuilt_1 IS NOT NULL AND YearBuilt <> YearBuilt_1) AS YearBuilt_1
  FROM combined GROUP BY dataset
) UNPIVOT (mismatch_count FOR column_name IN (LivingArea_1, LotSizeAcres_1, YearBuilt_1))"""

FLAG_INVALID_NUMBERS_SQL = f"""WITH {CLEANED_EXPORTS_CTES}
SELECT dataset, ListingKey, file_id, {", ".join(presets.NUMBER_FLAGS)} FROM cleaned"""

FLAG_DATE_ORDER_SQL = f"""WITH {CLEANED_EXPORTS_CTES}
SELECT dataset, ListingKey, file_id, {", ".join(presets.DATE_ORDER_FLAGS)} FROM cleaned"""

FLAG_COORDINATES_SQL = f"""WITH {CLEANED_EXPORTS_CTES}
SELECT dataset, ListingKey, file_id, {", ".join(presets.COORDINATE_FLAGS)} FROM cleaned"""

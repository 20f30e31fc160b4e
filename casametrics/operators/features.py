"""Price and timing metrics of cleaned sales, month keys and duration flags.

All per-row projections; they fuse into the scan's code-generated stage.

``SOLD_PARTS`` states which columns every metric, group column and join needs. An
extract that lacks some still gets all the others, and ``skipped_parts`` lists
what it can't have.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casametrics import presets
from casametrics.functions.expressions import (
    flag,
    month_label,
    month_start,
    positive_list_ratio,
    safe_divide,
    whole_days_between,
    with_validity_flags,
)
from casametrics.operators.rates import EVENT_DATE

DURATIONS = ("ListingToContractDays", "ContractToCloseDays")


def price_metrics(cleaned_sold: DataFrame) -> DataFrame:
    """Price ratio (also named close-to-original-list ratio), price per square foot and
    the dashboard's ratio restricted to price-valid sales with a positive original price."""
    ratio = safe_divide("ClosePrice", "OriginalListPrice")
    return with_validity_flags(cleaned_sold).select(
        "ListingKey", "file_id",
        ratio.alias("PriceRatio"),
        ratio.alias("CloseToOriginalListRatio"),
        safe_divide("ClosePrice", "LivingArea").alias("PricePerSqFt"),
        positive_list_ratio().alias("PositiveListRatio"),
    )


def listing_to_contract_days():
    return whole_days_between("ListingContractDate", "PurchaseContractDate")


def contract_to_close_days():
    return whole_days_between("PurchaseContractDate", "CloseDate")


def timeline_days(cleaned_sold: DataFrame) -> DataFrame:
    return cleaned_sold.select(
        "ListingKey", "file_id",
        listing_to_contract_days().alias("ListingToContractDays"),
        contract_to_close_days().alias("ContractToCloseDays"),
    )


def flag_negative_durations(df: DataFrame) -> DataFrame:
    """``<duration>_Invalid``: the day count is negative; a missing count is not flagged."""
    return df.withColumns({f"{c}_Invalid": flag(F.col(c) < 0) for c in DURATIONS if c in df.columns})


@dataclass(frozen=True)
class Part:
    """A metric, group column or join of the sold features, and the columns that it needs."""

    kind: str
    name: str
    needs: tuple[str, ...]


METRIC, GROUP, JOIN = "metric", "group column", "join"

_METRICS = {
    "PriceRatio": (("ClosePrice", "OriginalListPrice"), lambda: safe_divide("ClosePrice", "OriginalListPrice")),
    "PricePerSqFt": (("ClosePrice", "LivingArea"), lambda: safe_divide("ClosePrice", "LivingArea")),
    presets.MONTH_LABEL: (("CloseDate",), lambda: month_label("CloseDate")),
    "CloseToOriginalListRatio": (("ClosePrice", "OriginalListPrice"), lambda: safe_divide("ClosePrice", "OriginalListPrice")),
    "ListingToContractDays": (("ListingContractDate", "PurchaseContractDate"), listing_to_contract_days),
    "ContractToCloseDays": (("PurchaseContractDate", "CloseDate"), contract_to_close_days),
}

SOLD_PARTS = (
    *[Part(METRIC, name, needs) for name, (needs, _) in _METRICS.items()],
    *[Part(METRIC, f"{c}_Invalid", _METRICS[c][0]) for c in DURATIONS],
    *[Part(GROUP, key, (key,)) for keys in presets.SEGMENTS.values() for key in keys],
    Part(JOIN, "SchoolDistrict", ("Latitude", "Longitude")),
)


def can_derive(name: str, columns) -> bool:
    """Whether ``columns`` hold all that the part ``name`` needs."""
    return all(set(p.needs) <= set(columns) for p in SOLD_PARTS if p.name == name)


def skipped_parts(spark: SparkSession, columns) -> DataFrame:
    """What sold features with only ``columns`` must leave out, and the columns that each part misses."""
    absent = [(p.kind, p.name, [c for c in p.needs if c not in columns]) for p in SOLD_PARTS]
    return spark.createDataFrame([x for x in absent if x[2]], "kind string, name string, missing_columns array<string>")


def sold_metrics(cleaned_sold: DataFrame) -> DataFrame:
    """Cleaned sales (without the dataset column) plus the price, month and timing metrics that they allow."""
    base = cleaned_sold.drop("dataset")
    metrics = [build().alias(name) for name, (_, build) in _METRICS.items() if can_derive(name, base.columns)]
    return flag_negative_durations(base.select("*", *metrics))


def month_keys(cleaned: DataFrame) -> DataFrame:
    """Each record's event month as a first-of-month date and as ``yyyy-MM`` text (``NaT`` if missing)."""
    event = (
        F.when(F.col("dataset") == presets.SOLD, F.col(EVENT_DATE[presets.SOLD]))
        .when(F.col("dataset") == presets.LISTING, F.col(EVENT_DATE[presets.LISTING]))
    )
    return cleaned.select(
        "dataset", "ListingKey", "file_id",
        month_start(event).alias("year_month"),
        month_label(event).alias(presets.MONTH_LABEL),
    )


def negative_duration_counts(features: DataFrame) -> DataFrame:
    """Rows with a negative listing-to-contract or contract-to-close day count."""
    names = [f"{c}_Invalid" for c in DURATIONS]
    wide = features.agg(*[F.count_if(F.col(n)).alias(n) for n in names])
    return wide.unpivot([], names, "column_name", "invalid_count")


# ---- reference SQL (DuckDB) over the staged tables, used to test the jobs ----------


def _days(start: str, end: str) -> str:
    return f"CAST(floor(date_diff('microsecond', {start}, {end}) / 86400000000.0) AS BIGINT)"


def _sold_metrics_ctes() -> str:
    from casametrics.operators.cleaning import CLEANED_EXPORTS_CTES

    ratio = "CASE WHEN OriginalListPrice <> 0 THEN ClosePrice / OriginalListPrice END"
    return f"""{CLEANED_EXPORTS_CTES},
sold_metric_values AS (
  SELECT * EXCLUDE (dataset),
    {ratio} AS PriceRatio,
    CASE WHEN LivingArea <> 0 THEN ClosePrice / LivingArea END AS PricePerSqFt,
    coalesce(strftime(CloseDate, '%Y-%m'), 'NaT') AS YrMo,
    {ratio} AS CloseToOriginalListRatio,
    {_days("ListingContractDate", "PurchaseContractDate")} AS ListingToContractDays,
    {_days("PurchaseContractDate", "CloseDate")} AS ContractToCloseDays
  FROM cleaned WHERE dataset = '{presets.SOLD}'),
sold_metrics AS (
  SELECT *, coalesce(ListingToContractDays < 0, false) AS ListingToContractDays_Invalid,
            coalesce(ContractToCloseDays < 0, false) AS ContractToCloseDays_Invalid
  FROM sold_metric_values)"""


# Cleaned CTEs followed by ``sold_metric_values`` and ``sold_metrics`` (sales before the district join).
SOLD_METRICS_CTES = _sold_metrics_ctes()

PRICE_METRICS_SQL = f"""WITH {SOLD_METRICS_CTES}
SELECT ListingKey, file_id, PriceRatio, CloseToOriginalListRatio, PricePerSqFt,
  CASE WHEN NOT invalid_price_flag AND OriginalListPrice > 0 THEN ClosePrice / OriginalListPrice END
    AS PositiveListRatio
FROM sold_metrics"""

TIMELINE_DAYS_SQL = f"""WITH {SOLD_METRICS_CTES}
SELECT ListingKey, file_id, ListingToContractDays, ContractToCloseDays FROM sold_metrics"""

FLAG_NEGATIVE_DURATIONS_SQL = f"""WITH {SOLD_METRICS_CTES}
SELECT ListingKey, file_id, ListingToContractDays_Invalid, ContractToCloseDays_Invalid FROM sold_metrics"""


def _month_keys_sql() -> str:
    from casametrics.operators.cleaning import CLEANED_EXPORTS_CTES

    event = (f"CASE WHEN dataset = '{presets.SOLD}' THEN CloseDate "
             f"WHEN dataset = '{presets.LISTING}' THEN ListingContractDate END")
    return f"""WITH {CLEANED_EXPORTS_CTES}
SELECT dataset, ListingKey, file_id, CAST(date_trunc('month', {event}) AS DATE) AS year_month,
       coalesce(strftime({event}, '%Y-%m'), 'NaT') AS YrMo
FROM cleaned"""


MONTH_KEYS_SQL = _month_keys_sql()

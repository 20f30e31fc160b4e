"""DuckDB statements that state what the jobs return, used to test them.

Each statement reads the staged tables as views named after them. The text of
every statement lives beside the code of its job, as a module constant; this
module only indexes them by job name.
"""

from __future__ import annotations

from casametrics.plans import incremental, refresh
from casametrics.streaming import market as streaming
from casametrics.operators import (
    cleaning,
    combine,
    features,
    files,
    history,
    listings,
    outliers,
    prices,
    profiling,
    rates,
    segments,
    spatial,
    summary,
    valuation,
)


def statements() -> dict[str, str]:
    return {
        "select_monthly_files": files.SELECT_MONTHLY_FILES_SQL,
        "header_drift_report": files.HEADER_DRIFT_REPORT_SQL,
        "read_exports": combine.READ_EXPORTS_SQL,
        "filter_residential": combine.FILTER_RESIDENTIAL_SQL,
        "combine_monthly_exports": combine.COMBINE_MONTHLY_EXPORTS_SQL,
        "property_type_share": combine.PROPERTY_TYPE_SHARE_SQL,
        "property_type_counts": profiling.PROPERTY_TYPE_COUNTS_SQL,
        "missing_value_report": profiling.MISSING_VALUE_REPORT_SQL,
        "high_missing_columns": profiling.HIGH_MISSING_COLUMNS_SQL,
        "profile_residential_exports": profiling.PROFILE_RESIDENTIAL_EXPORTS_SQL,
        "numeric_distribution": profiling.NUMERIC_DISTRIBUTION_SQL,
        "weekly_rate_series": rates.WEEKLY_RATE_SERIES_SQL,
        "monthly_average_rate": rates.MONTHLY_AVERAGE_RATE_SQL,
        "latest_monthly_rates": rates.LATEST_MONTHLY_RATES_SQL,
        "join_monthly_rates": rates.JOIN_MONTHLY_RATES_SQL,
        "enrich_with_mortgage_rates": rates.ENRICH_WITH_MORTGAGE_RATES_SQL,
        "rate_join_validation": rates.RATE_JOIN_VALIDATION_SQL,
        "export_month_range": rates.EXPORT_MONTH_RANGE_SQL,
        "drop_repeated_columns": cleaning.DROP_REPEATED_COLUMNS_SQL,
        "drop_unneeded_columns": cleaning.DROP_UNNEEDED_COLUMNS_SQL,
        "fill_missing_defaults": cleaning.FILL_MISSING_DEFAULTS_SQL,
        "coerce_dates_and_numbers": cleaning.COERCE_DATES_AND_NUMBERS_SQL,
        "repeated_column_mismatches": cleaning.REPEATED_COLUMN_MISMATCHES_SQL,
        "fill_counts": cleaning.FILL_COUNTS_SQL,
        "date_parse_failures": cleaning.DATE_PARSE_FAILURES_SQL,
        "clean_exports": cleaning.CLEAN_EXPORTS_SQL,
        "flag_invalid_numbers": cleaning.FLAG_INVALID_NUMBERS_SQL,
        "flag_date_order": cleaning.FLAG_DATE_ORDER_SQL,
        "flag_coordinates": cleaning.FLAG_COORDINATES_SQL,
        "flag_counts": cleaning.FLAG_COUNTS_SQL,
        "month_keys": features.MONTH_KEYS_SQL,
        "price_metrics": features.PRICE_METRICS_SQL,
        "timeline_days": features.TIMELINE_DAYS_SQL,
        "flag_negative_durations": features.FLAG_NEGATIVE_DURATIONS_SQL,
        "stage_district_boundaries": spatial.STAGE_DISTRICT_BOUNDARIES_SQL,
        "drop_rows_missing_coordinates": spatial.DROP_ROWS_MISSING_COORDINATES_SQL,
        "join_school_districts": spatial.JOIN_SCHOOL_DISTRICTS_SQL,
        "one_district_per_record": spatial.ONE_DISTRICT_PER_RECORD_SQL,
        "engineer_sold_features": spatial.ENGINEER_SOLD_FEATURES_SQL,
        "district_match_rate": spatial.DISTRICT_MATCH_RATE_SQL,
        "negative_duration_counts": spatial.NEGATIVE_DURATION_COUNTS_SQL,
        "segment_by_property_type": segments.SEGMENT_BY_PROPERTY_TYPE_SQL,
        "segment_by_county_area": segments.SEGMENT_BY_COUNTY_AREA_SQL,
        "segment_by_office": segments.SEGMENT_BY_OFFICE_SQL,
        "iqr_bounds": outliers.IQR_BOUNDS_SQL,
        "detect_sold_outliers": outliers.DETECT_SOLD_OUTLIERS_SQL,
        "flag_iqr_outliers": outliers.FLAG_IQR_OUTLIERS_SQL,
        "filter_outliers": outliers.FILTER_OUTLIERS_SQL,
        "outlier_flag_counts": outliers.OUTLIER_FLAG_COUNTS_SQL,
        "outlier_removal_counts": outliers.OUTLIER_REMOVAL_COUNTS_SQL,
        "median_before_after": outliers.MEDIAN_BEFORE_AFTER_SQL,
        "market_summary": summary.MARKET_SUMMARY_SQL,
        "new_listings_by_month": summary.NEW_LISTINGS_BY_MONTH_SQL,
        "monthly_price_metrics": summary.MONTHLY_PRICE_METRICS_SQL,
        "monthly_days_on_market": summary.MONTHLY_DAYS_ON_MARKET_SQL,
        "monthly_list_ratio": summary.MONTHLY_LIST_RATIO_SQL,
        "sold_above_below_list": summary.SOLD_ABOVE_BELOW_LIST_SQL,
        "market_summary_with_rates": summary.MARKET_SUMMARY_WITH_RATES_SQL,
        "district_market_summary": summary.DISTRICT_MARKET_SUMMARY_SQL,
        "district_segment_summary": summary.DISTRICT_SEGMENT_SUMMARY_SQL,
        "current_listing_records": listings.CURRENT_LISTING_RECORDS_SQL,
        "months_of_supply": listings.MONTHS_OF_SUPPLY_SQL,
        "office_market_share": listings.OFFICE_MARKET_SHARE_SQL,
        "list_price_reductions": listings.LIST_PRICE_REDUCTIONS_SQL,
        "listing_to_sale_conversion": listings.LISTING_TO_SALE_CONVERSION_SQL,
        "mortgage_payment_trend": listings.MORTGAGE_PAYMENT_TREND_SQL,
        "comparable_sales": valuation.COMPARABLE_SALES_SQL,
        "price_entry_errors": prices.PRICE_ENTRY_ERRORS_SQL,
        "district_price_gap": prices.DISTRICT_PRICE_GAP_SQL,
        "listing_status_history": history.LISTING_STATUS_HISTORY_SQL,
        "days_to_sell_curve": history.DAYS_TO_SELL_CURVE_SQL,
        "missing_coordinates_by_status": history.MISSING_COORDINATES_BY_STATUS_SQL,
        "monthly_refresh_end_to_end": refresh.MONTHLY_REFRESH_SQL,
        "incremental_month_merge": incremental.INCREMENTAL_MONTH_MERGE_SQL,
        "streaming_market_summary": streaming.STREAMING_MARKET_SUMMARY_SQL,
        "streaming_new_listings": streaming.STREAMING_NEW_LISTINGS_SQL,
        "streaming_flag_counts": streaming.STREAMING_FLAG_COUNTS_SQL,
        "streaming_rate_enrichment": streaming.STREAMING_RATE_ENRICHMENT_SQL,
    }

"""Runnable jobs: each takes a session and the folder of staged tables and returns a DataFrame.

These are the entry points a scheduler or notebook calls. Each one declares the
lazy plan of its result over the whole staged input; nothing is collected here
beyond the few scalars some operators need (quantile fences, size checks).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casametrics import presets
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
    staging_checks,
    summary,
    valuation,
)
from casametrics.plans import publish
from casametrics.plans.derived import MarketData
from casametrics.plans.refresh import stages

# ---- files and combining --------------------------------------------------------


def select_monthly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chosen file (filled beats plain) per board, dataset and wanted month; missing months reported."""
    return files.select_monthly_files(MarketData(spark, data_dir).tables.export_files())


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: header width, columns other headers of its board have, reordering."""
    return files.header_drift_report(MarketData(spark, data_dir).tables.export_files())


def read_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """All export lines of both datasets with missing-value tokens nulled."""
    return MarketData(spark, data_dir).export_lines


def filter_residential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of chosen files whose property type is exactly Residential."""
    return MarketData(spark, data_dir).combined.select("dataset", "ListingKey", "file_id")


def combine_monthly_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The combined residential lines of the chosen monthly files of both datasets, as stored;
    the choice of files and the row counts before and after the filter are stored beside them."""
    return stages(spark, data_dir).combine()


def property_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each property type among all chosen lines, before the residential filter."""
    return combine.property_type_share(MarketData(spark, data_dir).chosen_lines)


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per dataset after union, residential filter, cleaning and the rate join."""
    data = MarketData(spark, data_dir)
    return (
        combine.union_and_residential_counts(data.chosen_lines)
        .unionByName(combine.row_counts_by_dataset(data.cleaned, "cleaned"))
        .unionByName(combine.row_counts_by_dataset(data.enriched, "rate_joined"))
    )


# ---- profiling ------------------------------------------------------------------


def property_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.property_type_counts(MarketData(spark, data_dir).combined)


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.missing_value_report(MarketData(spark, data_dir).combined).drop("high_missing")


def high_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.high_missing_columns(profiling.missing_value_report(MarketData(spark, data_dir).combined))


def profile_residential_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing-value report with the high-missing marker; category counts and distributions are stored too."""
    run = stages(spark, data_dir)
    return run.profile(run.combine())


def numeric_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.numeric_distribution(MarketData(spark, data_dir).combined)


def approx_numeric_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution summary with approximate percentiles, all from one aggregation."""
    return profiling.numeric_distribution(MarketData(spark, data_dir).combined, approximate=True)


# ---- rates ----------------------------------------------------------------------


def weekly_rate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return MarketData(spark, data_dir).weekly_rates


def monthly_average_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return MarketData(spark, data_dir).monthly_rates


def latest_monthly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.latest_monthly_rates(MarketData(spark, data_dir).monthly_rates)


def join_monthly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return MarketData(spark, data_dir).enriched.select(
        "dataset", "ListingKey", "file_id", "year_month", "rate_30yr_fixed"
    )


def enrich_with_mortgage_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The combined lines with their month's rate, as stored beside the join's validation."""
    run = stages(spark, data_dir)
    return run.enrich(run.data.combined)


def rate_join_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.rate_join_validation(MarketData(spark, data_dir).enriched)


def export_month_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.export_month_range(MarketData(spark, data_dir).enriched)


# ---- cleaning -------------------------------------------------------------------


def drop_repeated_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_repeated_columns(MarketData(spark, data_dir).combined)


def drop_unneeded_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_unneeded_columns(MarketData(spark, data_dir).combined)


def fill_missing_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    filled = cleaning.fill_missing_defaults(MarketData(spark, data_dir).combined)
    return filled.select("dataset", "ListingKey", "file_id", *presets.FILL_DEFAULTS)


def coerce_dates_and_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = cleaning.coerce_dates_and_numbers(MarketData(spark, data_dir).combined)
    return parsed.select("dataset", "ListingKey", "file_id", *presets.DATE_COLUMNS, *presets.NUMERIC_COLUMNS)


def repeated_column_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.repeated_column_mismatches(MarketData(spark, data_dir).combined)


def fill_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.fill_counts(MarketData(spark, data_dir).combined)


def date_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.date_parse_failures(MarketData(spark, data_dir).combined)


def clean_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned and flagged lines, as stored beside their four audit reports."""
    run = stages(spark, data_dir)
    return run.clean(run.data.combined)


def _cleaned_with(spark, data_dir, flags) -> DataFrame:
    return MarketData(spark, data_dir).cleaned.select("dataset", "ListingKey", "file_id", *flags)


def flag_invalid_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cleaned_with(spark, data_dir, presets.NUMBER_FLAGS)


def flag_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cleaned_with(spark, data_dir, presets.DATE_ORDER_FLAGS)


def flag_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cleaned_with(spark, data_dir, presets.COORDINATE_FLAGS)


def flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.flag_counts(MarketData(spark, data_dir).cleaned)


def month_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.month_keys(MarketData(spark, data_dir).cleaned)


# ---- sold features and districts ------------------------------------------------


def price_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.price_metrics(MarketData(spark, data_dir).cleaned_sold)


def timeline_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.timeline_days(MarketData(spark, data_dir).cleaned_sold)


def flag_negative_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    return MarketData(spark, data_dir).sold_metrics.select(
        "ListingKey", "file_id", "ListingToContractDays_Invalid", "ContractToCloseDays_Invalid"
    )


def stage_district_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages(spark, data_dir).districts()


def drop_rows_missing_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    sold = MarketData(spark, data_dir).cleaned_sold
    return spatial.drop_rows_missing_coordinates(sold).select("ListingKey", "file_id", "Latitude", "Longitude")


def join_school_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    data = MarketData(spark, data_dir)
    points = data.cleaned_sold.select("ListingKey", "file_id", "Latitude", "Longitude")
    joined = spatial.join_school_districts(points, data.districts, keep_district_id=True)
    return joined.select("ListingKey", "file_id", "district_id", "SchoolDistrict")


def one_district_per_record(spark: SparkSession, data_dir: str) -> DataFrame:
    data = MarketData(spark, data_dir)
    points = data.cleaned_sold.select("ListingKey", "file_id", "Latitude", "Longitude")
    picked = spatial.one_district_per_record(points, data.districts)
    return picked.select("ListingKey", "file_id", "district_id", "SchoolDistrict", "district_count")


def engineer_sold_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sold features with districts, as stored beside the match rate and the segment summaries."""
    run = stages(spark, data_dir)
    return run.engineer(run.data.cleaned_sold)


def district_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.district_match_rate(stages(spark, data_dir).features())


def negative_duration_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.negative_duration_counts(stages(spark, data_dir).features())


def _segment(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    return stages(spark, data_dir).segment(label)


def segment_by_property_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return _segment(spark, data_dir, "by_property_type")


def segment_by_county_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return _segment(spark, data_dir, "by_county_area")


def segment_by_office(spark: SparkSession, data_dir: str) -> DataFrame:
    return _segment(spark, data_dir, "by_office")


def approx_segment_by_office(spark: SparkSession, data_dir: str) -> DataFrame:
    """Office-pair segments for many small groups, in one aggregation of bounded memory."""
    feature_rows = stages(spark, data_dir).features()
    return segments.segment_summary(feature_rows, presets.SEGMENTS["by_office"], approximate_median=True)


# ---- outliers -------------------------------------------------------------------


def iqr_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.iqr_bounds(stages(spark, data_dir).features())


def approx_iqr_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.iqr_bounds(stages(spark, data_dir).features(), approximate=True)


def _flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """The features with their outlier flags; only the columns that a report needs are read."""
    return outliers.detect_outliers(stages(spark, data_dir).features())


def detect_sold_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged features, as stored beside the filtered table, the removal counts and the medians."""
    return stages(spark, data_dir).detect()


def flag_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    flags = [outliers.FLAG_INVALID_PRICE, *[outliers.outlier_flag(f) for f in presets.OUTLIER_FIELDS],
             outliers.FLAG_ANY]
    keys = ["ListingKey", "file_id", "SchoolDistrict"]
    return _flagged(spark, data_dir).select(*keys, *flags)


def filter_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.filter_outliers(_flagged(spark, data_dir))


def outlier_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.outlier_flag_counts(_flagged(spark, data_dir))


def outlier_removal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.outlier_removal_counts(_flagged(spark, data_dir))


def median_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.median_before_after(_flagged(spark, data_dir))


# ---- market summaries -----------------------------------------------------------


def market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly dashboard table, stored and sorted by its five keys."""
    run = stages(spark, data_dir)
    return run.summarise(run.data.cleaned)


def approx_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard table with approximate medians, in one aggregation of bounded memory."""
    data = MarketData(spark, data_dir)
    return summary.market_summary(data.cleaned_listing, data.cleaned_sold, approximate_median=True)


def new_listings_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.new_listings_by_month(MarketData(spark, data_dir).cleaned_listing)


def monthly_price_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.monthly_price_metrics(MarketData(spark, data_dir).cleaned_sold)


def monthly_days_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.monthly_days_on_market(MarketData(spark, data_dir).cleaned_sold)


def monthly_list_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.monthly_list_ratio(MarketData(spark, data_dir).cleaned_sold)


def sold_above_below_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.sold_above_below_list(MarketData(spark, data_dir).cleaned_sold)


def market_summary_with_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    data = MarketData(spark, data_dir)
    return summary.market_summary_with_rates(data.cleaned_listing, data.cleaned_sold, data.monthly_rates)


def district_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.district_market_summary(filter_outliers(spark, data_dir))


def district_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price per square foot per school district and property subtype, after outlier removal."""
    return segments.segment_summary(
        filter_outliers(spark, data_dir), ["SchoolDistrict", "PropertySubType"], ["PricePerSqFt"])


# ---- listings, offices and values ------------------------------------------------


def current_listing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current record per listing over all chosen exports, stored for the reports below."""
    return stages(spark, data_dir).current_listings()


def comparable_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return valuation.comparable_sales(stages(spark, data_dir).current_listings())


def months_of_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.months_of_supply(stages(spark, data_dir).current_listings())


def office_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.office_market_share(stages(spark, data_dir).current_listings())


def mortgage_payment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    data = MarketData(spark, data_dir)
    return listings.mortgage_payment_trend(data.cleaned_sold, data.monthly_rates)


def listing_to_sale_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    data = MarketData(spark, data_dir)
    sold_lines = data.chosen_lines.where(data.chosen_lines.dataset == presets.SOLD)
    return listings.listing_to_sale_conversion(data.cleaned_listing, sold_lines)


def list_price_reductions(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.list_price_reductions(MarketData(spark, data_dir).cleaned_listing)


# ---- prices and how records changed -----------------------------------------------


def price_entry_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.price_entry_errors(stages(spark, data_dir).current_listings())


def adjusted_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.adjusted_price_index(stages(spark, data_dir).current_listings())


def area_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    run = stages(spark, data_dir)
    return prices.area_price_trend(run.current_listings(), staging_checks.standard_city_names(run.data.combined))


def district_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    run = stages(spark, data_dir)
    return prices.district_price_gap(run.current_listings(), run.districts())


def listing_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing's versions of status and prices over all export files, as stored."""
    return stages(spark, data_dir).status_history()


def days_to_sell_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    run = stages(spark, data_dir)
    return history.days_to_sell_curve(run.current_listings(), run.data.tables.export_files())


def missing_coordinates_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.missing_coordinates_by_status(MarketData(spark, data_dir).cleaned)


def market_figure_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales per county as known one to six months later, over every file that was ever chosen."""
    data = MarketData(spark, data_dir)
    sold_spells = data.file_spells.where(data.file_spells.dataset == presets.SOLD)
    return history.market_figure_revisions(cleaning.clean_exports(data.residential_lines(sold_spells)), sold_spells)


# ---- staging quality -------------------------------------------------------------


def board_file_health(spark: SparkSession, data_dir: str) -> DataFrame:
    data = MarketData(spark, data_dir)
    return staging_checks.board_file_health(data.tables.export_files(), data.export_lines)


def filled_export_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    data = MarketData(spark, data_dir)
    return staging_checks.filled_export_changes(data.tables.export_files(), data.export_lines)


def standard_city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging_checks.standard_city_names(MarketData(spark, data_dir).combined)


# ---- restartable refresh, incremental merge and streaming -----------------------


def monthly_refresh_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every derived table into the shared folder (resuming committed stages); the summary."""
    return stages(spark, data_dir).run()


def publish_csv_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every derived table of the refresh as CSV files; what each of them holds, as read back."""
    run = stages(spark, data_dir)
    return publish.publish_csv_outputs(run, f"{run.output_dir}/published")


def incremental_month_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pending export files in arrival order to the stored combined table; the table."""
    from casametrics.plans.incremental import incremental_month_merge as merge

    return merge(spark, data_dir)


def streaming_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both line tables through the market state; the current market summary."""
    from casametrics.streaming import market

    state = market.run_to_completion(
        spark, data_dir, market.table_sources(data_dir), (market.MARKET_PARTIALS, market.SUMMARY))
    return state.final_summary()


def streaming_new_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the listing lines; the running new-listing counts per key and month."""
    from casametrics.streaming import market

    sources = market.table_sources(data_dir, (presets.LISTING,))
    return market.run_to_completion(spark, data_dir, sources, (market.MARKET_PARTIALS,)).new_listings()


def streaming_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both line tables; the running quality-flag totals per dataset."""
    from casametrics.streaming import market

    state = market.run_to_completion(spark, data_dir, market.table_sources(data_dir), (market.FLAG_PARTIALS,))
    return state.flag_counts()


def streaming_rate_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sold lines against the static rate table; the enriched lines of serving files."""
    from casametrics.streaming import market

    sources = market.table_sources(data_dir, (presets.SOLD,))
    return market.run_to_completion(spark, data_dir, sources, (market.ENRICHED_LINES,)).enriched_lines()

"""Property-market defaults: column names, rule thresholds and group keys.

Every operator takes these as arguments; this module only holds the values a
regional listing-board workload uses, so one place documents them.
"""

from __future__ import annotations

# Dataset labels carried in the ``dataset`` column of combined tables.
LISTING = "Listing"
SOLD = "Sold"
DATASETS = (LISTING, SOLD)

# Export months the monthly refresh covers, as ``yyyyMM`` periods (inclusive).
FIRST_PERIOD = "202401"
LAST_PERIOD = "202606"

# File variants of a month's export: a corrected re-export beats the plain one.
FILLED = "filled"
PLAIN = "plain"

RESIDENTIAL = "Residential"

# Text tokens that CSV readers treat as a missing value (matched exactly).
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "#N/A", "#NA", "NULL", "null", "None",
    "NaN", "nan", "-NaN", "-nan", "<NA>",
)

# Event dates exported as text and parsed during cleaning.
DATE_COLUMNS = (
    "CloseDate",
    "PurchaseContractDate",
    "ListingContractDate",
    "ContractStatusChangeDate",
)

# Measures exported as text and coerced to numbers during cleaning.
NUMERIC_COLUMNS = (
    "ClosePrice",
    "LivingArea",
    "DaysOnMarket",
    "BedroomsTotal",
    "BathroomsTotalInteger",
)

# Columns that are rarely or never filled and are dropped during cleaning.
UNNEEDED_COLUMNS = (
    "BusinessType", "CoveredSpaces", "MiddleOrJuniorSchoolDistrict", "TaxYear",
    "FireplacesTotal", "TaxAnnualAmount", "AboveGradeFinishedArea", "ElementarySchoolDistrict",
    "CoBuyerAgentFirstName", "BuyerAgencyCompensation", "BuyerAgencyCompensationType", "BuilderName",
    "LotSizeDimensions", "BuildingAreaTotal",
)

# Suffix of a second copy of a column whose header appears twice in an export.
REPEATED_SUFFIX = "_1"

# Default values for unmarked answers.
FILL_DEFAULTS = {
    "WaterfrontYN": "N",
    "BasementYN": "N",
    "BelowGradeFinishedArea": 0.0,
}

# Plausible coordinate box of the state: latitude and longitude ranges, inclusive.
LAT_RANGE = (32.0, 42.0)
LNG_RANGE = (-125.0, -114.0)

# Quality flags added by cleaning, in output order.
NUMBER_FLAGS = ("invalid_price_flag", "invalid_area_flag", "invalid_dom_flag", "invalid_beds_baths_flag")
DATE_ORDER_FLAGS = ("listing_after_close_flag", "purchase_after_close_flag", "negative_timeline_flag")
COORDINATE_FLAGS = ("missing_coord_flag", "zero_coord_flag", "positive_lng_flag", "out_of_ca_bounds_flag")
QUALITY_FLAGS = NUMBER_FLAGS + DATE_ORDER_FLAGS + COORDINATE_FLAGS

# Measures profiled in the distribution summary.
DISTRIBUTION_FIELDS = (
    "ClosePrice", "ListPrice", "OriginalListPrice", "LivingArea", "LotSizeAcres",
    "BedroomsTotal", "BathroomsTotalInteger", "DaysOnMarket", "YearBuilt",
)
DISTRIBUTION_PERCENTILES = (0.25, 0.5, 0.75, 0.9, 0.95)

# Metrics of the segment summaries and their three groupings.
SEGMENT_METRICS = (
    "PriceRatio", "PricePerSqFt", "DaysOnMarket", "ListingToContractDays", "ContractToCloseDays",
)
SEGMENTS = {
    "by_property_type": ("PropertyType", "PropertySubType"),
    "by_county_area": ("CountyOrParish", "MLSAreaMajor"),
    "by_office": ("ListOfficeName", "BuyerOfficeName"),
}

# Fields screened for interquartile-range outliers, and the fence multiplier.
OUTLIER_FIELDS = ("ClosePrice", "LivingArea", "DaysOnMarket")
IQR_MULTIPLIER = 1.5

# Keys of the monthly market summary.
SUMMARY_KEYS = ("City", "CountyOrParish", "PostalCode", "PropertySubType")
MONTH_LABEL = "YrMo"
MISSING_MONTH_LABEL = "NaT"

# Spherical-mercator earth radius in metres, for EPSG:3857 to degrees.
MERCATOR_RADIUS = 6378137.0

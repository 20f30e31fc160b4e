"""Property-market analytics on Spark.

Combines monthly listing and sale exports whose headers drift, profiles and
cleans them, flags bad records, attaches monthly mortgage rates and school
districts, derives price and timing metrics, screens outliers and builds
segment and monthly market summaries, all as lazy DataFrame operators.
"""

__version__ = "0.1.0"

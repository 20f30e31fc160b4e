"""Removes boilerplate lines by their frequency within a host.

The share of a host's pages that hold a line tells navigation, banners and
footers from content. Everything here is a Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A line on a larger share of its host's pages is boilerplate. Banners and licence lines
#: mostly stand on 1 to 5 % of them, for sites vary them; lines of the content stay below 1 % ...
BOILERPLATE_RATIO = 0.01
#: ... unless fewer pages than this hold it: in a small host any line has a high share.
LEAST_PAGES = 4


def host_of(url: str) -> Column:
    """The lower-case host of the ``url`` column; null where it has none."""
    return F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1))


def visible_text(html: str) -> Column:
    """The text of the ``html`` column, one line per block element, without markup."""
    text = F.regexp_replace(html, r"(?is)<!--.*?-->|<(script|style)\b.*?</\1\s*>", "")
    text = F.regexp_replace(text, r"(?i)</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|article|section|nav|header|footer|title|body|head|pre|td|th)\b[^>]*>", "\n")
    text = F.regexp_replace(text, r"<[^>]*>", "")
    for entity, mark in (("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")):
        text = F.replace(text, F.lit(entity), F.lit(mark))
    return text


def _line_keys(text: str) -> str:
    """The hash of every line, white space around it ignored; null for an empty one."""
    return f"transform(split({text}, '\n', -1), x -> if(trim(BOTH ' \t\r' FROM x) = '', null, xxhash64(trim(BOTH ' \t\r' FROM x))))"


def drop_boilerplate_lines(
    pages: DataFrame, key: str, host: str, text: str = "text", ratio: float = BOILERPLATE_RATIO, least_pages: int = LEAST_PAGES
) -> DataFrame:
    """``pages`` with every line removed from ``text`` that exceeds ``ratio`` in its ``host``.

    The ratio of a line is the number of the host's pages that hold it (each
    counted once) by the number of the host's pages. Pages of a host with the same
    text count as one, so copies don't make their own lines boilerplate, while a
    page of nothing but menu and footer loses both. All columns and rows stay.
    Null texts stay null but count as a page; pages with a null host form a host of
    their own; lines of a page with a null ``key`` count, yet stay. Rows that share
    a ``key`` lose the same lines. Empty lines stay.
    """
    rows = pages.select(F.col(key).alias("page"), F.coalesce(F.col(host).cast("string"), F.lit("")).alias("site"), F.col(text).alias("body"))
    rows = rows.withColumn("whole", F.xxhash64("body"))
    total = rows.groupBy("site").agg(F.count_distinct("whole").alias("pages"))
    lines = rows.select("page", "site", "whole", F.explode(F.array_distinct(F.expr(_line_keys("body")))).alias("line")).where("line is not null")
    held = lines.groupBy("site", "line").agg(F.count_distinct("whole").alias("holding")).where(F.col("holding") >= least_pages)
    common = held.join(total, "site").where(F.col("holding") > F.lit(ratio) * F.col("pages")).select("site", "line")
    dropped = lines.where("page is not null").join(common, ["site", "line"]).groupBy(F.col("page").alias("__page")).agg(F.collect_set("line").alias("__dropped"))
    joined = pages.join(dropped, F.col(key) == F.col("__page"), "left")
    zipped = f"arrays_zip(split(`{text}`, '\n', -1), {_line_keys(f'`{text}`')})"
    joined = joined.withColumn("__kept", F.when(F.col("__dropped").isNotNull(), F.expr(
        f"filter({zipped}, x -> x['1'] is null or not array_contains(__dropped, x['1']))"
    )))
    clean = F.expr(f"if(__kept is not null, array_join(transform(__kept, x -> x['0']), '\n'), `{text}`)")
    return joined.select(*(clean.alias(c) if c == text else F.col(f"`{c}`") for c in pages.columns))

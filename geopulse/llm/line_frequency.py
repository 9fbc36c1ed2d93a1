"""Boilerplate lines by how much of a site repeats them.

Menus, notices, footers and pasted passages stand on many of one site's pages,
but often only in one part of the site.  A line is dropped where the share of
the site's pages that hold it exceeds a small ratio, so large and small sites
are treated alike.

A site with L distinct lines per page on average has at most ``L / max_ratio``
such lines.  They fit in one array per site, and pages are cleaned by a join
with that table: no page is taken apart and put together again in a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopulse.llm.tables import WHITE_SPACE
from geopulse.session import stored


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(WHITE_SPACE)))


def frequent_lines(
    docs: DataFrame, site: str = "source", text: str = "text", max_ratio: float = 0.001, min_pages: int = 3
) -> DataFrame:
    """Per site the hashes of lines on more than ``max_ratio`` of its pages: (site, dropped).

    Lines count once per page, without white space at their ends; blank lines
    never count.  Lines on fewer than ``min_pages`` pages are left alone,
    since on a site of one or two pages every line has a high ratio.
    """
    pages = docs.select(F.col(site).alias("site"), F.col(text).alias("text"))
    totals = pages.groupBy("site").agg(F.count(F.lit(1)).alias("pages"))
    hashes = F.transform(
        F.filter(F.split("text", "\n"), lambda x: F.length(F.btrim(x, F.lit(WHITE_SPACE))) > 0), _line_hash
    )
    held = (
        pages.select("site", F.explode(F.array_distinct(hashes)).alias("line"))
        .groupBy("site", "line")
        .agg(F.count(F.lit(1)).alias("held"))
        .where(F.col("held") >= min_pages)
    )
    return (
        held.alias("h")
        .join(totals.alias("t"), F.col("h.site").eqNullSafe(F.col("t.site")))
        .where(F.col("held") > max_ratio * F.col("pages"))
        .groupBy(F.col("h.site").alias("site"))
        .agg(F.collect_list("line").alias("dropped"))
    )


def drop_frequent_lines(
    docs: DataFrame,
    site: str = "source",
    text: str = "text",
    max_ratio: float = 0.001,
    min_pages: int = 3,
    counted: str | None = None,
) -> DataFrame:
    """``docs`` with its site's boilerplate lines cut from ``text``; all rows and columns stay.

    ``counted`` names a new column for the number of lines cut.  Rows without a
    site form a site of their own.  A null text stays null; a text of nothing
    but boilerplate becomes empty.  Repeated rows are pages like any other.
    """
    bad = stored(frequent_lines(docs, site, text, max_ratio, min_pages), "frequent-lines").select(
        F.col("site").alias("_frequent_site"), F.col("dropped").alias("_frequent_lines")
    )
    lines = F.split(F.col(text), "\n")
    kept = F.filter(lines, lambda x: ~F.array_contains(F.col("_frequent_lines"), _line_hash(x)))
    joined = docs.join(bad, F.col(site).eqNullSafe(F.col("_frequent_site")), "left")
    columns = [
        F.when(F.col("_frequent_lines").isNull(), F.col(c)).otherwise(F.array_join(kept, "\n")).alias(c)
        if c == text else F.col(c)
        for c in docs.columns
    ]
    if counted:
        cut = F.when(F.col("_frequent_lines").isNull() | F.col(text).isNull(), 0).otherwise(F.size(lines) - F.size(kept))
        columns.append(cut.cast("long").alias(counted))
    return joined.select(*columns)

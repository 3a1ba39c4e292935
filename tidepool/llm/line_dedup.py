"""Removal of boilerplate lines: those that a large share of a site's pages repeat.

Menus, notices and footers repeat within a site, not across the web, so a line is
judged against the pages of its own site.  Column functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.staging import written

#: A line on at least this share of a site's pages is boilerplate ...
BOILERPLATE_RATIO = 0.1
#: ... if at least so many pages have it; two that share a line may as well quote each other.
LEAST_PAGES = 3
#: A page is told from others by the lines that few texts repeat, if they make up this share of it.
LEAST_CONTENT = 0.25


def lines(text: Column) -> Column:
    return F.split(text, "\n")


def repeated_lines(pages: DataFrame, ratio: float, least_pages: int) -> DataFrame:
    """One row per site that has such lines: ``_site`` and ``_lines``, the hashes of the lines that its pages repeat.

    Rows of ``pages`` (``_site``, ``_page``, ``_own``: the lines with their lengths) that agree in ``_page`` count as
    one page.  A site's list is bounded, by its lines per page over ``ratio``.
    """
    found = written(pages.select("_site", "_page", F.explode("_own.line").alias("_line")).distinct()
                    .groupBy("_site", "_line").agg(F.count("*").alias("_n")).where(F.col("_n") >= least_pages), "site-lines")
    totals = pages.select("_site", "_page").distinct().groupBy("_site").agg(F.count("*").alias("_pages"))
    return (found.join(totals, "_site").where(F.col("_n") >= ratio * F.col("_pages"))
            .groupBy("_site").agg(F.collect_set("_line").alias("_lines")))


def boilerplate(docs: DataFrame, site_col: str, text_col: str, ratio: float, least_pages: int) -> DataFrame:
    """One row per site that has boilerplate: ``_site`` and the hashes of its lines, ``_lines``.

    Copies and near copies of a page count once, so they do not turn its content into boilerplate.
    They are known by their longest line.  Lines that many texts of the site repeat are only considered for
    that where they are nearly all of a page, so a long notice does not make one page of a whole site.
    """
    texts = docs.select(F.col(site_col).alias("_site"), F.col(text_col).alias("_text")).where("_site is not null and _text is not null")
    measured = F.transform(F.array_distinct(F.filter(lines(F.col("_text")), lambda x: F.trim(x) != "")),
                           lambda x: F.struct(F.length(x).alias("length"), F.xxhash64(x).alias("line")))
    pages = written(texts.select("_site", F.xxhash64("_text").alias("_page"), measured.alias("_own")).where(F.size("_own") > 0), "pages")
    common = written(repeated_lines(pages, ratio, least_pages), "common-lines")
    rare = F.filter("_own", lambda x: ~F.array_contains(F.coalesce("_lines", F.array().cast("array<bigint>")), x["line"]))
    content = pages.join(common, "_site", "left").select("_site", "_own", rare.alias("_rare"))
    telling = F.when(_characters("_rare") >= LEAST_CONTENT * _characters("_own"), F.col("_rare")).otherwise(F.col("_own"))
    return repeated_lines(content.select("_site", F.array_max(telling)["line"].alias("_page"), "_own"), ratio, least_pages)


def _characters(measured: str) -> Column:
    return F.aggregate(F.col(f"{measured}.length"), F.lit(0).cast("long"), lambda total, x: total + x)


def without_boilerplate(docs: DataFrame, site_col: str = "source", text_col: str = "text",
                        ratio: float = BOILERPLATE_RATIO, least_pages: int = LEAST_PAGES) -> DataFrame:
    """The documents with boilerplate lines taken out of their text, and ``n_dropped``, the number of those.

    Blank lines are never boilerplate.  A text that has no other line than boilerplate
    and blank ones stays as it is, since it has no content to set free.  So do texts without a
    site; null texts stay null.  All other columns and repeated rows pass through.
    """
    known = written(boilerplate(docs, site_col, text_col, ratio, least_pages), "boilerplate")
    others = [c for c in docs.columns if c != "n_dropped"]
    marked = docs.select(*others).join(known, F.col(site_col) == F.col("_site"), "left")
    own = lines(F.col(text_col))
    kept = marked.withColumn("_kept", F.filter(own, lambda x: ~F.array_contains("_lines", F.xxhash64(x)) | (F.trim(x) == "")))
    cut = (F.size("_kept") < F.size(own)) & F.exists("_kept", lambda x: F.trim(x) != "")
    return kept.withColumn("_cut", F.coalesce(cut, F.lit(False))).select(
        *[F.when(F.col("_cut"), F.array_join("_kept", "\n")).otherwise(F.col(c)).alias(c) if c == text_col else F.col(c) for c in others],
        F.when(F.col("_cut"), F.size(own) - F.size("_kept")).otherwise(0).cast("long").alias("n_dropped"))

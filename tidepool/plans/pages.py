"""Text of web pages, line by line."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.session import table_path


def boilerplate_lines(pages: DataFrame, share: float = 0.2) -> DataFrame:
    """Lines that at least two, and this share, of a site's distinct pages hold.

    The site is the host of ``url``, with A to Z in lower case.  Pages that repeat another one's ``lines`` count once, empty lines and
    pages without others not at all.  Lines are compared exactly.
    """
    site = F.translate(F.regexp_extract("url", r"//([^:/?#]*)", 1), string.ascii_uppercase, string.ascii_lowercase)
    lines = F.filter("lines", lambda line: line.isNotNull() & (line != ""))
    distinct = pages.select(site.alias("site"), lines.alias("lines")).where("site != '' and size(lines) > 0").distinct()
    sizes = distinct.groupBy("site").agg(F.count("*").alias("distinct_pages"))
    counts = distinct.select("site", F.explode(F.array_distinct("lines")).alias("line")).groupBy("site", "line").agg(F.count("*").alias("pages"))
    return counts.where("pages >= 2").join(sizes, "site").where(F.col("pages") / F.col("distinct_pages") >= share).select("site", "line", "pages", "distinct_pages")


def site_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that a fifth of a site's pages repeat, to review what line removal drops."""
    return boilerplate_lines(spark.read.parquet(table_path(tables_dir, "site_pages")))


SITE_BOILERPLATE_SQL = """
WITH p AS (SELECT DISTINCT translate(regexp_extract(url, '//([^:/?#]*)', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS site,
                  list_filter(lines, lambda x: x IS NOT NULL AND x <> '') AS lines
           FROM site_pages WHERE url IS NOT NULL AND lines IS NOT NULL),
d AS (SELECT * FROM p WHERE site <> '' AND len(lines) > 0),
l AS (SELECT site, unnest(list_distinct(lines)) AS line FROM d)
SELECT site, line, count(*) AS pages, any_value(n) AS distinct_pages
FROM l JOIN (SELECT site, count(*) AS n FROM d GROUP BY site) USING (site)
GROUP BY site, line HAVING count(*) >= 2 AND count(*) * 5 >= any_value(n)
"""

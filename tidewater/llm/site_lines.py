"""Boilerplate lines of web sites, removed by their frequency within the site.

For each host, the pages that contain a line are divided by the host's pages.
Lines above a ratio (menus, footers, notices) are dropped from every page of the
host. A host needs a few pages before its lines are judged.

A line counts once per page. NULL or empty texts have no lines. A page whose
address has no host belongs to the NULL host, which is never judged, as its pages
needn't belong together. Repeated rows are pages of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.text import NOT_SPACE
from tidewater.session import read_table, run_folder, write_table

RATIO = 0.3
LEAST_PAGES = 5
HIDDEN = r"(?is)<!--.*?-->|<(script|style|head|noscript)\b.*?</\1\s*>"
BREAKS = r"(?i)<(?:/?(?:p|div|li|ul|ol|tr|table|h[1-6]|article|section|nav|header|footer|aside|main|body|html|blockquote|pre|form)|br|hr)\b[^>]*>"


def host_of(url: Column) -> Column:
    """Host of an absolute address in lower case, without port or user; else NULL."""
    host = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.when(host != "", host)


def html_lines(html: Column) -> Column:
    """Text of a page with one line per block element; characters stay as written."""
    shown = F.regexp_replace(F.coalesce(html, F.lit("")), HIDDEN, "\n")
    return F.regexp_replace(F.regexp_replace(shown, BREAKS, "\n"), "<[^>]*>", "")


def _key(line: Column) -> Column:
    """Two independent hashes stand for a line, so long lines aren't shuffled."""
    return F.struct(F.xxhash64(line).alias("a"), F.hash(line).alias("b"))


def _lines(text: Column) -> Column:
    return F.filter(F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), F.trim), lambda x: x.rlike(NOT_SPACE))


def frequent_lines(pages: DataFrame, ratio: float = RATIO, least_pages: int = LEAST_PAGES) -> DataFrame:
    """Per ``host``, the keys of its boilerplate lines.

    Counts are summed within tasks before the shuffle, so a host or line that
    fills a third of the table is no burden. Lines over the ratio are at most a
    page's mean number of lines divided by the ratio, however many pages a host has.
    """
    keys = pages.where("host is not null").select("host", F.array_distinct(F.transform(_lines(F.col("text")), _key)).alias("keys"))
    # The page itself is counted under a NULL key, beside its lines.
    counted = (
        keys.select("host", F.explode(F.concat(F.array(F.lit(None).cast("struct<a:bigint,b:int>")), "keys")).alias("key"))
        .groupBy("host", "key")
        .agg(F.count("*").alias("pages"))
    )
    counted = write_table(counted.where((F.col("pages") > 1) | F.col("key").isNull()), run_folder(pages.sparkSession, "line-counts"))
    totals = counted.where("key is null").select(F.col("host").alias("of_host"), F.col("pages").alias("total"))
    often = counted.where("key is not null").join(totals, F.col("host") == F.col("of_host"))
    return (
        often.where((F.col("total") >= least_pages) & (F.col("pages") > ratio * F.col("total")))
        .groupBy(F.col("host").alias("of_host"))
        .agg(F.collect_list("key").alias("often"))
    )


def drop_site_lines(pages: DataFrame, ratio: float = RATIO, least_pages: int = LEAST_PAGES) -> DataFrame:
    """``pages`` (with host and text) with boilerplate dropped, and the counts of lines."""
    often = frequent_lines(pages, ratio, least_pages)
    joined = pages.join(often, pages["host"] == often["of_host"], "left")
    drops = F.coalesce(often["often"], F.array().cast("array<struct<a:bigint,b:int>>"))
    lines = _lines(pages["text"])
    kept = F.filter(lines, lambda x: ~F.array_contains(drops, _key(x)))
    others = F.struct(*[pages[c] for c in pages.columns if c != "text"])
    return joined.select(others.alias("row"), F.size(lines).cast("long").alias("n_lines"), kept.alias("kept")).select(
        "row.*", "n_lines", (F.col("n_lines") - F.size("kept")).alias("n_dropped"), F.array_join("kept", "\n").alias("text")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per web page: its host, its lines, how many were boilerplate, and the text left."""
    pages = read_table(spark, folder, "pages")
    return drop_site_lines(pages.select("page_id", host_of(F.col("url")).alias("host"), html_lines(F.col("html")).alias("text")))

"""Boilerplate removal by how common a line is within its own site.

A line that stands on a large share of a host's pages is navigation, a footer or an
advertisement there, however rare it is on the web as a whole. Lines are counted once per
page and host; a line above the ratio is dropped from every page of the host. A page is one
URL, however often and under whatever ids it was fetched. However small the host is, a line
is kept if only one page has it, or if all pages that have it say the same from top to bottom.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .inputs import written

#: A line on more than this share of a host's pages is boilerplate.
MAX_RATIO = 0.2

_BLOCK_TAGS = ("address|article|aside|blockquote|body|br|dd|div|dl|dt|figcaption|figure|footer|form|h[1-6]|head|"
               "header|hr|html|li|main|nav|ol|option|p|pre|section|table|tbody|td|tfoot|th|thead|title|tr|ul")


def host_of(url: Column) -> Column:
    """Lower-case host of a URL, without user, port or ``www.``; empty when there is none."""
    return F.coalesce(F.regexp_replace(F.lower(F.regexp_extract(
        url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), r"^www\.", ""), F.lit(""))


def page_lines(html: Column) -> Column:
    """Visible lines of a page: one per block element, trimmed, empty ones left out.

    Plain text works too: its own line breaks count.
    """
    shown = F.regexp_replace(
        F.coalesce(html, F.lit("")), r"(?is)<!--.*?-->|<(script|style|noscript)\b[^>]*>.*?</\1\s*>", " ")
    broken = F.regexp_replace(shown, rf"(?i)</?(?:{_BLOCK_TAGS})\b[^>]*>", "\n")
    text = F.regexp_replace(broken, r"</?[A-Za-z][^>]*>", "")
    for entity, char in (("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")):
        text = F.replace(text, F.lit(entity), F.lit(char))
    return F.filter(F.transform(F.split(text, r"[\n\r]+"), lambda x: F.trim(F.regexp_replace(x, r"\s+", " "))),
                    lambda x: x != "")


def site_boilerplate(lines: DataFrame, max_ratio: float) -> DataFrame:
    """``host, common``: hashes of the lines above the ratio, for hosts that have any.

    ``lines`` has ``host``, ``lines`` and ``page``, which tells pages apart. At most
    (lines per page / max_ratio) lines of a host can pass, so the arrays stay short on the largest
    host too.
    """
    totals = lines.select("host", "page").distinct().groupBy("host").agg(F.count("*").alias("pages"))
    hashed = F.transform("lines", lambda x: F.xxhash64(x))
    counts = (
        lines.select("host", "page", F.xxhash64("lines").alias("content"), F.explode(F.array_distinct(hashed)).alias("line"))
        .groupBy("host", "line", "page").agg(F.min("content").alias("one"), F.max("content").alias("other"))
        .groupBy("host", "line").agg(F.count("*").alias("n"), F.min("one").alias("one"), F.max("other").alias("other"))
        .where("n > 1 and one != other")
    )
    return (
        counts.join(totals, "host").where(F.col("n") > max_ratio * F.col("pages"))
        .groupBy("host").agg(F.collect_set("line").alias("common"))
    )


def drop_site_lines(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                    max_ratio: float = MAX_RATIO) -> DataFrame:
    """Each page's text without its site's boilerplate lines.

    Returns ``page_id, host, n_lines, n_dropped, text`` (kept lines joined by line breaks),
    one row per input row, repeated rows and null ids included. A null page has no lines;
    pages without a host form one site of their own. Other columns are not read.
    """
    # written, as taking pages apart costs the most and the lines are read twice
    lines = written(pages.select(
        F.col(id_col).alias("page_id"), host_of(F.col(url_col)).alias("host"), page_lines(F.col(html_col)).alias("lines"),
        F.when(F.col(url_col).isNull(), F.xxhash64(id_col)).otherwise(F.xxhash64(url_col)).alias("page")), "lines")
    # written, so that Spark knows its size: few hosts' lines are broadcast, and no page is shuffled
    common = written(site_boilerplate(lines.select("host", "lines", "page"), max_ratio), "boilerplate")
    kept = F.when(F.col("common").isNull(), F.col("lines")).otherwise(
        F.filter("lines", lambda x: ~F.array_contains("common", F.xxhash64(x))))
    return lines.join(common, "host", "left").withColumn("kept", kept).select(
        "page_id", "host", F.size("lines").alias("n_lines"), (F.size("lines") - F.size("kept")).alias("n_dropped"),
        F.array_join("kept", "\n").alias("text"))

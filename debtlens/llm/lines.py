"""Drop boilerplate lines: those that many different pages of one site repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from debtlens.llm.scratch import fresh, saved

#: Up to this many boilerplate lines are broadcast; more are joined by shuffling.
BROADCAST_LINES = 100_000
#: Tags that end a line of text, and what no reader sees.
BLOCK_TAGS = r"(?i)</?(?:p|div|li|ul|ol|h[1-6]|br|tr|td|th|table|nav|article|section|header|footer|title|body|head)\b[^>]*>"
UNSEEN = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->"


def html_lines(html: Column) -> Column:
    """The visible text of a page, one line for each block element; null stays null."""
    text = F.regexp_replace(F.regexp_replace(html, UNSEEN, ""), BLOCK_TAGS, "\n")
    return F.regexp_replace(F.regexp_replace(text, "<[^>]*>", ""), r"\s*\n\s*", "\n")


def _digest(line: Column) -> Column:
    return F.unhex(F.md5(F.trim(line)))


def drop_boilerplate(docs: DataFrame, site: str, text: str = "text", ratio: float = 0.02, least_pages: int = 5) -> DataFrame:
    """``docs`` with the lines removed that over ``ratio`` of their site's pages hold.

    A line counts once per page, without the spaces around it, and has to be on
    ``least_pages`` pages at least. Pages of a site with the same text count as
    one, so the lines of a text that is copied whole are not taken for
    boilerplate and lost with all its copies. Blank lines stay. Null texts stay
    null and count as one page without lines; rows with a null site form one
    site. A page that loses all lines keeps an empty text. Very long texts are
    handled whole. Adds ``n_lines`` and ``n_dropped`` (replaced if there).

    Lines are counted per site and line, with partial sums, so a site with most
    of all pages is spread over all tasks. At most ``lines per page / ratio``
    lines of a site can pass the ratio, which bounds the list kept for it.
    """
    docs = docs.drop("n_lines", "n_dropped")
    host, frequent, page_lines = fresh(docs, "host", "frequent", "page_lines")
    page = F.coalesce(F.unhex(F.md5(text)), F.lit(b"")).alias("page")
    pages = docs.groupBy(F.col(site).alias(host)).agg(F.count_distinct(page).alias("pages"))
    own = F.transform(F.filter(F.split(text, "\n"), lambda x: F.trim(x) != ""), _digest)
    each = docs.select(F.col(site).alias("site"), page, F.explode(F.array_distinct(own)).alias("line"))
    seen = each.distinct().groupBy("site", "line").agg(F.count(F.lit(1)).alias("times"))
    common = seen.where(F.col("times") >= least_pages).join(pages, F.col("site").eqNullSafe(F.col(host)))
    common = saved(common.where(F.col("times") > ratio * F.col("pages")).select(host, "line"), "boilerplate")
    by_site = common.groupBy(host).agg(F.collect_list("line").alias(frequent))
    if common.count() <= BROADCAST_LINES:
        by_site = F.broadcast(by_site)

    lines = F.split(text, "\n")
    kept = F.filter(lines, lambda x: ~F.array_contains(frequent, _digest(x)))
    split = docs.join(by_site, F.col(site).eqNullSafe(F.col(host)), "left").withColumn(page_lines, F.when(F.col(frequent).isNull(), lines).otherwise(kept))
    n_lines = F.when(F.col(text).isNull(), 0).otherwise(F.size(lines)).cast("long")
    n_kept = F.when(F.col(text).isNull(), 0).otherwise(F.size(page_lines))
    return split.withColumns({text: F.array_join(page_lines, "\n"), "n_lines": n_lines, "n_dropped": n_lines - n_kept}).drop(host, frequent, page_lines)

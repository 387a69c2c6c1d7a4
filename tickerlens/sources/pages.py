"""Recover scraped rows from stored HTML pages.

The price collector read a history table off a page and the microblog
collector read posts off a search page.  Stored pages are parsed here with
regular expressions over the markup (an XML parser would reject ordinary
HTML).  Every step is a per-page array expression, so pages are processed
where they are read, without a shuffle; row positions come from array order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The first <table> whose class attribute contains 'yf-'.
PRICE_TABLE = r'(?is)<table\b[^>]*\bclass\s*=\s*"[^"]*yf-[^"]*"[^>]*>(.*?)</table>'
TABLE_ROW = r"(?is)<tr\b[^>]*>(.*?)</tr>"
TABLE_CELL = r"(?is)<td\b[^>]*>(.*?)</td>"
HEADING = r"(?is)<h1\b[^>]*>(.*?)</h1>"
TAG = r"(?s)<[^>]*>"
# A post on a search page, its time tag and the spans of its text block.
ARTICLE = r'(?is)<article\b[^>]*data-testid\s*=\s*"tweet"[^>]*>(.*?)</article>'
TIME_ATTR = r'(?is)<time\b[^>]*\bdatetime\s*=\s*"([^"]*)"'
TEXT_BLOCK = r'(?is)<div\b[^>]*data-testid\s*=\s*"tweetText"[^>]*>(.*?)</div>'
SPAN = r"(?is)<span\b[^>]*>(.*?)</span>"

BAR_CELLS = ["date", "open", "high", "low", "close", "adj_close", "volume"]


def _text(fragment: Column) -> Column:
    """Markup fragment to its text: tags removed, trimmed, empty as NULL."""
    t = F.trim(F.regexp_replace(fragment, TAG, ""))
    return F.when(t != "", t)


def history_rows(pages: DataFrame) -> DataFrame:
    """Raw daily bars from history pages, one row per table row in page order.

    The header row and rows without <td> cells are skipped; missing cells
    are NULL (a dividend row has a date and one text cell), empty ones empty text.
    """
    hist = pages.where(F.col("kind") == "history")
    table = F.regexp_extract(F.col("html"), PRICE_TABLE, 1)
    rows = F.regexp_extract_all(table, F.lit(TABLE_ROW), 1)
    body = F.filter(F.slice(rows, 2, 1 << 30), lambda r: r.rlike(r"(?i)<td\b"))
    heading = _text(F.regexp_extract(F.col("html"), HEADING, 1))
    company = F.substring_index(heading, " (", 1)
    staged = hist.select("page_id", "ticker", F.col("fetched_at").alias("scraped_at"),
                         company.alias("company_name"),
                         F.posexplode(body).alias("_p", "_row"))
    cells = F.regexp_extract_all(F.col("_row"), F.lit(TABLE_CELL), 1)
    with_cells = staged.withColumn("_cells", cells)
    return with_cells.select(
        "page_id", (F.col("_p") + 1).cast("int").alias("row_pos"),
        *[F.trim(F.regexp_replace(F.try_element_at("_cells", F.lit(i + 1)), TAG, "")).alias(c)
          for i, c in enumerate(BAR_CELLS)],
        "ticker", "company_name", "scraped_at")


def search_posts(pages: DataFrame) -> DataFrame:
    """Posts from search pages: dated articles of the searched day, in page order.

    Articles without a time tag (promoted posts) are skipped, as are those
    dated another day; equal (content, date) articles of a page count once.
    """
    search = pages.where(F.col("kind") == "search")
    articles = F.regexp_extract_all(F.col("html"), F.lit(ARTICLE), 1)
    parsed = F.transform(articles, lambda a: F.struct(
        F.regexp_extract(a, TIME_ATTR, 1).alias("date"),
        F.array_join(F.regexp_extract_all(F.regexp_extract(a, TEXT_BLOCK, 1), F.lit(SPAN), 1),
                     " ").alias("content"),
        a.rlike(r"(?i)<time\b").alias("dated")))
    staged = search.select("page_id", "ticker", "search_day", parsed.alias("_a"))
    kept = F.array_distinct(F.transform(
        F.filter("_a", lambda a: a["dated"]
                 & (F.substring_index(a["date"], "T", 1) == F.date_format("search_day", "yyyy-MM-dd"))),
        lambda a: F.struct(a["content"].alias("content"), a["date"].alias("date"))))
    out = staged.select("page_id", "ticker", "search_day",
                        F.posexplode(kept).alias("_p", "_a"))
    return out.select("page_id", (F.col("_p") + 1).cast("int").alias("pos"), "ticker",
                      "search_day", F.col("_a.date").alias("date"),
                      F.col("_a.content").alias("content"))

"""CSV files of the collectors, read and written without changing a character.

A quoted value may hold commas, quotes (doubled), backslashes and line breaks
of any kind; blanks at its ends belong to it.  Words such as ``null`` or ``NA``
are text.  Only an empty value is null, since the files can't tell the two
apart.  Line breaks within values keep a file in one task; the collectors
leave a file per run, so tasks share the files of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import iso_day

# Header of each kind of file, and the column that each value goes to.
PRICE_FILE = {"Date": "date", "Open": "open", "High": "high", "Low": "low", "Close": "close", "Adj Close": "adj_close",
              "Volume": "volume", "Ticker": "ticker", "Company_Name": "company_name"}
FORUM_FILE = {"date": "date", "time": "time", "subreddit": "subreddit", "title": "title", "text": "text"}
MICROBLOG_FILE = {"content": "content", "date": "date"}

_FORMAT = {"header": True, "quote": '"', "escape": '"', "lineSep": "\n", "nullValue": "", "emptyValue": "",
           "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_records(spark: SparkSession, path: str, header: dict[str, str]) -> DataFrame:
    """One row per record, each value as text or null, under the names that ``header`` maps to.

    A missing path, or a file with another header, is an error.
    """
    schema = ", ".join(f"`{name}` string" for name in header)
    records = spark.read.csv(path, schema=schema, multiLine=True, enforceSchema=False, maxCharsPerColumn=-1, **_FORMAT)
    return records.select(*[F.col(f"`{name}`").alias(column) for name, column in header.items()])


def write_records(rows: DataFrame, path: str) -> None:
    """A folder of CSV files with the columns of ``rows`` as header."""
    rows.write.csv(path, quoteAll=False, **_FORMAT)


def price_bars(spark: SparkSession, path: str) -> DataFrame:
    """Raw daily bars, nothing parsed yet."""
    return read_records(spark, path, PRICE_FILE)


def forum_posts(spark: SparkSession, path: str) -> DataFrame:
    """Forum posts in the shape that both collectors' posts share: source, date, title and content."""
    rows = read_records(spark, path, FORUM_FILE)
    return rows.select(F.lit("reddit").alias("source"), F.try_to_date("date", "yyyy-MM-dd").alias("date"),
                       F.coalesce("title", F.lit("")).alias("title"), F.coalesce("text", F.lit("")).alias("content"))


def microblog_posts(spark: SparkSession, path: str) -> DataFrame:
    """Microblog posts in the same shape; the date is the text before 'T', whatever the zone."""
    rows = read_records(spark, path, MICROBLOG_FILE)
    return rows.select(F.lit("twitter").alias("source"), iso_day(F.col("date")).alias("date"),
                       F.lit(None).cast("string").alias("title"), F.coalesce("content", F.lit("")).alias("content"))

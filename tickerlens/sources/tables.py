"""Readers for the stored collector tables (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Raw price bars: every cell is text, as scraped from a history page.
RAW_BAR_TEXT_COLUMNS = ["date", "open", "high", "low", "close", "adj_close",
                        "volume", "ticker", "company_name"]

RAW_BARS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in RAW_BAR_TEXT_COLUMNS]
    + [T.StructField("scraped_at", T.TimestampType())])

FORUM_SCHEMA = T.StructType([
    T.StructField("submission_id", T.StringType()),
    T.StructField("subreddit", T.StringType()),
    T.StructField("created_utc", T.DoubleType()),
    T.StructField("title", T.StringType()),
    T.StructField("selftext", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

MICROBLOG_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("search_ticker", T.StringType()),
    T.StructField("search_day", T.DateType()),
    T.StructField("date", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

PAGES_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("kind", T.StringType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("search_day", T.DateType()),
    T.StructField("html", T.StringType()),
])

LABELLED_SCHEMA = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("content", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("held_out", T.BooleanType()),
])

TABLE_SCHEMAS = {
    "price_bars_raw": RAW_BARS_SCHEMA,
    "forum_submissions": FORUM_SCHEMA,
    "microblog_posts": MICROBLOG_SCHEMA,
    "fetched_pages": PAGES_SCHEMA,
    "labelled_posts": LABELLED_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table; growing tables are read with a fixed schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def read_tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base_dir, n) for n in names]

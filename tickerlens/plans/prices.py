"""Price queries: clean bars with indicators, quarantine, scrape summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import features, prices
from ..session import cut_lineage
from ..sources.tables import RAW_BAR_TEXT_COLUMNS, read_table
from .common import processed_bars


def prepare_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """One clean, typed bar per (ticker, date) with its technical indicators."""
    return processed_bars(spark, base_dir)


def price_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw bar rows that fail validation, with the first failing column and reason."""
    return prices.price_rejects(read_table(spark, base_dir, "price_bars_raw"))


def price_history_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trading days that a ticker's history lacks, and closes that a later scrape restated."""
    return prices.history_findings(cut_lineage(prices.valid_bars(read_table(spark, base_dir, "price_bars_raw")), "valid-bars"))


def splice_price_scrapes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each ticker's scrapes as one history without false jumps from splits and dividends between them."""
    return prices.spliced_history(prices.valid_bars(read_table(spark, base_dir, "price_bars_raw")))


def forecast_calendar(spark: SparkSession, base_dir: str, n: int = 30) -> DataFrame:
    """The n calendar days after each ticker's last clean bar."""
    return features.forecast_calendar(processed_bars(spark, base_dir), n)


def price_scrape_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ticker, what its latest scrape returned: rows, date range, five newest rows.

    Rows are compared as dates, not text.  The preview is a top-5 per ticker
    ordered by date (unparsable dates last); ties keep the table's row order,
    which is the file path and row index the scan reports.
    """
    raw = read_table(spark, base_dir, "price_bars_raw")
    raw = raw.withColumn("_order", F.struct(F.col("_metadata.file_path").alias("f"),
                                            F.col("_metadata.row_index").alias("i")))
    latest = raw.groupBy("ticker").agg(F.max("scraped_at").alias("_last"))
    last = raw.join(latest, (raw["ticker"] == latest["ticker"])
                    & (raw["scraped_at"] == latest["_last"]), "left_semi")
    parsed = last.withColumn("_d", F.try_to_date(F.trim(F.col("date")), "MMM d, yyyy"))
    w = Window.partitionBy("ticker").orderBy(F.col("_d").desc_nulls_last(), F.col("_order").asc())
    top = (parsed.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= 5)
           .groupBy("ticker").agg(F.sort_array(F.collect_list(F.struct(
               F.col("_r"), F.struct(*RAW_BAR_TEXT_COLUMNS).alias("row")))).alias("_p")))
    stats = parsed.groupBy("ticker").agg(
        F.max("scraped_at").alias("scraped_at"), F.count("*").alias("rows"),
        F.min("_d").alias("first_date"), F.max("_d").alias("last_date"))
    return stats.join(top, "ticker", "left").select(
        "ticker", "scraped_at", "rows", "first_date", "last_date",
        F.transform("_p", lambda p: p["row"]).alias("preview"))


def publish_table_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Processed bars as JSON records, missing and infinite values as zero."""
    from ..sources.files import zero_fill_records
    return zero_fill_records(processed_bars(spark, base_dir), ["ticker", "date"])


def extract_history_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw bars recovered from stored price history pages."""
    from ..sources.pages import history_rows
    return history_rows(read_table(spark, base_dir, "fetched_pages"))

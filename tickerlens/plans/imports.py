"""Load the collectors' CSV files into raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources import collector_csv


def import_prices(spark: SparkSession, files: str, table: str) -> DataFrame:
    """Write the raw bars of price history files as a Parquet table, and return it."""
    collector_csv.price_bars(spark, files).write.parquet(table)
    return spark.read.parquet(table)


def import_posts(spark: SparkSession, forum_files: str, microblog_files: str, tables: str) -> DataFrame:
    """Write forum and microblog files as a raw post table partitioned by source, and return it.

    Both are opened first, so a missing file leaves no half-written table.
    """
    forum, microblog = collector_csv.forum_posts(spark, forum_files), collector_csv.microblog_posts(spark, microblog_files)
    forum.unionByName(microblog).write.partitionBy("source").parquet(tables)
    return spark.read.parquet(tables).select(*forum.columns)

"""Shared building blocks of the query plans: each reads the stored tables
under ``base_dir`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import collect, posts, prices, sentiment
from ..sources.tables import read_table

# The collection window of the stored data.
COLLECT_START = "2023-01-01"
COLLECT_END = "2024-12-31"


def processed_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    return prices.prepare_prices(read_table(spark, base_dir, "price_bars_raw"))


def matched_submissions(spark: SparkSession, base_dir: str,
                        start: str = COLLECT_START, end: str = COLLECT_END) -> DataFrame:
    return collect.matched_submissions(
        read_table(spark, base_dir, "forum_submissions"),
        read_table(spark, base_dir, "communities"),
        read_table(spark, base_dir, "watchlist"), start, end)


def forum_mentions(spark: SparkSession, base_dir: str,
                   start: str = COLLECT_START, end: str = COLLECT_END) -> DataFrame:
    return collect.explode_tickers(
        matched_submissions(spark, base_dir, start, end),
        read_table(spark, base_dir, "watchlist"))


def collected_microblog(spark: SparkSession, base_dir: str, lang: str = "en") -> DataFrame:
    return collect.microblog_posts(read_table(spark, base_dir, "microblog_posts"), lang)


def post_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean corpus, one row per post with its tickers (not yet exploded)."""
    return posts.post_corpus(matched_submissions(spark, base_dir),
                             collected_microblog(spark, base_dir))


def clean_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return posts.explode_posts(post_corpus(spark, base_dir)).select(*posts.CORPUS_COLUMNS)


def scored_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean corpus with lexicon scores, one row per post with its tickers."""
    return sentiment.score_posts(post_corpus(spark, base_dir), read_table(spark, base_dir, "lexicon"))


def scored_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean posts with lexicon scores; each post is scored before it fans out."""
    return posts.explode_posts(scored_corpus(spark, base_dir)).select("source", "post_id", "ticker", "date",
                                              *sentiment.SCORE_COLUMNS)

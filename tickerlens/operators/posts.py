"""The clean post corpus: forum and microblog posts normalised to one shape.

Posts are cleaned while still one row per post with an array of tickers; the
fan-out to one row per (post, ticker) is the last step.  A forum submission
that names many tickers is therefore cleaned (and scored) once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import clean_post_text, has_words, merge_title

CORPUS_COLUMNS = ["source", "post_id", "ticker", "date", "content"]
MIN_WORDS = 3


def forum_posts(matched: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Forum side per submission: cleaned title and body, mentioned tickers, and columns to ``keep``."""
    return matched.select(
        F.lit("reddit").alias("source"),
        F.col("submission_id").alias("post_id"), "tickers", "date",
        clean_post_text(merge_title(F.col("title"), F.col("text"))).alias("content"), *keep)


def microblog_posts(collected: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Microblog side: cleaned content, the searched ticker and day, and columns to ``keep``."""
    return collected.select(
        F.lit("twitter").alias("source"),
        F.col("post_id").cast("string").alias("post_id"),
        F.array("ticker").alias("tickers"),
        F.col("day").alias("date"),
        clean_post_text(F.col("content")).alias("content"), *keep)


def min_words(posts: DataFrame, n: int = MIN_WORDS, col: str = "content") -> DataFrame:
    """Posts whose text has at least n white-space separated tokens.

    A filter would move below the cleaning and clean each text a second time,
    so the text is kept or dropped as the one element of an array.
    """
    kept = F.explode(F.filter(F.array(col), lambda text: has_words(text, n))).alias(col)
    return posts.select(*[kept if c == col else c for c in posts.columns])


def one_row_per_key(micro: DataFrame) -> DataFrame:
    """One microblog row per (post_id, ticker): the earliest day, then the smallest text.

    Collected posts are unique by (ticker, day, text, time); a post id reused
    on another day would otherwise give the corpus two rows for one key.
    """
    best = F.min(F.struct("date", "content")).alias("_b")
    return (micro.groupBy("source", "post_id", "tickers").agg(best)
            .select("source", "post_id", "tickers", "_b.date", "_b.content"))


def post_corpus(matched: DataFrame, collected: DataFrame) -> DataFrame:
    """Both sources, cleaned, one row per post with its tickers array."""
    micro = one_row_per_key(min_words(microblog_posts(collected)))
    return min_words(forum_posts(matched)).unionByName(micro)


def explode_posts(corpus: DataFrame) -> DataFrame:
    """One row per (source, post_id, ticker)."""
    cols = [c for c in corpus.columns if c != "tickers"]
    rest = [c for c in cols if c not in ("source", "post_id", "date", "content")]
    return corpus.select("source", "post_id", F.explode("tickers").alias("ticker"),
                         "date", "content", *rest)


def corpus_summary(corpus: DataFrame) -> DataFrame:
    """Total posts, posts per source, first and last date: one row.

    ``corpus`` has one row per post, which counts once for each of its tickers.
    """
    rows = F.size("tickers")
    return corpus.agg(
        F.coalesce(F.sum(rows), F.lit(0)).alias("total"),
        F.coalesce(F.sum(F.when(F.col("source") == "reddit", rows)), F.lit(0)).alias("reddit"),
        F.coalesce(F.sum(F.when(F.col("source") == "twitter", rows)), F.lit(0)).alias("twitter"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"))


def sample_posts(posts: DataFrame, n: int = 5, seed: int = 42, width: int = 200) -> DataFrame:
    """A reproducible uniform sample of n posts, content cut to ``width`` characters.

    Each row gets a pseudo-random rank from a seeded hash of its key, so the
    same seed and input give the same rows under any partitioning; the top-n
    selection runs as a per-partition top-k followed by a final merge.
    """
    rank = F.xxhash64(F.lit(seed), "source", "post_id", "ticker")
    return (posts.withColumn("_r", rank)
            .orderBy("_r", "source", "post_id", "ticker").limit(n)
            .select("source", "post_id", "ticker", "date",
                    F.substring("content", 1, width).alias("content")))

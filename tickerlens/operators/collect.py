"""Collectors re-expressed as jobs over the stored search results.

The forum collector searched a few communities for ticker or brand text in a
time range; the microblog collector searched one cashtag per day.  Both are
restated as filters, a latest-fetch merge and a mention explode over the
stored tables, keyed so that many tickers run in one job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.parse import day_start_epoch, epoch_date, epoch_time
from ..functions.text import iso_day, iso_instant
from ..session import bounded_broadcast
from .mentions import substring_matcher_column

MENTION_COLUMNS = ["submission_id", "ticker", "company_name", "date", "time",
                   "subreddit", "title", "text"]
RAW_POST_COLUMNS = ["ticker", "day", "post_id", "ts", "content", "fetched_at"]


def check_range(start: str, end: str) -> None:
    """Reject a time range whose start is after its end."""
    if dt.date.fromisoformat(start) > dt.date.fromisoformat(end):
        raise ValueError(f"start {start} is after end {end}")


def searched_submissions(submissions: DataFrame, communities: DataFrame,
                         start: str, end: str) -> DataFrame:
    """Submissions a keyword search of the listed communities would return.

    Keeps start 00:00:00 <= created_utc <= end 00:00:00 (UTC) from the
    communities marked as searched (exact-case names).
    """
    check_range(start, end)
    searched = bounded_broadcast(
        communities.where(F.col("searched")).select(F.col("community").alias("subreddit")))
    in_range = F.col("created_utc").between(day_start_epoch(start), day_start_epoch(end))
    return submissions.where(in_range).join(searched, "subreddit", "left_semi")


def latest_fetch(submissions: DataFrame) -> DataFrame:
    """One row per submission_id: the latest fetch (ties: the longer body).

    A max over a struct ordered by (fetched_at, body length, ...) is a single
    aggregation on the id.  Its partitions are dealt by number: what follows,
    matching and cleaning long texts, takes far longer than their size in bytes
    suggests, and partitions merged by size would leave it to a few tasks.
    """
    partitions = int(submissions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cols = [c for c in submissions.columns if c not in ("submission_id", "fetched_at")]
    best = F.max(F.struct(
        F.col("fetched_at").alias("_f"),
        F.coalesce(F.length("selftext"), F.lit(-1)).alias("_len"),
        *[F.col(c) for c in cols],
        F.col("fetched_at"))).alias("_b")
    return (submissions.repartition(partitions, "submission_id").groupBy("submission_id").agg(best)
            .select("submission_id", *[F.col(f"_b.{c}").alias(c) for c in cols],
                    F.col("_b.fetched_at").alias("fetched_at")))


def matched_submissions(submissions: DataFrame, communities: DataFrame,
                        watchlist: DataFrame, start: str = "2023-01-01",
                        end: str = "2024-12-31") -> DataFrame:
    """Kept submissions, one row each, with the array of mentioned tickers.

    Text is title + ' ' + body (null as ''); a ticker is mentioned when it or
    its brand occurs in the text ignoring case, or as a '$' cashtag (which
    the substring rule already covers).  Submissions without a mention are
    dropped.
    """
    kept = latest_fetch(searched_submissions(submissions, communities, start, end))
    text = F.concat_ws(" ", F.col("title"), F.coalesce(F.col("selftext"), F.lit("")))
    matcher = substring_matcher_column(watchlist)
    return (kept.withColumn("tickers", matcher(text))
            .where(F.size("tickers") > 0)
            .select("submission_id", "tickers",
                    epoch_date(F.col("created_utc")).alias("date"),
                    epoch_time(F.col("created_utc")).alias("time"),
                    "subreddit", "title", F.col("selftext").alias("text"), "fetched_at"))


def explode_tickers(df: DataFrame, watchlist: DataFrame | None = None) -> DataFrame:
    """One row per element of ``tickers``, optionally with the company name."""
    cols = [c for c in df.columns if c != "tickers"]
    out = df.select(*cols, F.explode("tickers").alias("ticker"))
    if watchlist is not None:
        names = bounded_broadcast(watchlist.select("ticker", "company_name"))
        out = out.join(names, "ticker", "inner")
    return out


def forum_mentions(submissions: DataFrame, communities: DataFrame, watchlist: DataFrame,
                   start: str = "2023-01-01", end: str = "2024-12-31") -> DataFrame:
    """One mention record per (submission, mentioned watchlist ticker)."""
    matched = matched_submissions(submissions, communities, watchlist, start, end)
    return explode_tickers(matched, watchlist).select(*MENTION_COLUMNS, "fetched_at")


def searched_posts(posts: DataFrame, lang: str | None = "en") -> DataFrame:
    """Search results that match their language and searched day."""
    cond = iso_day(F.col("date")) == F.col("search_day")
    if lang is not None:
        cond = cond & (F.col("lang") == F.lit(lang))
    return posts.where(cond)


def microblog_posts(posts: DataFrame, lang: str | None = "en") -> DataFrame:
    """Collected microblog posts, exact repeats removed.

    Within a (ticker, day), rows with equal content and equal date text are
    one post: the earliest fetch, then the smallest post_id.  The key
    includes the content, so a hot ticker does not skew the aggregation.
    """
    kept = searched_posts(posts, lang)
    first = F.min(F.struct("fetched_at", "post_id")).alias("_first")
    agg = (kept.groupBy("search_ticker", "search_day", "content", "date").agg(first))
    return agg.select(
        F.col("search_ticker").alias("ticker"), F.col("search_day").alias("day"),
        F.col("_first.post_id").alias("post_id"), iso_instant(F.col("date")).alias("ts"),
        "content", F.col("_first.fetched_at").alias("fetched_at"))


def cap_per_day(posts: DataFrame, n: int | None) -> DataFrame:
    """At most n posts per (ticker, day), newest first, with their rank.

    ``n`` of 0 or None means no cap.  The rank filter lets Spark cut each
    group to n rows before and after the shuffle (a window group limit).
    """
    w = Window.partitionBy("ticker", "day").orderBy(
        F.col("ts").desc(), F.col("post_id").asc(), F.col("content").asc())
    ranked = posts.withColumn("rank", F.row_number().over(w))
    if n:
        ranked = ranked.where(F.col("rank") <= n)
    return ranked.select("ticker", "day", "rank", "post_id", "ts", "content")


def cap_total(posts: DataFrame, n: int | None) -> DataFrame:
    """The first n posts per ticker: earliest days first, newest within a day."""
    w = Window.partitionBy("ticker").orderBy(
        F.col("day").asc(), F.col("ts").desc(), F.col("post_id").asc(), F.col("content").asc())
    ranked = posts.withColumn("pos", F.row_number().over(w))
    if n:
        ranked = ranked.where(F.col("pos") <= n)
    return ranked.select("ticker", "pos", "day", "post_id", "ts", "content")


def posts_per_day(posts: DataFrame, start: str, end: str) -> DataFrame:
    """Posts per ticker and calendar day over a range, with zero days filled.

    Counts are aggregated first and joined to the days, which are generated
    once per ticker.
    """
    counts = (posts.where(F.col("day").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
              .groupBy("ticker", "day").agg(F.count("*").alias("posts")))
    tickers = posts.select("ticker").distinct()
    days = F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))
    full = tickers.select("ticker", F.explode(days).alias("day"))
    return full.join(counts, ["ticker", "day"], "left").select(
        "ticker", "day", F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts"))


def posts_per_community(mentions: DataFrame, communities: DataFrame) -> DataFrame:
    """Mention records and distinct submissions per searched community."""
    searched = communities.where(F.col("searched")).select(F.col("community").alias("subreddit"))
    counts = mentions.groupBy("subreddit").agg(
        F.count("*").alias("mentions"),
        F.count_distinct("submission_id").alias("submissions"))
    return (searched.join(counts, "subreddit", "left")
            .select("subreddit", F.coalesce("mentions", F.lit(0)).alias("mentions"),
                    F.coalesce("submissions", F.lit(0)).alias("submissions")))


def mention_volume(forum: DataFrame, microblog: DataFrame) -> DataFrame:
    """Daily volume per ticker from forum mention records and microblog posts."""
    f = forum.groupBy("ticker", F.col("date").alias("day")).agg(F.count("*").alias("forum"))
    m = microblog.groupBy("ticker", "day").agg(F.count("*").alias("microblog"))
    both = f.join(m, ["ticker", "day"], "full")
    return both.select(
        "ticker", "day",
        F.coalesce("forum", F.lit(0)).alias("forum"),
        F.coalesce("microblog", F.lit(0)).alias("microblog"),
        (F.coalesce("forum", F.lit(0)) + F.coalesce("microblog", F.lit(0))).alias("total"))

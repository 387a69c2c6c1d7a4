"""Bars and sentiment as they were known at earlier moments.

Stored rows are versions: a bar holds until a later scrape restates its day, a
post until it is fetched again.  Each version gets the time span in which it
was the newest one, and each moment takes the versions whose span it lies in.
The moments are those of a ticker's price scrapes, so what is known at them is
keyed by (ticker, as_of).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from . import collect, posts, prices

KEY = ("ticker", "as_of")


def scrape_moments(raw: DataFrame) -> DataFrame:
    """Each ticker with the times of its scrapes, ascending: ticker and moments."""
    return raw.where("ticker is not null and scraped_at is not null").groupBy("ticker").agg(F.array_sort(F.collect_set("scraped_at")).alias("moments"))


def with_span(versions: DataFrame, key: list[str], at: str) -> DataFrame:
    """Versions with ``until``: when the next version of the same key came, null for the last."""
    return versions.withColumn("until", F.lead(at).over(Window.partitionBy(*key).orderBy(at)))


def known_bars(raw: DataFrame, moments: DataFrame) -> DataFrame:
    """Processed bars with indicators by (ticker, as_of, date), from the scrapes up to each moment."""
    versions = with_span(prices.latest_bars(prices.valid_bars(raw), ("ticker", "date", "scraped_at")), ["ticker", "date"], "scraped_at")
    known = versions.join(moments.select("ticker", F.explode("moments").alias("as_of")), "ticker").where(
        "scraped_at <= as_of and (until is null or as_of < until)")
    return prices.add_indicators(known.drop("scraped_at", "until"), list(KEY))


def post_versions(submissions: DataFrame, communities: DataFrame, watchlist: DataFrame, microblog: DataFrame, start: str, end: str) -> DataFrame:
    """All clean forms that posts ever had, with the span (since, until) of each.

    A fetch that leaves too few words or no ticker ends the form before it.
    """
    searched = collect.searched_submissions(submissions, communities, start, end)
    # a name of its own for each fetch, so that fetches don't replace each other
    name = F.concat_ws("@", "submission_id", F.unix_micros("fetched_at")).alias("submission_id")
    spans = with_span(searched.select("submission_id", "fetched_at").distinct(), ["submission_id"], "fetched_at").select(name.alias("post_id"), "until")
    fetches = searched.select(name, *[c for c in searched.columns if c != "submission_id"])
    forum = posts.forum_posts(collect.matched_submissions(fetches, communities, watchlist, start, end), ("fetched_at",))
    forum = posts.min_words(forum).join(spans, "post_id").select("tickers", "date", "content", F.col("fetched_at").alias("since"), "until")

    # a post id found on several days counts at the earliest one known
    micro = posts.min_words(posts.microblog_posts(collect.microblog_posts(microblog), ("fetched_at",)))
    key = ["post_id", "tickers"]
    best = F.min(F.struct("date", "content")).over(Window.partitionBy(*key).orderBy("fetched_at"))
    forms = with_span(micro.select(*key, "fetched_at", best.alias("form")).distinct(), key, "fetched_at")
    return forum.unionByName(forms.select("tickers", "form.date", "form.content", F.col("fetched_at").alias("since"), "until"))


def fan_out(scored: DataFrame, moments: DataFrame) -> DataFrame:
    """Sums of scores by ticker, day, and the numbers of the moments at which a form counts.

    A form counts from the ticker's moment number ``first`` to before ``end``.
    Most posts of a day arrive between the same two moments, so the sums are few.
    """
    earlier = lambda time: F.size(F.filter("moments", lambda m: m < time))
    rows = scored.select(F.explode("tickers").alias("ticker"), "date", "since", "until", "compound").join(moments, "ticker")
    spans = rows.select("ticker", "date", "compound", earlier(F.col("since")).alias("first"),
                        F.when(F.col("until").isNull(), F.size("moments")).otherwise(earlier(F.col("until"))).alias("end"))
    return spans.where("first < end").groupBy("ticker", "date", "first", "end").agg(F.sum("compound").alias("total"), F.count("*").alias("posts"))


def known_sentiment(sums: DataFrame, moments: DataFrame) -> DataFrame:
    """Daily mean sentiment by (ticker, as_of, date)."""
    at = sums.join(moments, "ticker").select("ticker", "date", "total", "posts", F.explode(F.slice("moments", F.col("first") + 1, F.col("end") - F.col("first"))).alias("as_of"))
    return at.groupBy(*KEY, "date").agg((F.sum("total") / F.sum("posts")).alias("sentiment"))

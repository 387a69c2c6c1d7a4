"""Watchlist mentions in post text.

Two modes:

* ``substring``: a ticker is mentioned when the ticker or its brand occurs
  anywhere in the text, case-insensitively (short tickers match inside
  words), or as a '$' cashtag.  Matching thousands of names against long
  bodies is a multi-pattern search, done with one Aho-Corasick automaton per
  Python worker over Arrow batches: the cost is linear in the text length,
  not in the watchlist size.
* ``token``: a ticker is mentioned when a token equals the ticker or
  '$'+ticker (case-sensitive), or equals its brand case-insensitively.  This
  is an equi-join of exploded tokens to a pattern table.
"""

from __future__ import annotations

import hashlib
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import bounded_broadcast, collect_bounded

# Largest watchlist shipped to tasks for substring matching.
MAX_WATCHLIST_PATTERNS = 500_000
TEXTS_AT_ONCE = 200

_AUTOMATA: dict[str, object] = {}

# Task-side helpers travel with the function by value, so workers need no
# installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _build_matcher(patterns: list[tuple[str, str]]):
    """An automaton from lower-case pattern to the tickers it names."""
    by_pattern: dict[str, set[str]] = {}
    for pattern, ticker in patterns:
        if pattern:
            by_pattern.setdefault(pattern, set()).add(ticker)
    try:
        import ahocorasick
    except ImportError:
        return ("scan", by_pattern)
    automaton = ahocorasick.Automaton()
    for pattern, tickers in by_pattern.items():
        automaton.add_word(pattern, tuple(sorted(tickers)))
    automaton.make_automaton()
    return ("automaton", automaton)


def _matcher(key: str, patterns: list[tuple[str, str]]):
    m = _AUTOMATA.get(key)
    if m is None:
        m = _build_matcher(patterns)
        _AUTOMATA.clear()
        _AUTOMATA[key] = m
    return m


def match_substrings(text: str | None, matcher) -> list[str]:
    """Sorted distinct tickers whose patterns occur in ``text`` (lower-cased)."""
    if not text:
        return []
    low = text.lower()
    found: set[str] = set()
    kind, impl = matcher
    if kind == "automaton":
        for _, tickers in impl.iter(low):
            found.update(tickers)
    else:
        for pattern, tickers in impl.items():
            if pattern in low:
                found.update(tickers)
    return sorted(found)


def match_texts(texts: pa.Array, matcher) -> pa.Array:
    """The mentioned tickers of each text.

    A long text names hundreds of tickers, so only few texts at a time are held as Python objects.
    """
    parts = [pa.array([match_substrings(t, matcher) for t in texts.slice(at, TEXTS_AT_ONCE).to_pylist()], pa.list_(pa.string()))
             for at in range(0, len(texts), TEXTS_AT_ONCE)]
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.string()))


def substring_matcher_column(watchlist: DataFrame):
    """A function Column -> Column giving the mentioned tickers of a text.

    The watchlist is a fixed dimension table; it is collected once (with a
    size check) and shipped to the workers inside the function closure.
    """
    rows = collect_bounded(watchlist.select("ticker", "company_name"),
                           MAX_WATCHLIST_PATTERNS, "watchlist")
    patterns = []
    for r in rows:
        if r["ticker"]:
            patterns.append((r["ticker"].lower(), r["ticker"]))
            if r["company_name"]:
                patterns.append((r["company_name"].lower(), r["ticker"]))
    patterns.sort()
    key = hashlib.sha1(repr(patterns).encode()).hexdigest()

    @F.arrow_udf(T.ArrayType(T.StringType()))
    def mentioned(texts: pa.Array) -> pa.Array:
        return match_texts(texts, _matcher(key, patterns))

    # or else a filter on the tickers would match every text a second time
    return mentioned.asNondeterministic()


def explode_mentions(posts: DataFrame, text: Column, watchlist: DataFrame,
                     ticker_col: str = "ticker") -> DataFrame:
    """One row per (post, mentioned ticker), with the ticker's company name.

    Posts without a mention give no row.  The mention array is computed once
    per post before it fans out to tickers.
    """
    matcher = substring_matcher_column(watchlist)
    names = bounded_broadcast(watchlist.select(
        F.col("ticker").alias(ticker_col), F.col("company_name")))
    with_tickers = posts.withColumn("_tickers", matcher(text))
    exploded = with_tickers.select(*posts.columns,
                                   F.explode("_tickers").alias(ticker_col))
    return exploded.join(names, ticker_col, "inner")


TOKEN_SPLIT = r"[^A-Za-z0-9$]+"


def token_mentions(posts: DataFrame, watchlist: DataFrame,
                   id_col: str = "post_id", text_col: str = "content") -> DataFrame:
    """(post, ticker, count) of whole-token mentions.

    A token counts for a ticker when it equals the ticker or '$'+ticker
    exactly, or equals the ticker's brand ignoring case (every ticker sharing
    the brand).  Tokens are matched by an equi-join to a pattern table built
    from the watchlist, so no post is compared with every watchlist entry.
    """
    wl = watchlist.select("ticker", "company_name")
    exact = (wl.select(F.col("ticker").alias("pattern"), "ticker")
             .unionByName(wl.select(F.concat(F.lit("$"), "ticker").alias("pattern"), "ticker")))
    brand = wl.select(F.lower("company_name").alias("pattern"), "ticker")
    patterns = (exact.withColumn("ci", F.lit(False))
                .unionByName(brand.withColumn("ci", F.lit(True)))
                .where(F.col("pattern").isNotNull() & (F.col("pattern") != "")))
    patterns = bounded_broadcast(patterns)
    toks = posts.select(
        id_col,
        F.posexplode(F.filter(F.split(F.col(text_col), TOKEN_SPLIT),
                              lambda t: F.length(t) > 0)).alias("pos", "token"))
    toks = toks.select(id_col, "pos", "token", F.lower("token").alias("token_lc"))
    # Two equi-joins (exact and case-folded) keep both on hash keys.
    exact_hits = toks.join(patterns.where(~F.col("ci")),
                           toks["token"] == patterns["pattern"], "inner")
    brand_hits = toks.join(patterns.where(F.col("ci")),
                           toks["token_lc"] == patterns["pattern"], "inner")
    hits = exact_hits.select(id_col, "pos", "ticker").unionByName(
        brand_hits.select(id_col, "pos", "ticker"))
    # A token occurrence counts once per ticker even if it matches twice.
    return (hits.groupBy(id_col, "ticker")
            .agg(F.count_distinct("pos").cast("int").alias("count")))

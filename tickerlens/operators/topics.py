"""Topics: term weights, labels and the topic table.

Topic description uses class-based TF-IDF: for term t and topic c,
``weight = tf(t, c) / words(c) * ln(1 + A / f(t))`` where ``A`` is the mean
number of term occurrences per topic and ``f(t)`` the term's occurrences
over all topics.  It is computed with aggregations and joins on small
per-topic tables; the top terms per topic come from a ranked window that
Spark cuts to the top rows on each side of the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

TERM_PATTERN = r"[\p{L}\p{N}]{2,}"
BETWEEN_TERMS = r"[^\p{L}\p{N}]+"
OUTLIER = -1
NO_TOPIC = "No topic"


def terms(text: Column) -> Column:
    """Maximal runs of letters or digits of 2+ characters ('$vltr' gives 'vltr')."""
    # splitting reads a text once; extracting matches copies the whole text for each
    return F.filter(F.split(F.coalesce(text, F.lit("")), BETWEEN_TERMS), lambda t: F.length(t) > 1)


def stand_in_topic(text: Column) -> Column:
    """A deterministic topic id -1..3 from the token count of a text."""
    from ..functions.text import word_count
    return (F.pmod(word_count(text), F.lit(5)) - 1).cast("int")


def term_weights(docs: DataFrame, topic_col: str = "topic", text_col: str = "text",
                 top_n: int | None = 10) -> DataFrame:
    """(topic, rank, term, weight): the best ``top_n`` terms per topic.

    Ties in weight are broken by term ascending.
    """
    tf = (docs.select(F.col(topic_col).alias("topic"), F.explode(terms(F.col(text_col))).alias("term"))
          .groupBy("topic", "term").agg(F.count("*").alias("tf")))
    words = tf.groupBy("topic").agg(F.sum("tf").alias("words"))
    # One row per topic: tiny, so the mean over all topics is a global window.
    words = words.withColumn("avg_words", F.avg("words").over(Window.partitionBy()))
    freq = tf.groupBy("term").agg(F.sum("tf").alias("f"))
    joined = tf.join(F.broadcast(words), "topic").join(freq, "term")
    weight = F.col("tf") / F.col("words") * F.log(1 + F.col("avg_words") / F.col("f"))
    scored = joined.select("topic", "term", weight.alias("weight"))
    w = Window.partitionBy("topic").orderBy(F.col("weight").desc(), F.col("term").asc())
    ranked = scored.withColumn("rank", F.row_number().over(w).cast("int"))
    if top_n:
        ranked = ranked.where(F.col("rank") <= top_n)
    return ranked.select("topic", "rank", "term", "weight")


def topic_trends(docs: DataFrame, top_n: int = 5) -> DataFrame:
    """Each topic's posts, share and leading terms by month, from date, topic and text.

    A term's weight is its share of the topic's terms in that month times
    ln(1 + A / f), with f and A as above, over all months.
    """
    dated = docs.withColumn("month", F.trunc("date", "month").cast("date"))
    posts = dated.groupBy("month", "topic").agg(F.count("*").alias("posts"))
    posts = posts.withColumn("share", F.col("posts") / F.sum("posts").over(Window.partitionBy("month")))
    tf = dated.select("month", "topic", F.explode(terms(F.col("text"))).alias("term")).groupBy("month", "topic", "term").agg(F.count("*").alias("tf"))
    freq = tf.groupBy("term").agg(F.sum("tf").alias("f"))
    cells = tf.groupBy("month", "topic").agg(F.sum("tf").alias("n"))
    average = cells.groupBy("topic").agg(F.sum("n").alias("n")).agg(F.avg("n").alias("average"))
    weight = F.col("tf") / F.col("n") * F.log(1 + F.col("average") / F.col("f"))
    scored = tf.join(freq, "term").join(cells, ["month", "topic"]).join(F.broadcast(average)).select("month", "topic", "term", weight.alias("weight"))
    rank = F.row_number().over(Window.partitionBy("month", "topic").orderBy(F.desc("weight"), "term"))
    best = (scored.withColumn("rank", rank).where(F.col("rank") <= top_n).groupBy("month", "topic")
            .agg(F.sort_array(F.collect_list(F.struct("rank", "term"))).alias("best")))
    leading = F.coalesce(F.transform("best", lambda t: t["term"]), F.array().cast("array<string>"))
    return posts.join(best, ["month", "topic"], "left").select("month", "topic", "posts", "share", leading.alias("top_terms"))


def stopword_tokens(content: Column, stopwords: list[str] | None = None) -> Column:
    """Lower-case tokens of a text without the general stopwords, order and repeats kept."""
    from ..functions.text import ENGLISH_STOPWORDS, MARKET_STOPWORDS, tokens
    stop = stopwords if stopwords is not None else ENGLISH_STOPWORDS + MARKET_STOPWORDS
    # A literal IN list becomes a hash-set lookup per token.
    return F.filter(tokens(F.lower(content)), lambda t: ~t.isin(sorted(set(stop))))


def post_topic_rows(corpus: DataFrame, key: list[str], with_text: bool = True) -> DataFrame:
    """Fan a post corpus (one row per post, ``tickers`` array) out to rows with topic text.

    The general stopword filter runs once per post; each (post, ticker) row
    then only removes its own ticker token (``array_remove``, no lambda).
    Adds ``removed`` (own-ticker tokens dropped), the stand-in ``topic`` and,
    when asked, ``text``.
    """
    base = corpus.withColumn("_toks", stopword_tokens(F.col("content")))
    rest = [c for c in base.columns if c not in ("tickers", *key)]
    rows = base.select(*key, F.explode("tickers").alias("ticker"), *rest)
    own = F.lower(F.col("ticker"))
    kept = F.array_remove(F.col("_toks"), own)
    removed = (F.size("_toks") - F.size(kept)).cast("int")
    rows = rows.withColumn("removed", removed)
    n_tokens = F.size("_toks") - F.col("removed")
    rows = rows.withColumn("topic", (F.pmod(n_tokens, F.lit(5)) - 1).cast("int"))
    if with_text:
        rows = rows.withColumn("text", F.array_join(
            F.when(F.col("removed") > 0, kept).otherwise(F.col("_toks")), " "))
    # The token array is per post; it must not travel with every ticker row.
    return rows.drop("_toks")


def topic_row_counts(corpus: DataFrame, key: list[str], with_text: bool = False) -> DataFrame:
    """The rows of :func:`post_topic_rows`, those that don't differ within a post counted as one.

    Only a ticker that is among a post's tokens changes the topic text, so it
    gets a row of its own; all others share one without a ticker.  ``rows`` is
    the number of tickers that a row stands for.
    """
    base = corpus.withColumn("_toks", stopword_tokens(F.col("content")))
    lowered = F.split(F.lower(F.array_join("tickers", " ")), " ")
    base = base.withColumn("_named", F.array_intersect(lowered, "_toks")).withColumn("_n", F.size("_toks"))

    def row(ticker: Column, kept: Column, n: Column) -> Column:
        parts = [ticker.alias("ticker"), (F.col("_n") - F.size(kept)).alias("removed"), n.alias("rows")]
        return F.struct(*parts, F.array_join(kept, " ").alias("text")) if with_text else F.struct(*parts)

    unnamed = row(F.lit(None).cast("string"), F.col("_toks"), F.size("tickers") - F.size("_named"))
    named = F.transform("_named", lambda t: row(t, F.array_remove("_toks", t), F.lit(1)))
    rest = [c for c in corpus.columns if c not in ("tickers", "content", *key)]
    rows = base.select(*key, *rest, "_n", F.concat(F.array(unnamed), named).alias("_rows")).select(*key, *rest, "_n", F.inline("_rows")).where("rows > 0")
    return rows.withColumn("topic", (F.pmod(F.col("_n") - F.col("removed"), F.lit(5)) - 1).cast("int")).drop("_n")


def fanned_term_weights(corpus: DataFrame, rows: DataFrame, key: list[str],
                        top_n: int | None = 10) -> DataFrame:
    """Class-based term weights of fanned-out rows, each counted for all tickers it stands for.

    ``rows`` come from :func:`post_topic_rows` or :func:`topic_row_counts`.
    With a text they are counted where they are, so that only the counts of
    terms are shuffled; rows without one are joined to their post first.
    """
    if "text" not in rows.columns:
        toks = corpus.select(*key, stopword_tokens(F.col("content")).alias("_toks"))
        kept = F.coalesce(F.array_remove("_toks", F.lower("ticker")), "_toks")
        rows = rows.join(toks, key).withColumn("text", F.array_join(kept, " "))
    n = F.col("rows") if "rows" in rows.columns else F.lit(1)
    tf = (rows.select("topic", n.alias("n"), F.explode(terms(F.col("text"))).alias("term"))
          .groupBy("topic", "term").agg(F.sum("n").alias("tf")))
    # a row per topic and term, read in several branches
    return weights_from_tf(cut_lineage(tf, "topic-terms"), top_n)


def weights_from_tf(tf: DataFrame, top_n: int | None = 10) -> DataFrame:
    """(topic, rank, term, weight) from (topic, term, tf) counts."""
    words = tf.groupBy("topic").agg(F.sum("tf").alias("words"))
    # One row per topic (the topic count is capped): a global window and a
    # broadcast are safe here.
    words = words.withColumn("avg_words", F.avg("words").over(Window.partitionBy()))
    freq = tf.groupBy("term").agg(F.sum("tf").alias("f"))
    joined = tf.join(F.broadcast(words), "topic").join(freq, "term")
    weight = F.col("tf") / F.col("words") * F.log(1 + F.col("avg_words") / F.col("f"))
    scored = joined.select("topic", "term", weight.alias("weight"))
    w = Window.partitionBy("topic").orderBy(F.col("weight").desc(), F.col("term").asc())
    ranked = scored.withColumn("rank", F.row_number().over(w).cast("int"))
    if top_n:
        ranked = ranked.where(F.col("rank") <= top_n)
    return ranked.select("topic", "rank", "term", "weight")


def fanned_representatives(rows: DataFrame, weights: DataFrame, key: list[str], n: int = 3) -> DataFrame:
    """Three typical posts per topic, each with the text of its first row there.

    Typicality is the summed weight of a text's distinct terms among the
    topic's listed terms.  ``rows`` have a text; they are scored where they
    are, and only keys and scores are shuffled.
    """
    # at most ten terms for each topic
    listed = weights.groupBy("topic").agg(F.map_from_entries(F.collect_list(F.struct("term", "weight"))).alias("_listed"))
    hits = F.array_intersect(terms(F.col("text")), F.map_keys("_listed"))
    score = F.aggregate(F.array_sort(hits), F.lit(0.0), lambda total, term: total + F.element_at("_listed", term))
    scored = (rows.join(F.broadcast(listed), "topic", "left")
              .select(*key, "topic", F.struct("ticker", F.coalesce(score, F.lit(0.0)).alias("score")).alias("_row"))
              .groupBy(*key, "topic").agg(F.min("_row").alias("_row")).select(*key, "topic", "_row.ticker", "_row.score"))
    w = Window.partitionBy("topic").orderBy(F.col("score").desc(), *[F.col(k) for k in key])
    best = scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n).withColumnRenamed("ticker", "_first")
    # At most n rows per topic, and topics are capped: safe to broadcast.
    return (rows.select(*key, "ticker", "topic", "text").join(F.broadcast(best), [*key, "topic"])
            .where(F.col("ticker").eqNullSafe(F.col("_first")))
            .select("topic", "rank", *key, "ticker", "text", "score"))


def top_words(weights: DataFrame, n: int = 5) -> DataFrame:
    """Each topic's n best terms joined by ', '; the outlier topic is 'No topic'."""
    best = (weights.where(F.col("rank") <= n).groupBy("topic")
            .agg(F.sort_array(F.collect_list(F.struct("rank", "term"))).alias("_t")))
    label = F.array_join(F.transform("_t", lambda x: x["term"]), ", ")
    return best.select("topic", F.when(F.col("topic") == OUTLIER, F.lit(NO_TOPIC))
                       .otherwise(label).alias("top_words"))


def representative_docs(docs: DataFrame, weights: DataFrame, key: list[str],
                        topic_col: str = "topic", text_col: str = "text",
                        n: int = 3) -> DataFrame:
    """The n posts per topic most typical of it.

    A post's typicality is the summed weight of its distinct terms among its
    topic's listed terms.  The term table is small (topics x top terms), so it
    is broadcast; the per-topic top-n is a ranked window cut on both sides
    of the shuffle, so a large topic never reaches one task whole.
    """
    exploded = docs.select(*key, F.col(topic_col).alias("topic"), F.col(text_col).alias("_text"),
                           F.explode(F.array_distinct(terms(F.col(text_col)))).alias("term"))
    hits = exploded.join(F.broadcast(weights.select("topic", "term", "weight")),
                         ["topic", "term"], "inner")
    score = hits.groupBy(*key).agg(F.sum("weight").alias("score"))
    base = docs.select(*key, F.col(topic_col).alias("topic"), F.col(text_col).alias("_text"))
    scored = base.join(score, key, "left").fillna(0.0, ["score"])
    w = Window.partitionBy("topic").orderBy(F.col("score").desc(), *[F.col(k) for k in key])
    return (scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("topic", "rank", *key, F.col("_text").alias(text_col), "score"))


def topic_info(docs: DataFrame, weights: DataFrame, reps: DataFrame,
               topic_col: str = "topic", text_col: str = "text") -> DataFrame:
    """The topic dimension: count, name, representation, representative posts, top words.

    A row of ``docs`` with a number of ``rows`` counts as that many.
    """
    counts = docs.groupBy(F.col(topic_col).alias("topic")).agg(
        (F.sum("rows") if "rows" in docs.columns else F.count("*")).alias("count"))
    rep_terms = weights.groupBy("topic").agg(
        F.sort_array(F.collect_list(F.struct("rank", "term"))).alias("_t"))
    representation = F.transform("_t", lambda x: x["term"])
    names = rep_terms.select(
        "topic", representation.alias("representation"),
        F.concat_ws("_", F.col("topic").cast("string"),
                    F.array_join(F.slice(representation, 1, 4), "_")).alias("name"))
    docs3 = reps.groupBy("topic").agg(
        F.sort_array(F.collect_list(F.struct("rank", text_col))).alias("_d"))
    docs3 = docs3.select("topic", F.transform("_d", lambda x: x[text_col]).alias("representative_docs"))
    return (counts.join(names, "topic", "left").join(docs3, "topic", "left")
            .join(top_words(weights), "topic", "left")
            .select("topic", "count",
                    F.coalesce("name", F.col("topic").cast("string")).alias("name"),
                    F.coalesce("representation", F.array().cast("array<string>")).alias("representation"),
                    F.coalesce("representative_docs", F.array().cast("array<string>")).alias("representative_docs"),
                    F.coalesce("top_words", F.when(F.col("topic") == OUTLIER, F.lit(NO_TOPIC))
                               .otherwise(F.lit(""))).alias("top_words")))

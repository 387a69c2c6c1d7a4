"""Lexicon sentiment per post, and the reports built on it.

The scorer is a rule-based valence model driven by the ``lexicon`` table:
word valences, boosters (an intensity shift) and negators (a factor).  For
each token, in order:

* a token of kind ``valence`` scores its valence v, every other token 0;
* an all-caps token (2+ letters) in text that also has lower-case letters
  gains 0.733 in magnitude;
* each booster 1, 2 or 3 tokens before adds its valence times sign(v),
  damped by 1, 0.95 and 0.9;
* each negator among those three tokens multiplies v by its factor;
* with a 'but' in the text, scores before the first 'but' are halved and
  those after it multiplied by 1.5.

compound = s / sqrt(s^2 + 15) for the sum s; the positive, negative and
neutral shares come from sum(v+1) over v>0, sum(1-v) over v<0 and the count
of zeros.

Scoring is a per-row expression over the token array with the lexicon as a
map literal: no explode, no shuffle, and it runs unchanged on a stream.  A
lexicon too large to inline is handled by :func:`score_by_join`, which
explodes tokens and joins the lexicon instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import tokens
from ..session import collect_bounded

CAPS_BOOST = 0.733
BOOSTER_DAMPING = (1.0, 0.95, 0.9)
BUT_BEFORE, BUT_AFTER = 0.5, 1.5
COMPOUND_ALPHA = 15.0
POLARITY_THRESHOLD = 0.05
SCORE_COLUMNS = ["compound", "positive", "negative", "neutral", "polarity"]
# Largest lexicon inlined into the scoring expression.
MAX_INLINE_LEXICON = 50_000
# Valences of learned words lie between this and its negative.
STRONGEST = 4.0
# Standard errors by which a word's share of posts of one tone must exceed the bar (99% confidence).
SURE = 2.58


def polarity_label(compound: Column) -> Column:
    """'positive' at >= 0.05, 'negative' at <= -0.05, else 'neutral'."""
    return (F.when(compound >= POLARITY_THRESHOLD, "positive")
            .when(compound <= -POLARITY_THRESHOLD, "negative")
            .otherwise("neutral"))


def lexicon_map(lexicon: DataFrame) -> Callable[[Column], Column]:
    """A lookup of tokens, in any case, in the lexicon: (kind, valence), null for others.

    Few tokens are in the lexicon, and a map is searched from end to end; a
    literal IN list, which is a hash set, tells which tokens are worth that.
    """
    rows = collect_bounded(lexicon.select("token", "kind", "valence"),
                           MAX_INLINE_LEXICON, "lexicon")
    rows = sorted(rows, key=lambda r: r["token"])
    keys = F.array(*[F.lit(r["token"].lower()) for r in rows])
    vals = F.array(*[F.struct(F.lit(r["kind"]).alias("kind"),
                              F.lit(float(r["valence"])).alias("valence")) for r in rows])
    entries, known = F.map_from_arrays(keys, vals), [r["token"].lower() for r in rows]
    return lambda token: F.when(F.lower(token).isin(known), F.try_element_at(entries, F.lower(token)))


def _token_scores(info: Column, has_lower: Column) -> Column:
    """Per-token scores before the 'but' weighting, from (t, k, v) structs."""

    def score(x: Column, i: Column) -> Column:
        is_val = x["k"] == "valence"
        base = F.when(is_val, x["v"]).otherwise(F.lit(0.0))
        caps = (is_val & has_lower & (F.length(x["t"]) >= 2)
                & (x["t"] == F.upper(x["t"])) & (x["t"] != F.lower(x["t"])))
        v = F.when(caps, F.when(base > 0, base + CAPS_BOOST).otherwise(base - CAPS_BOOST)
                   ).otherwise(base)
        sign = F.signum(v)
        boost = F.lit(0.0)
        factor = F.lit(1.0)
        for d, damp in enumerate(BOOSTER_DAMPING, start=1):
            prev = F.get(info, i - d)
            kind = F.coalesce(prev["k"], F.lit(""))
            boost = boost + F.when(kind == "booster", prev["v"] * damp).otherwise(0.0)
            factor = factor * F.when(kind == "negator", prev["v"]).otherwise(1.0)
        return F.when(is_val, (v + boost * sign) * factor).otherwise(F.lit(0.0))

    return F.transform(info, score)


def with_scores(df: DataFrame, text_col: str, lex: Callable[[Column], Column], out: str = "_s") -> DataFrame:
    """Append a struct column of scores, built in stages.

    Each stage is its own projection, so the lexicon map and the token
    arrays appear once in the plan instead of being re-expanded inside
    every lambda that reads them.
    """
    text = F.col(text_col)
    staged = df.withColumn("_tok", tokens(text)).withColumn(
        "_hl", F.coalesce(text.rlike("[a-z]"), F.lit(False)))
    staged = staged.withColumn("_hit", F.transform(
        "_tok", lambda t: F.struct(t.alias("t"), lex(t).alias("e"))))
    staged = staged.withColumn("_info", F.transform("_hit", lambda h: F.struct(
        h["t"].alias("t"), F.coalesce(h["e"]["kind"], F.lit("")).alias("k"),
        F.coalesce(h["e"]["valence"], F.lit(0.0)).alias("v"))))
    staged = staged.withColumn("_but", F.array_position(
        F.transform("_tok", lambda t: F.lower(t)), "but"))
    staged = staged.withColumn("_raw", _token_scores(F.col("_info"), F.col("_hl")))
    but_at = F.col("_but")
    staged = staged.withColumn("_w", F.transform("_raw", lambda s, i: F.when(
        but_at > 0,
        F.when(i + 1 < but_at, s * BUT_BEFORE).when(i + 1 > but_at, s * BUT_AFTER).otherwise(s)
    ).otherwise(s)))
    staged = staged.withColumn(out, _finish(F.col("_w")))
    return staged.drop("_tok", "_hl", "_hit", "_info", "_but", "_raw", "_w")


def _once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with the value computed once however often it is read."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def _finish(weighted: Column) -> Column:
    """The scores of a text from those of its tokens, most of which are 0."""
    def sums(telling: Column) -> Column:
        add = lambda value: F.aggregate(telling, F.lit(0.0), lambda acc, s: acc + value(s))
        return F.struct(add(lambda s: s).alias("total"), add(lambda s: F.when(s > 0, s + 1).otherwise(0.0)).alias("pos"),
                        add(lambda s: F.when(s < 0, 1 - s).otherwise(0.0)).alias("neg"), (F.size(weighted) - F.size(telling)).cast("double").alias("neu"))

    return _once(_once(F.filter(weighted, lambda s: s != 0), sums), _scores)


def _scores(sums: Column) -> Column:
    total, pos, neg, neu = (sums[c] for c in ("total", "pos", "neg", "neu"))
    compound = F.bround(total / F.sqrt(total * total + COMPOUND_ALPHA), 4)
    denom = pos + neg + neu

    def share(x: Column) -> Column:
        return F.when(denom > 0, F.bround(x / denom, 3)).otherwise(F.lit(0.0))

    return F.struct(compound.alias("compound"), share(pos).alias("positive"),
                    share(neg).alias("negative"), share(neu).alias("neutral"),
                    polarity_label(compound).alias("polarity"))


def score_posts(posts: DataFrame, lexicon: DataFrame, text_col: str = "content") -> DataFrame:
    """Posts with the five score columns appended."""
    try:
        lex = lexicon_map(lexicon)
    except ValueError:
        return score_by_join(posts, lexicon, text_col)
    scored = with_scores(posts, text_col, lex)
    return scored.select(*posts.columns, *[F.col(f"_s.{c}").alias(c) for c in SCORE_COLUMNS])


def score_by_join(posts: DataFrame, lexicon: DataFrame, text_col: str = "content") -> DataFrame:
    """The same scores for a lexicon of any size: explode, join, window, regroup.

    Tokens are exploded with their position, the lexicon is joined on the
    lower-case token (a shuffle join when it is large), the three preceding
    tokens come from ``lag`` over the post, and the scores are folded back
    per distinct text, then joined back to the posts on the text.
    """
    keyed = posts.select(F.col(text_col).alias("_row"), F.col(text_col)).distinct()
    toks = keyed.select(
        "_row", F.coalesce(F.col(text_col).rlike("[a-z]"), F.lit(False)).alias("_hl"),
        F.posexplode(tokens(F.col(text_col))).alias("i", "t"))
    lex = lexicon.select(F.lower("token").alias("lt"), F.col("kind").alias("k"),
                         F.col("valence").alias("v"))
    joined = (toks.withColumn("lt", F.lower("t")).join(lex, "lt", "left")
              .withColumn("k", F.coalesce("k", F.lit("")))
              .withColumn("v", F.coalesce("v", F.lit(0.0))))
    w = Window.partitionBy("_row").orderBy("i")
    is_val = F.col("k") == "valence"
    caps = (is_val & F.col("_hl") & (F.length("t") >= 2) & (F.col("t") == F.upper("t"))
            & (F.col("t") != F.lower("t")))
    base = F.when(is_val, F.col("v")).otherwise(0.0)
    v = F.when(caps, F.when(base > 0, base + CAPS_BOOST).otherwise(base - CAPS_BOOST)).otherwise(base)
    boost = F.lit(0.0)
    factor = F.lit(1.0)
    for d, damp in enumerate(BOOSTER_DAMPING, start=1):
        pk = F.coalesce(F.lag("k", d).over(w), F.lit(""))
        pv = F.lag("v", d).over(w)
        boost = boost + F.when(pk == "booster", pv * damp).otherwise(0.0)
        factor = factor * F.when(pk == "negator", pv).otherwise(1.0)
    s = F.when(is_val, (v + boost * F.signum(v)) * factor).otherwise(0.0)
    scored = joined.select("_row", "i", s.alias("s"),
                           F.min(F.when(F.lower("t") == "but", F.col("i"))).over(
                               Window.partitionBy("_row")).alias("_but"))
    weighted = scored.select("_row", "i", F.when(
        F.col("_but").isNotNull(),
        F.when(F.col("i") < F.col("_but"), F.col("s") * BUT_BEFORE)
        .when(F.col("i") > F.col("_but"), F.col("s") * BUT_AFTER).otherwise(F.col("s"))
    ).otherwise(F.col("s")).alias("s"))
    per_post = weighted.groupBy("_row").agg(
        F.sort_array(F.collect_list(F.struct("i", "s"))).alias("_l"))
    finished = per_post.select("_row", _finish(F.transform("_l", lambda x: x["s"])).alias("_s"))
    out = posts.join(finished, posts[text_col].eqNullSafe(finished["_row"]), "left")
    empty = _finish(F.array().cast("array<double>"))
    return out.select(*posts.columns, *[F.coalesce(F.col(f"_s.{c}"), empty[c]).alias(c)
                                        for c in SCORE_COLUMNS])


def learned_words(judged: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Words that the lexicon lacks and that tell a post's tone: token, valence, posts.

    ``judged`` has cleaned content and a label.  A word is good (or bad) if more
    than half of the posts with it are, and more than of all posts; the lower
    end of the Wilson interval has to say so, which rare words can't reach by
    chance.  Its valence is the share of good posts less that of bad ones, on
    the lexicon's scale.  Cashtags are no words.
    """
    tone = lambda label: F.count_if(F.col("label") == label)
    every = judged.agg(tone("positive"), tone("negative"), F.count("*")).first()
    bar = max(0.5, *(n / every[2] for n in every[:2])) if every[2] else 0.5
    seen = judged.select("label", F.explode(F.array_distinct(tokens(F.lower("content")))).alias("token")).where(~F.col("token").contains("$"))
    counts = seen.groupBy("token").agg(tone("positive").alias("good"), tone("negative").alias("bad"), F.count("*").alias("posts"))
    n, share, z2 = F.col("posts"), F.greatest("good", "bad") / F.col("posts"), SURE * SURE
    lowest = (share + z2 / (2 * n) - SURE * F.sqrt(share * (1 - share) / n + z2 / (4 * n * n))) / (1 + z2 / n)
    return (counts.where(lowest > bar).join(lexicon.select(F.lower("token").alias("token")), "token", "left_anti")
            .select("token", (STRONGEST * (F.col("good") - F.col("bad")) / n).alias("valence"), "posts"))


def daily_sentiment(scored: DataFrame, day_col: str = "date") -> DataFrame:
    """Unweighted mean compound and post count per (ticker, day).

    Aggregating before any join to prices means a popular ticker reaches the
    join as one row per day, whatever its post volume.
    """
    return scored.groupBy("ticker", day_col).agg(
        F.avg("compound").alias("sentiment"), F.count("*").alias("posts"))


def scorer_report(judged: DataFrame, scorers: list[str], label_col: str = "label") -> DataFrame:
    """Precision, recall and F1 of each scorer's answers, per label; null where nothing can be divided.

    ``scorers`` names the columns with the answers.
    """
    answers = judged.select(label_col, F.explode(F.array(*[F.struct(F.lit(s).alias("scorer"), F.col(s).alias("answer")) for s in scorers])).alias("a"))
    sides = answers.select("a.scorer", F.explode(F.array(
        F.struct(F.col(label_col).alias("label"), F.lit(1).alias("judged"), F.lit(0).alias("given"), (F.col("a.answer") == F.col(label_col)).cast("int").alias("hit")),
        F.struct(F.col("a.answer").alias("label"), F.lit(0).alias("judged"), F.lit(1).alias("given"), F.lit(0).alias("hit")))).alias("s")).select("scorer", "s.*")
    sums = sides.groupBy("scorer", "label").agg(*[F.sum(c).alias(c) for c in ("judged", "given", "hit")])
    return sums.select("scorer", "label", F.try_divide("hit", "given").alias("precision"), F.try_divide("hit", "judged").alias("recall"),
                       F.try_divide(2 * F.col("hit"), F.col("judged") + F.col("given")).alias("f1"))


def label_shares(scored: DataFrame, label_col: str = "polarity", rows: str = "1") -> DataFrame:
    """Count and share of each label, rank 1 for the largest (ties by label).

    ``rows`` is an expression for the number of posts that a row stands for.
    """
    counts = scored.groupBy(label_col).agg(F.sum(F.expr(rows)).alias("posts"))
    total = F.sum("posts").over(Window.partitionBy())
    w = Window.orderBy(F.col("posts").desc(), F.col(label_col).asc())
    return counts.select(label_col, "posts",
                         F.bround(F.col("posts") / total, 3).alias("share"),
                         F.row_number().over(w).alias("rank"))


def mean_by(scored: DataFrame, key: str, cols: list[str], rows: str = "1") -> DataFrame:
    """Means of score columns per key, rounded half-even to 3 decimals, with counts.

    ``rows`` is an expression for the number of posts that a row stands for.
    """
    n = F.expr(rows)
    return scored.groupBy(key).agg(
        *[F.bround(F.sum(F.col(c) * n) / F.sum(n), 3).alias(c) for c in cols], F.sum(n).alias("posts"))

import math

import pytest
from tickerlens.operators import sentiment

# A small lexicon made up for the tests: word valences, boosters, negators.
LEXICON = [("good", 1.9, "valence"), ("bad", -2.5, "valence"), ("great", 3.1, "valence"),
           ("weak", -1.9, "valence"), ("meh", 0.0, "valence"),
           ("very", 0.293, "booster"), ("barely", -0.293, "booster"),
           ("not", -0.74, "negator"), ("never", -0.74, "negator")]

TEXTS = [
    "good", "very good", "not good", "very not good", "not very good", "barely bad",
    "GOOD product but weak sales", "good but bad but great", "GOOD GREAT", "the BAD news",
    "meh", "MEH day", "never very barely great", "", "x y z", "but good", "good but",
    "Bad bad BAD", "very very very very good",
]


def brute_force(text: str) -> dict:
    """Direct per-token implementation of the scoring rules."""
    lex = {t: (k, v) for t, v, k in LEXICON}
    toks = text.split()
    has_lower = any(ch.islower() for ch in text)
    scores = []
    for i, t in enumerate(toks):
        kind, val = lex.get(t.lower(), ("", 0.0))
        if kind != "valence":
            scores.append(0.0)
            continue
        v = val
        if has_lower and len(t) >= 2 and t == t.upper() and t != t.lower():
            v = v + 0.733 if v > 0 else v - 0.733
        sign = (v > 0) - (v < 0)
        boost, factor = 0.0, 1.0
        for d, damp in ((1, 1.0), (2, 0.95), (3, 0.9)):
            if i - d >= 0:
                k, pv = lex.get(toks[i - d].lower(), ("", 0.0))
                if k == "booster":
                    boost += pv * damp
                if k == "negator":
                    factor *= pv
        scores.append((v + boost * sign) * factor)
    low = [t.lower() for t in toks]
    if "but" in low:
        b = low.index("but")
        scores = [s * 0.5 if i < b else s * 1.5 if i > b else s for i, s in enumerate(scores)]
    s = sum(scores)
    compound = s / math.sqrt(s * s + 15)
    p = sum(x + 1 for x in scores if x > 0)
    n = sum(1 - x for x in scores if x < 0)
    z = sum(1 for x in scores if x == 0)
    tot = p + n + z
    return {"compound": compound, "positive": p / tot if tot else 0.0,
            "negative": n / tot if tot else 0.0, "neutral": z / tot if tot else 0.0}


@pytest.fixture(scope="module")
def lexicon(spark):
    return spark.createDataFrame(LEXICON, "token string, valence double, kind string")


@pytest.fixture(scope="module")
def posts(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "id int, content string")


def check(rows):
    for r in rows:
        e = brute_force(TEXTS[r["id"]])
        assert r["compound"] == pytest.approx(round(e["compound"], 4), abs=1e-9), TEXTS[r["id"]]
        for k in ("positive", "negative", "neutral"):
            assert r[k] == pytest.approx(round(e[k], 3), abs=1e-9), (TEXTS[r["id"]], k)
        label = ("positive" if r["compound"] >= 0.05 else
                 "negative" if r["compound"] <= -0.05 else "neutral")
        assert r["polarity"] == label


def test_inline_scorer_matches_brute_force(posts, lexicon):
    check(sentiment.score_posts(posts, lexicon).collect())


def test_join_scorer_matches_brute_force(posts, lexicon):
    check(sentiment.score_by_join(posts, lexicon).collect())


@pytest.mark.parametrize("compound,label", [(0.05, "positive"), (0.0499, "neutral"),
                                            (-0.05, "negative")])
def test_polarity_thresholds(spark, compound, label):
    from pyspark.sql import functions as F
    row = spark.createDataFrame([(compound,)], "c double").select(
        sentiment.polarity_label(F.col("c")).alias("p")).first()
    assert row["p"] == label


def test_label_shares_rank_and_round(spark):
    df = spark.createDataFrame([("positive",)] * 2 + [("negative",)] * 2 + [("neutral",)],
                               "polarity string")
    got = [tuple(r) for r in sentiment.label_shares(df).orderBy("rank").collect()]
    assert got == [("negative", 2, 0.4, 1), ("positive", 2, 0.4, 2), ("neutral", 1, 0.2, 3)]


def test_token_scores_are_summed_once(spark):
    lexicon = spark.createDataFrame([("good", 2.0, "valence"), ("bad", -2.5, "valence")], "token string, valence double, kind string")
    scored = sentiment.score_posts(spark.createDataFrame([("a good day",)], "content string"), lexicon)
    assert scored._jdf.queryExecution().optimizedPlan().toString().count(" aggregate(") + scored._jdf.queryExecution().optimizedPlan().toString().count("(aggregate(") <= 3
    assert [(r.compound, r.positive, r.neutral) for r in scored.collect()] == [(0.4588, 0.6, 0.4)]

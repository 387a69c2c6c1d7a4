import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from tickerlens.operators import collect, mentions, topics
from tickerlens.plans.common import post_corpus

# A made-up watchlist: short tickers and a brand shared by two tickers.
WATCHLIST = [("ACME", "Acme"), ("A", "Alpha"), ("ON", "Onyx"), ("BOLT", "Bolt"),
             ("BLTB", "Bolt")]


def watchlist(spark):
    return spark.createDataFrame(WATCHLIST, "ticker string, company_name string")


def test_substring_mentions_match_brute_force(spark):
    texts = ["$ACME rallies", "acmeology lab", "nothing here", "BOLT and onyx", None, "",
             "$BLTB only", "xyz"]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, t string")
    fn = mentions.substring_matcher_column(watchlist(spark))
    got = {r["id"]: r["m"] for r in df.select("id", fn(F.col("t")).alias("m")).collect()}
    for i, t in enumerate(texts):
        low = (t or "").lower()
        expected = sorted({tk for tk, co in WATCHLIST if low and (tk.lower() in low or co.lower() in low)})
        assert got[i] == expected, t


def test_token_mentions(spark):
    posts = spark.createDataFrame(
        [(1, "$ACME up, ACME again acme"), (2, "bolt it"), (3, "A-ON: ONyx"), (4, "none")],
        "post_id long, content string")
    got = {(r["post_id"], r["ticker"]): r["count"]
           for r in mentions.token_mentions(posts, watchlist(spark)).collect()}
    assert got == {(1, "ACME"): 3, (2, "BOLT"): 1, (2, "BLTB"): 1, (3, "A"): 1, (3, "ON"): 2}


def test_forum_window_and_latest_fetch(spark):
    day = 86400.0
    start = dt.date(2023, 1, 2)
    t0 = (start - dt.date(1970, 1, 1)).days * day
    subs = spark.createDataFrame([
        ("s1", "Main", t0, "ACME soars", None, dt.datetime(2023, 1, 3)),
        ("s1", "Main", t0, "ACME soars", "EDIT: bolt too", dt.datetime(2023, 1, 4)),
        ("s2", "Main", t0 + day * 2 + 1, "ACME late", "", dt.datetime(2023, 1, 5)),
        ("s3", "Other", t0, "ACME elsewhere", "", dt.datetime(2023, 1, 5)),
        ("s4", "Main", t0 + day * 2, "on it", "", dt.datetime(2023, 1, 5)),
    ], "submission_id string, subreddit string, created_utc double, title string, "
       "selftext string, fetched_at timestamp")
    comms = spark.createDataFrame([("Main", True, 1), ("Other", False, 1)],
                                  "community string, searched boolean, subscribers long")
    got = collect.forum_mentions(subs, comms, watchlist(spark), "2023-01-02", "2023-01-04")
    rows = {(r["submission_id"], r["ticker"]): (r["text"], r["time"]) for r in got.collect()}
    assert rows == {("s1", "ACME"): ("EDIT: bolt too", "00:00:00"),
                    ("s1", "BOLT"): ("EDIT: bolt too", "00:00:00"),
                    ("s1", "BLTB"): ("EDIT: bolt too", "00:00:00"),
                    ("s1", "A"): ("EDIT: bolt too", "00:00:00"),
                    ("s4", "ON"): ("", "00:00:00")}
    try:
        collect.check_range("2024-02-01", "2024-01-01")
        raise AssertionError("expected a rejected range")
    except ValueError:
        pass


def test_fanned_term_weights_equal_row_level(spark, small_dir):
    corpus = post_corpus(spark, small_dir).withColumn("_group", F.array_join("tickers", " "))
    key = ["source", "post_id", "_group"]
    rows = topics.post_topic_rows(corpus, key)
    fast = {(r["topic"], r["term"]): r["weight"]
            for r in topics.fanned_term_weights(corpus, rows, key, top_n=None).collect()}
    slow = {(r["topic"], r["term"]): r["weight"]
            for r in topics.term_weights(rows, top_n=None).collect()}
    assert fast.keys() == slow.keys()
    for k, v in fast.items():
        assert abs(v - slow[k]) < 1e-12
    counted = topics.topic_row_counts(corpus, key)
    per_topic = lambda df, n: {(r.post_id, r.topic): r.n for r in df.groupBy("post_id", "topic").agg(n.alias("n")).collect()}
    assert per_topic(counted, F.sum("rows")) == per_topic(rows, F.count("*")) and counted.count() < rows.count()


def test_term_weight_formula_and_labels(spark):
    docs = spark.createDataFrame([(0, "gains gains moon"), (0, "gains dip"), (1, "moon chart"),
                                  (-1, "dip $dip x")], "topic int, text string")
    w = {(r["topic"], r["term"]): r["weight"] for r in topics.term_weights(docs, top_n=None).collect()}
    tf = {0: {"gains": 3, "moon": 1, "dip": 1}, 1: {"moon": 1, "chart": 1}, -1: {"dip": 2}}
    words = {c: sum(v.values()) for c, v in tf.items()}
    avg = np.mean(list(words.values()))
    f = {}
    for v in tf.values():
        for t, n in v.items():
            f[t] = f.get(t, 0) + n
    for c, v in tf.items():
        for t, n in v.items():
            assert w[(c, t)] == np.float64(n / words[c] * np.log(1 + avg / f[t])) or \
                abs(w[(c, t)] - n / words[c] * np.log(1 + avg / f[t])) < 1e-12
    labels = {r["topic"]: r["top_words"] for r in topics.top_words(topics.term_weights(docs)).collect()}
    assert labels[-1] == "No topic"
    assert labels[0].split(", ")[0] == "gains"


def test_each_text_is_matched_once(spark, small_dir):
    plan = post_corpus(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_terms_are_counted_where_the_posts_are(spark, small_dir):
    corpus = post_corpus(spark, small_dir).withColumn("_group", F.array_join("tickers", " "))
    key = ["source", "post_id", "_group"]
    rows = topics.topic_row_counts(corpus, key, with_text=True)
    weights = lambda df: {(r.topic, r.term): r.weight for r in df.collect()}
    counted = weights(topics.fanned_term_weights(corpus, rows, key, top_n=None))
    joined = weights(topics.fanned_term_weights(corpus, rows.drop("text"), key, top_n=None))
    single = weights(topics.term_weights(topics.post_topic_rows(corpus, key), top_n=None))
    assert counted == joined and counted.keys() == single.keys()
    assert max(abs(w - single[k]) for k, w in counted.items()) < 1e-12


def test_forum_posts_are_dealt_over_many_tasks(spark):
    t0 = dt.datetime(2023, 1, 3)
    posts = spark.createDataFrame([(f"s{i}", "title", "text", t0) for i in range(50)], "submission_id string, title string, selftext string, fetched_at timestamp")
    kept = collect.latest_fetch(posts)
    assert kept.count() == 50 and kept.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))

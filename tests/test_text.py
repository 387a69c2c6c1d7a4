import pytest
from pyspark.sql import functions as F

from tickerlens.functions import text
from tickerlens.functions.text import (cashtags, clean_post_text, iso_day, topic_text,
                                       word_count)
from tickerlens.operators import posts

# Hand-derived cleaning cases: [input, expected].
CLEAN_CASES = [
    [None, ""],
    ["Buy $ACME now! https://x.example/a #moon @bob", "Buy $ACME now $ACME"],
    ["Big day [TITLE_END] up 5.2% (really)", "Big day up 5.2"],
    ["see [this [TITLE_END] body", "see body"],
    ["I don't like it :(", "I don t like it"],
    ["R&amp;D &quot;wins&quot;", "RD quot wins quot"],
    ["($ACME) [$bolt] $500", "$500 $ACME $bolt"],
    ["$A $B", "$A $B $A $B"],
    ["#café déjà vu", "d j vu"],
    ["a (b\nc) d", "a b c d"],
    ["a (b\rc) d", "a d"],
    ["mail bob@x.com", "mail bob.com"],
    ["[link](https://x.example/a) ok (sic) end", "end"],
    ["  tabs\tand spaces  ", "tabs and spaces"],
    ["", ""],
]


def test_clean_post_text_cases(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CLEAN_CASES)], "i int, t string")
    got = {r["i"]: r["c"] for r in df.select("i", clean_post_text(F.col("t")).alias("c")).collect()}
    for i, (_, expected) in enumerate(CLEAN_CASES):
        assert got[i] == expected, CLEAN_CASES[i]


def test_cashtags_keep_order_case_and_repeats(spark):
    df = spark.createDataFrame([("$VLTR up, $vltr down $500 $A1",), (None,), ("none",)], "t string")
    got = [r["c"] for r in df.select(cashtags(F.col("t")).alias("c")).collect()]
    assert got == [["$VLTR", "$vltr", "$A"], [], []]


def test_word_count_and_min_words(spark):
    df = spark.createDataFrame([("a b c",), ("",), (None,), (" a  b ",)], "t string")
    got = [r["n"] for r in df.select(word_count(F.col("t")).alias("n")).collect()]
    assert got == [3, 0, 0, 2]


def test_topic_text_keeps_order_and_repeats(spark):
    df = spark.createDataFrame([("The stock $TSLA tsla rose rose", "TSLA"),
                                ("a of and to is it Price CALL gains", "X")], "c string, t string")
    got = [r["x"] for r in df.select(topic_text(F.col("c"), F.col("t")).alias("x")).collect()]
    assert got == ["$tsla rose rose", "gains"]


@pytest.mark.parametrize("text,day", [("2024-03-01T23:30:00-05:00", "2024-03-01"),
                                      ("2024-03-01T14:03:22.000Z", "2024-03-01"),
                                      ("garbage", None)])
def test_iso_day_ignores_zone(spark, text, day):
    row = spark.createDataFrame([(text,)], "t string").select(
        iso_day(F.col("t")).cast("string").alias("d")).first()
    assert row["d"] == day


def test_has_words_agrees_with_the_word_count(spark):
    texts = ["", " ", "one", " one two ", "a b c", "a\u2003b\nc d", "\u00a0a  b\t", None]
    docs = spark.createDataFrame([(t,) for t in texts], "content string")
    for n in range(5):
        assert docs.where(text.has_words(F.col("content"), n) != (text.word_count(F.col("content")) >= n)).isEmpty()


def test_short_posts_are_dropped_without_cleaning_twice(spark):
    collected = spark.createDataFrame([(1, "A", "2024-01-02", "one  two, three"), (2, "A", "2024-01-02", "one two http://x.example"), (3, "A", "2024-01-02", None)],
                                      "post_id long, ticker string, day string, content string")
    kept = posts.min_words(posts.microblog_posts(collected))
    assert [r.content for r in kept.collect()] == ["one two three"]
    assert kept._jdf.queryExecution().optimizedPlan().toString().count(text.ENTITY_PATTERN) == 1

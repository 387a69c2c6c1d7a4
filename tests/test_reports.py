"""Reports on price histories and sentiment scorers, on rows made up for these tests."""

import datetime as dt

import numpy as np
import pytest
from tickerlens.operators import features, prices, sentiment
from tickerlens.plans import prices as price_plans


def test_missing_and_restated_days(spark):
    bar = lambda ticker, day, close, scrape: (ticker, dt.date(2024, 1, day), "Acme", close, close, close, close, close, 10, dt.datetime(2024, 2, scrape))
    rows = [bar("A", d, 10.0 + d, 1) for d in (2, 3, 4, 8)] + [bar("A", 3, 13.0, 2), bar("A", 4, 20.0, 2), bar("A", 4, 19.0, 2), bar("A", 4, 21.0, 3)]
    rows += [bar("B", d, 5.0, 1) for d in (3, 5, 9)] * 2
    schema = "ticker string, date date, company_name string, open double, high double, low double, close double, adj_close double, volume long, scraped_at timestamp"
    got = {(r.ticker, r.date.day, r.issue, r.first_close, r.last_close) for r in prices.history_findings(spark.createDataFrame(rows, schema)).collect()}
    assert got == {("A", 4, "restated", 14.0, 21.0), ("A", 5, "missing", None, None), ("B", 4, "missing", None, None), ("B", 8, "missing", None, None)}


def test_restated_closes_are_those_of_the_processed_bars(spark, odd_dir):
    found = price_plans.price_history_audit(spark, odd_dir).where("issue = 'restated'").select("ticker", "date", "last_close")
    both = found.join(price_plans.prepare_prices(spark, odd_dir), ["ticker", "date"])
    assert both.count() == found.count() and both.where("close <> last_close").isEmpty()


def test_sentiment_that_leads_by_two_days(spark):
    rng = np.random.default_rng(2)
    mood, day = rng.normal(size=60), lambda i: dt.date(2024, 1, 1) + dt.timedelta(days=i)
    bars = [("A", day(i), float(mood[i - 2]) if i > 1 else None) for i in range(60)] + [("FLAT", day(i), 0.5) for i in range(9)] + [("FEW", day(0), 0.1)]
    daily = [("A", day(i), float(mood[i])) for i in range(60) if i % 7] + [("FLAT", day(i), float(i)) for i in range(9)]
    got = {(r.ticker, r.lag): r for r in features.lead_lag_correlations(
        spark.createDataFrame(bars, "ticker string, date date, log_momentum double"), spark.createDataFrame(daily, "ticker string, date date, sentiment double")).collect()}
    assert len(got) == 33 and got["A", 2].correlation == pytest.approx(1) and abs(got["A", 0].correlation) < 0.5
    assert got["A", 2].pairs == sum(1 for i in range(58) if i % 7)
    assert {got[t, k].correlation for t in ("FLAT", "FEW") for k in range(-5, 6)} == {None} and got["FEW", 0].pairs == 0


def test_scorer_report(spark):
    rows = [("positive", "positive"), ("positive", "neutral"), ("negative", "positive"), ("neutral", "neutral")]
    got = {r.label: (r.precision, r.recall, r.f1) for r in sentiment.scorer_report(spark.createDataFrame(rows, "label string, answer string"), ["answer"]).collect()}
    assert got == {"positive": (0.5, 0.5, 0.5), "negative": (None, 0.0, 0.0), "neutral": (0.5, 1.0, pytest.approx(2 / 3))}


def test_learned_words_on_made_up_posts(spark):
    rows = [("surging Orders $UP", "positive")] * 12 + [("orders halted bad", "negative")] * 12 + [("orders as usual once", "neutral")] * 12 + [("lucky", "positive")] * 2 + [("", "neutral")]
    judged, lexicon = spark.createDataFrame(rows, "content string, label string"), spark.createDataFrame([("bad",)], "token string")
    got = {tuple(r) for r in sentiment.learned_words(judged, lexicon).collect()}
    assert got == {("surging", 4.0, 12), ("halted", -4.0, 12)}
    assert sentiment.learned_words(judged.limit(0), lexicon).isEmpty()


def spliced(spark, rows):
    """Rows are (ticker, day, close, adj_close, scrape); the result is keyed by ticker and day."""
    bars = [(t, dt.date(2024, 1, d), "Acme", c, c, c, c, a, 10, dt.datetime(2024, 2, s)) for t, d, c, a, s in rows]
    schema = "ticker string, date date, company_name string, open double, high double, low double, close double, adj_close double, volume long, scraped_at timestamp"
    return {(r.ticker, r.date.day): (r.close, r.adj_close, r.scraped_at.day) for r in prices.spliced_history(spark.createDataFrame(bars, schema)).collect()}


def test_scrapes_are_joined_on_the_newest_basis(spark):
    newest = [("A", d, 10.0 + d, 9.0 + d, 9) for d in (5, 6, 7)]
    # before a split two for one: closes are doubled; day 6 was an intraday snapshot
    middle = [("A", 3, 26.0, 24.0, 5), ("A", 4, 28.0, 26.0, 5), ("A", 5, 30.0, 28.0, 5), ("A", 5, 29.0, 28.0, 5), ("A", 6, 33.0, 0.0, 5)]
    oldest = [("A", 2, 240.0, 110.0, 2), ("A", 3, 260.0, 0.0, 2)]
    got = spliced(spark, newest + middle + oldest + [("B", 9, 1.0, 1.0, 9), ("B", 2, 1.0, 1.0, 2)])
    factor = (15 / 30 + 16 / 33) / 2
    assert got["A", 6] == (16, 15, 9) and got["A", 4] == (pytest.approx(28 * factor), pytest.approx(13), 5)
    assert got["A", 2] == (pytest.approx(24 * factor), None, 2) and got["B", 2] == (None, None, 2) and len(got) == 8
    scaled = spliced(spark, newest + [(t, d, c * 7, a, s) for t, d, c, a, s in middle] + oldest)
    assert {k: pytest.approx(v[0]) for k, v in scaled.items()} == {k: v[0] for k, v in got.items() if k[0] == "A"}


def test_spliced_dates_are_those_of_the_processed_bars(spark, odd_dir):
    days = lambda df: {(r.ticker, r.date) for r in df.select("ticker", "date").collect()}
    rows = price_plans.splice_price_scrapes(spark, odd_dir)
    assert days(rows) == days(price_plans.prepare_prices(spark, odd_dir)) and len(days(rows)) == rows.count()

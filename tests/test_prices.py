import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickerlens.operators import prices
from tickerlens.sources.tables import RAW_BARS_SCHEMA

T0 = dt.datetime(2024, 3, 9, 12, 0, 0)


def raw(spark, rows):
    return spark.createDataFrame(rows, RAW_BARS_SCHEMA)


def test_dirty_rows_rejected_with_reasons(spark):
    rows = [
        ("Mar 8, 2024", "990", "1,020.00", "985", "1,010.50", "1,010.50", "1,200,300", "ACME", "Acme, Inc.", T0),
        ("Mar 7, 2024", "10", "11", "9", "10", "10", "-", "ACME", "Acme, Inc.", T0),
        ("Mar 6, 2024", "10", "inf", "9", "10", "10", "100", "ACME", "Acme, Inc.", T0),
        ("Mar 5, 2024", "10", "11", "9", "10", "10", "100", "ACME", None, T0),
        ("not a date", "10", "11", "9", "10", "10", "100", "ACME", "Acme, Inc.", T0),
        ("Mar 4, 2024", "0.25 Dividend", None, None, None, None, None, "ACME", "Acme, Inc.", T0),
        ("Mar 1, 2024", "2:1 Stock Splits", None, None, None, None, None, "ACME", "Acme, Inc.", T0),
        ("Feb 29, 2024", "null", "N/A", "", "1", "1", "1", "ACME", "Acme, Inc.", T0),
        ("2024-02-28", "1", "1", "1", "NaN", "1", "1", "ACME", "Acme, Inc.", T0),
    ]
    df = raw(spark, rows)
    good = prices.valid_bars(df).collect()
    assert len(good) == 1
    assert good[0]["close"] == 1010.5 and good[0]["volume"] == 1200300
    rejects = {(r["date"], r["column"], r["reason"]) for r in prices.price_rejects(df).collect()}
    assert rejects == {
        ("Mar 7, 2024", "volume", "unparsable"),
        ("Mar 6, 2024", "high", "unparsable"),
        ("Mar 5, 2024", "company_name", "null"),
        ("not a date", "date", "unparsable"),
        ("Mar 4, 2024", "open", "dividend"),
        ("Mar 1, 2024", "open", "split"),
        ("Feb 29, 2024", "open", "unparsable"),
        ("2024-02-28", "close", "unparsable"),
    }


def test_newest_scrape_wins_and_ties_take_greatest(spark):
    t1, t2 = T0, T0 + dt.timedelta(days=3)
    rows = [
        ("Mar 8, 2024", "1", "1", "1", "10", "10", "5", "ACME", "Acme", t1),
        ("Mar 8, 2024", "1", "1", "1", "11", "11", "5", "ACME", "Acme", t2),
        ("Mar 7, 2024", "1", "1", "1", "7", "7", "5", "ACME", "Acme", t2),
        ("Mar 7, 2024", "1", "1", "1", "8", "8", "5", "ACME", "Acme", t2),
        ("Mar 7, 2024", "1", "1", "1", "8", "8", "5", "ACME", "Acme", t2),
    ]
    got = {str(r["date"]): r["close"] for r in prices.prepare_prices(raw(spark, rows)).collect()}
    assert got == {"2024-03-08": 11.0, "2024-03-07": 8.0}


def test_indicator_formulas(spark):
    closes = [10.0, 12.0, 11.0, 15.0]
    rows = [(f"2024-01-0{i + 2}", "1", "1", "1", str(c), str(c), "1", "ACME", "Acme", T0)
            for i, c in enumerate(closes)]
    got = prices.prepare_prices(raw(spark, rows)).orderBy("date").collect()
    expected = [
        (10, 10, None, None, None, 10, 0, None),
        (11, 11, 1.414214, 13.828427, 8.171573, 10.190476, 0.159544, 0.182322),
        (11, 11, 1, 13, 9, 10.267574, 0.202953, -0.087011),
        (12, 12, 2.160247, 16.320494, 7.679506, 10.718281, 0.553738, 0.310155),
    ]
    for r, e in zip(got, expected):
        vals = (r["ma7"], r["ma20"], r["sd20"], r["upper_band"], r["lower_band"], r["ema"],
                r["macd"], r["log_momentum"])
        for v, x in zip(vals, e):
            if x is None:
                assert v is None
            else:
                assert v == pytest.approx(x, abs=1e-6)


def test_indicators_match_pandas_on_long_series(spark):
    rng = np.random.default_rng(7)
    n = 1200
    series = {t: 100 + np.cumsum(rng.normal(0, 1, n)) for t in ("AAA", "BBB")}
    days = pd.bdate_range("2015-01-01", periods=n)
    rows = [(d.strftime("%Y-%m-%d"), "1", "1", "1", f"{c:.6f}", "1", "1", t, "Co", T0)
            for t, s in series.items() for d, c in zip(days, s)]
    got = prices.prepare_prices(raw(spark, rows).repartition(7)).toPandas()
    for t, s in series.items():
        x = pd.Series(np.round(s, 6))
        g = got[got.ticker == t].sort_values("date").reset_index(drop=True)
        ema = x.ewm(span=20, adjust=False).mean()
        macd = x.ewm(span=12, adjust=False).mean() - x.ewm(span=26, adjust=False).mean()
        np.testing.assert_allclose(g["ema"], ema, rtol=1e-10)
        np.testing.assert_allclose(g["macd"], macd, atol=1e-9)
        np.testing.assert_allclose(g["ma7"], x.rolling(7, min_periods=1).mean(), rtol=1e-10)
        np.testing.assert_allclose(g["sd20"][1:], x.rolling(20, min_periods=2).std()[1:], rtol=1e-8)
        np.testing.assert_allclose(g["log_momentum"][1:], np.log(x / x.shift(1))[1:], rtol=1e-10)


def test_changing_a_later_bar_leaves_earlier_indicators(spark):
    base = [(f"2024-01-{d:02d}", "1", "1", "1", str(10 + d % 4), "1", "1", "ACME", "Co", T0)
            for d in range(2, 30)]
    changed = base[:-1] + [base[-1][:4] + ("99",) + base[-1][5:]]
    a = prices.prepare_prices(raw(spark, base)).orderBy("date").collect()[:-1]
    b = prices.prepare_prices(raw(spark, changed)).orderBy("date").collect()[:-1]
    assert a == b


def test_odd_tables_run(spark, odd_dir):
    from tickerlens.plans import prices as plan
    out = plan.prepare_prices(spark, odd_dir)
    assert out.groupBy("ticker", "date").count().where(F.col("count") > 1).count() == 0
    assert out.where(F.col("close").isNull() | F.col("volume").isNull()).count() == 0


def test_emas_equal_the_full_recursion_over_several_blocks(spark):
    rng = np.random.default_rng(1)
    values = {"LONG": 100 * np.exp(np.cumsum(0.02 * rng.normal(size=2500))), "ONE": np.array([7.0])}
    rows = [(t, i, float(x)) for t, xs in values.items() for i, x in enumerate(xs)]
    spans = {"a": 2, "b": 12, "c": 26}
    got = prices.with_emas(spark.createDataFrame(rows, "ticker string, date int, close double").repartition(4), ["ticker"], "date", "close", spans)
    found = {(r.ticker, r.date): r for r in got.collect()}
    for ticker, xs in values.items():
        for name, span in spans.items():
            last = xs[0]
            for i, x in enumerate(xs):
                last = last + 2 / (span + 1) * (x - last)
                assert found[ticker, i][name] == pytest.approx(last, rel=1e-12)

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickerlens.operators import features


def bars(spark, days, ticker="ACME", start=dt.date(2023, 1, 2), value=lambda i: 10.0 + i):
    rows = []
    for i in range(days):
        d = start + dt.timedelta(days=i)
        x = float(value(i))
        rows.append((ticker, d, x, x, x, x, x, 100 + i, x, x, 0.0, 1.0, x + 2, x - 2, x, 0.01))
    cols = ("ticker string, date date, open double, high double, low double, close double, "
            "adj_close double, volume bigint, ma7 double, ma20 double, macd double, sd20 double, "
            "upper_band double, lower_band double, ema double, log_momentum double")
    return spark.createDataFrame(rows, cols)


def test_join_and_forward_fill(spark):
    days = [dt.date(2024, 1, d) for d in (4, 5, 8, 9)]
    b = bars(spark, 1).limit(0)
    rows = [("ACME", d, 1.0, 1.0, 1.0, 1.0, 1.0, 1, 1.0, 1.0, 0.0, 1.0, 1.0, 1.0, 1.0, 0.1)
            for d in days]
    b = spark.createDataFrame(rows, b.schema)
    posts = spark.createDataFrame(
        [("ACME", dt.date(2024, 1, 5), 0.2), ("ACME", dt.date(2024, 1, 5), 0.6),
         ("ACME", dt.date(2024, 1, 6), -0.9), ("ACME", dt.date(2024, 1, 9), -0.1)],
        "ticker string, date date, compound double")
    from tickerlens.operators.sentiment import daily_sentiment
    got = {str(r["date"]): r["sentiment"] for r in
           features.join_sentiment(b, daily_sentiment(posts)).collect()}
    assert got == {"2024-01-05": pytest.approx(0.4), "2024-01-08": pytest.approx(0.4),
                   "2024-01-09": pytest.approx(-0.1)}


def model_rows(spark, n_train, n_test, ticker="ACME"):
    b = bars(spark, n_train + n_test, ticker, start=dt.date(2023, 12, 31) - dt.timedelta(days=n_train - 1))
    return b.withColumn("sentiment", F.lit(0.1) * F.col("volume") / 100)


def vectors(spark, n_train, n_test=0, ticker="ACME"):
    split = features.split_by_period(model_rows(spark, n_train, n_test, ticker))
    return features.feature_vectors(split, features.fit_minmax(split))


@pytest.mark.parametrize("n,expected", [(5, 4), (1, 0)])
def test_one_step_sample_count(spark, n, expected):
    s = features.training_sequences(vectors(spark, n), 1, 1)
    assert s.count() == expected


@pytest.mark.parametrize("n,expected", [(39, 0), (40, 1), (45, 6)])
def test_multi_step_sample_count(spark, n, expected):
    s = features.training_sequences(vectors(spark, n), 20, 19)
    assert s.count() == expected


def test_sample_contents(spark):
    v = vectors(spark, 45)
    s = features.training_sequences(v, 20, 19).orderBy("start_date").first()
    rows = v.where(F.col("part") == "train").orderBy("date").collect()
    assert s["x"] == [r["vec"] for r in rows[:20]]
    assert s["y"] == [r["target"] for r in rows[20:39]]


def test_scaler_uses_training_rows_and_round_trips(spark):
    split = features.split_by_period(model_rows(spark, 30, 25))
    scaler = features.fit_minmax(split)
    adj = scaler.where(F.col("feature") == "adj_close").first()
    assert (adj["min"], adj["max"]) == (10.0, 39.0)
    vecs = features.feature_vectors(split, scaler)
    test_max = vecs.where(F.col("part") == "test").agg(F.max("target")).first()[0]
    assert test_max > 1.0
    arrays = features.scaler_arrays(scaler)
    back = (vecs.join(arrays, "ticker")
            .select("date", features.unscale(F.col("target").cast("double"), F.col("mins"),
                                              F.col("ranges")).alias("u"))
            .join(split.select("date", "adj_close"), "date").collect())
    for r in back:
        assert r["u"] == pytest.approx(r["adj_close"], rel=1e-6)
    macd = scaler.where(F.col("feature") == "macd").first()
    assert macd["min"] == macd["max"] == 0.0
    zero = vecs.select(F.element_at("vec", 9).alias("m")).distinct().collect()
    assert [r["m"] for r in zero] == [0.0]


def test_validation_tail(spark):
    s = features.training_sequences(vectors(spark, 60), 20, 19)
    flags = [r["validation"] for r in features.validation_holdout(s).orderBy("start_date").collect()]
    m = len(flags)
    assert flags == [k > np.floor(0.9 * m) for k in range(1, m + 1)]


def test_latest_window_and_baseline(spark):
    v = vectors(spark, 25, 0)
    lw = features.latest_window(v, 20).first()
    assert lw["end_date"] == dt.date(2023, 12, 31) and len(lw["x"]) == 20
    split = features.split_by_period(model_rows(spark, 30, 20))
    base = features.last_value_baseline(split, 19).first()
    actual = np.array([39.0 + 1 + k for k in range(19)])
    assert base["forecast"] == 39.0
    assert base["mae"] == pytest.approx(np.mean(np.abs(actual - 39.0)))
    assert base["rmse"] == pytest.approx(np.sqrt(np.mean((actual - 39.0) ** 2)))
    assert base["mape"] == pytest.approx(np.mean(np.abs(actual - 39.0) / actual) * 100)


def test_forecast_calendar(spark):
    b = bars(spark, 3)
    cal = features.forecast_calendar(b, 30).orderBy("step").collect()
    assert len(cal) == 30 and cal[0]["date"] == dt.date(2023, 1, 5)
    assert cal[-1]["date"] == dt.date(2023, 2, 3)


def test_tickers_do_not_affect_each_other(spark):
    a = vectors(spark, 45, 0, "AAA")
    both = features.split_by_period(model_rows(spark, 45, 0, "AAA").unionByName(
        model_rows(spark, 45, 0, "BBB").withColumn("close", F.col("close") * 7)))
    b = features.feature_vectors(both, features.fit_minmax(both)).where(F.col("ticker") == "AAA")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))

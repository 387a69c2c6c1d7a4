"""The forecaster's input: daily feature table, scaling and training samples.

Everything is keyed by ticker.  Windows partition by ticker and order by
date, so one exchange on ``ticker`` serves the fill, the numbering and the
sequence frames.  A ticker's series has one row per trading day, so the
per-ticker partitions stay small; the scale is in the number of tickers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .prices import PROCESSED_COLUMNS

# The 15 model features in the forecaster's fixed order; index 4 is the target.
FEATURES = ["open", "high", "low", "close", "adj_close", "volume", "ma7", "ma20",
            "macd", "sd20", "upper_band", "lower_band", "ema", "log_momentum",
            "sentiment"]
TARGET = "adj_close"
TARGET_INDEX = FEATURES.index(TARGET)
MODEL_COLUMNS = [c for c in PROCESSED_COLUMNS if c != "company_name"] + ["sentiment"]


def by_ticker(order: str = "date") -> Window:
    return Window.partitionBy("ticker").orderBy(order)


def join_sentiment(bars: DataFrame, daily: DataFrame, key: tuple[str, ...] = ("ticker",)) -> DataFrame:
    """Bars left-joined to daily sentiment, carried forward, incomplete rows dropped.

    A bar without a same-day value takes the most recent earlier bar's value
    (after filling) without limit; days without a bar contribute nothing.
    Rows with any null (the first bar, bars before the first sentiment) are
    dropped.  ``daily`` is already one row per (ticker, date), so the join
    cannot be skewed by a popular ticker.  ``key`` names what tells the series
    apart; it begins with the ticker.
    """
    joined = bars.join(daily.select(*key, "date", "sentiment"), [*key, "date"], "left")
    filled = joined.withColumn(
        "sentiment",
        F.last("sentiment", ignorenulls=True).over(
            Window.partitionBy(*key).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)))
    return filled.select(*key, *[c for c in MODEL_COLUMNS if c not in key]).na.drop("any")


def lead_lag_correlations(bars: DataFrame, daily: DataFrame, reach: int = 5) -> DataFrame:
    """Correlation of daily sentiment with the return some bars later, per ticker and lag.

    A positive lag pairs a day's sentiment with a later bar's ``log_momentum``,
    a negative one with an earlier bar's.  Days without posts are not filled.
    The correlation is null for fewer than three pairs, or if one side has a
    single value (to 9 decimals).
    """
    w, lags = by_ticker(), range(-reach, reach + 1)
    known = bars.join(daily.select("ticker", "date", "sentiment"), ["ticker", "date"], "left")
    moved = known.select("ticker", "sentiment", F.array(*[F.struct(F.lit(k).alias("lag"), F.lead("log_momentum", k).over(w).alias("move")) for k in lags]).alias("moves"))
    pairs = moved.select("ticker", F.inline("moves"), "sentiment")
    both = F.col("sentiment").isNotNull() & F.col("move").isNotNull()
    x, y = F.when(both, F.col("sentiment")), F.when(both, F.col("move"))
    varies = lambda c: F.max(F.round(c, 9)) > F.min(F.round(c, 9))
    telling = (F.count(x) >= 3) & varies(x) & varies(y)
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return pairs.groupBy("ticker", "lag").agg(F.count(x).alias("pairs"), F.when(telling, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation))).alias("correlation"))


def year_bounds(year: int) -> tuple[str, str]:
    return dt.date(year, 1, 1).isoformat(), dt.date(year, 12, 31).isoformat()


def split_by_period(table: DataFrame, train_year: int = 2023, test_year: int = 2024) -> DataFrame:
    """Rows of the training year and the test year, labelled by ``part``.

    The split is applied after the indicators were computed on the full
    history, so windows do not restart at the period boundary.
    """
    tr0, tr1 = year_bounds(train_year)
    te0, te1 = year_bounds(test_year)
    part = (F.when(F.col("date").between(F.lit(tr0).cast("date"), F.lit(tr1).cast("date")), "train")
            .when(F.col("date").between(F.lit(te0).cast("date"), F.lit(te1).cast("date")), "test"))
    cols = [c for c in table.columns if c not in ("ticker", "date")]
    return (table.withColumn("part", part).where(F.col("part").isNotNull())
            .select("ticker", "date", "part", *cols))


def split_at_origins(table: DataFrame, until: list[str], least: int, horizon: int) -> DataFrame:
    """The rows around several forecast origins of each ticker, labelled by ``part``.

    An origin is the ticker's last row on or before one of the days ``until``,
    if it is at least its ``least``-th row and ``horizon`` rows follow.  All
    rows up to it are for training, the next ``horizon`` for testing.  Days
    that lead to the same row are one origin.
    """
    rows = table.withColumn("row", F.row_number().over(by_ticker()))
    ends = F.array(*[F.max(F.when(F.col("date") <= F.lit(day).cast("date"), F.struct("row", F.col("date").alias("origin")))) for day in until])
    origins = (rows.groupBy("ticker").agg(F.array_distinct(ends).alias("ends"), F.max("row").alias("rows"))
               .select("ticker", "rows", F.inline("ends")).where(F.col("row").between(least, F.col("rows") - horizon))
               .select("ticker", "origin", F.col("row").alias("last")))
    part = F.when(F.col("row") <= F.col("last"), "train").otherwise("test")
    return rows.join(origins, "ticker").where(F.col("row") <= F.col("last") + horizon).withColumn("part", part).drop("row", "last")


def fit_minmax(split: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Per (ticker, feature): min and max over training rows only."""
    train = split.where(F.col("part") == "train")
    stats = train.groupBy("ticker").agg(
        F.array(*[F.struct(F.lit(f).alias("feature"), F.lit(i).alias("idx"),
                           F.min(F.col(f).cast("double")).alias("min"),
                           F.max(F.col(f).cast("double")).alias("max"))
                  for i, f in enumerate(features)]).alias("_s"))
    return stats.select("ticker", F.inline("_s"))


def scaler_arrays(scaler: DataFrame) -> DataFrame:
    """One row per ticker with min and range arrays in feature order."""
    ordered = F.sort_array(F.collect_list(F.struct("idx", "min", "max")))
    return scaler.groupBy("ticker").agg(ordered.alias("_s")).select(
        "ticker",
        F.transform("_s", lambda s: s["min"]).alias("mins"),
        F.transform("_s", lambda s: F.when(s["max"] - s["min"] == 0, F.lit(1.0))
                    .otherwise(s["max"] - s["min"])).alias("ranges"))


def scale(values: list[Column], mins: Column, ranges: Column) -> list[Column]:
    """(x - min) / range per feature; a zero range divides by 1; no clipping."""
    return [(v.cast("double") - F.element_at(mins, i + 1)) / F.element_at(ranges, i + 1)
            for i, v in enumerate(values)]


def unscale(value: Column, mins: Column, ranges: Column, index: int = TARGET_INDEX) -> Column:
    """Inverse of :func:`scale` for one feature."""
    return value * F.element_at(ranges, index + 1) + F.element_at(mins, index + 1)


def feature_vectors(split: DataFrame, scaler: DataFrame,
                    features: list[str] = FEATURES) -> DataFrame:
    """Scaled feature vectors (float32) and scaled target per ticker and day.

    The scaler has one row per ticker, so the join is on a table that grows
    with the ticker count only; the optimizer broadcasts it when small.
    """
    arrays = scaler_arrays(scaler)
    joined = split.join(arrays, "ticker", "inner")
    scaled = scale([F.col(f) for f in features], F.col("mins"), F.col("ranges"))
    return joined.select(
        "ticker", "date", "part",
        F.array(*scaled).cast("array<float>").alias("vec"),
        scaled[features.index(TARGET)].cast("float").alias("target"))


def _numbered(train: DataFrame) -> DataFrame:
    w = by_ticker()
    return train.select("*", (F.row_number().over(w) - 1).alias("_i"),
                        F.count("*").over(Window.partitionBy("ticker")).alias("_n"))


def training_sequences(vectors: DataFrame, length: int, horizon: int = 1,
                       drop_last: bool = True) -> DataFrame:
    """Sliding training samples per ticker over training rows in date order.

    x holds the vectors of rows i..i+L-1 and y the targets of rows
    i+L..i+L+H-1 (a scalar when H is 1).  With ``drop_last`` and H > 1 the
    last complete sample is omitted, giving n-L-H samples.  The frames are
    bounded (L and H rows), so a sample costs O(L + H) whatever the series
    length.
    """
    train = _numbered(vectors.where(F.col("part") == "train"))
    w = by_ticker()
    x = F.collect_list("vec").over(w.rowsBetween(0, length - 1))
    ys = F.collect_list("target").over(w.rowsBetween(length, length + horizon - 1))
    last_start = F.col("_n") - length - horizon - (1 if (drop_last and horizon > 1) else 0)
    staged = train.select("ticker", "date", "_i", "_n", x.alias("x"), ys.alias("_y"))
    out = staged.where(F.col("_i") <= last_start)
    y = F.element_at("_y", 1) if horizon == 1 else F.col("_y")
    return out.select("ticker", F.col("date").alias("start_date"), "x", y.alias("y"))


def validation_holdout(samples: DataFrame, fraction: float = 0.1) -> DataFrame:
    """Mark the last ``fraction`` of each ticker's samples (time order) as validation."""
    w = Window.partitionBy("ticker").orderBy("start_date")
    m = F.count("*").over(Window.partitionBy("ticker"))
    k = F.row_number().over(w)
    return samples.select("ticker", "start_date",
                          (k > F.floor((1.0 - fraction) * m)).alias("validation"))


def latest_window(vectors: DataFrame, length: int = 20) -> DataFrame:
    """Per ticker with at least ``length`` training rows: the last ``length`` vectors."""
    train = vectors.where(F.col("part") == "train")
    w = by_ticker()
    staged = train.select(
        "ticker", "date",
        F.collect_list("vec").over(w.rowsBetween(-(length - 1), 0)).alias("x"),
        F.row_number().over(Window.partitionBy("ticker").orderBy(F.col("date").desc())).alias("_r"))
    return (staged.where((F.col("_r") == 1) & (F.size("x") == length))
            .select("ticker", F.col("date").alias("end_date"), "x"))


def test_steps(split: DataFrame, horizon: int) -> DataFrame:
    """The first ``horizon`` test rows per ticker, numbered step 1..horizon."""
    test = split.where(F.col("part") == "test")
    w = by_ticker()
    return (test.select("*", F.row_number().over(w).alias("step"),
                        F.count("*").over(Window.partitionBy("ticker")).alias("_m"))
            .where(F.col("step") <= horizon))


def last_value_baseline(split: DataFrame, horizon: int = 19) -> DataFrame:
    """Repeat the last training target over the first ``horizon`` test rows; errors per ticker."""
    last = (split.where(F.col("part") == "train").groupBy("ticker")
            .agg(F.max_by(TARGET, "date").alias("forecast")))
    steps = test_steps(split, horizon).where(F.col("_m") >= horizon)
    j = steps.join(last, "ticker", "inner")
    err = F.col(TARGET) - F.col("forecast")
    return j.groupBy("ticker").agg(
        F.first("forecast").alias("forecast"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        (F.avg(F.abs(err) / F.abs(F.col(TARGET))) * 100).alias("mape"))


def forecast_calendar(bars: DataFrame, n: int = 30) -> DataFrame:
    """The n calendar days after each ticker's last bar, numbered from 1."""
    last = bars.groupBy("ticker").agg(F.max("date").alias("_last"))
    return last.select("ticker", F.posexplode(F.sequence(
        F.date_add("_last", 1), F.date_add("_last", n))).alias("_p", "date")).select(
        "ticker", (F.col("_p") + 1).cast("int").alias("step"), "date")

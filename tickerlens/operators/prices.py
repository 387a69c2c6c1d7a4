"""Price bars: validation, quarantine, merge of overlapping scrapes, indicators.

The bar table is keyed by (ticker, date).  Validation is a narrow projection,
the merge is one hash aggregation on the key (partial aggregation before the
shuffle), and the indicators are ordered window frames over one exchange on
``ticker``.  A ticker's series holds one row per trading day, so a window
partition stays small however many tickers or scrapes there are.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.parse import parse_number, parse_price_date, parse_volume

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PRICE_COLUMNS = ["open", "high", "low", "close", "adj_close"]
CHECK_ORDER = ["date", "open", "high", "low", "close", "adj_close", "volume",
               "ticker", "company_name"]

BAR_COLUMNS = ["ticker", "date", "company_name", "open", "high", "low", "close",
               "adj_close", "volume"]
INDICATOR_COLUMNS = ["ma7", "ma20", "macd", "sd20", "upper_band", "lower_band",
                     "ema", "log_momentum"]
PROCESSED_COLUMNS = BAR_COLUMNS + INDICATOR_COLUMNS

# Indicator settings of the forecaster's feature set.
SHORT_MA, LONG_MA, BAND_WIDTH = 7, 20, 2.0
EMA_SPAN, MACD_FAST, MACD_SLOW = 20, 12, 26
# Rows of a block in the recursive averages.  A price a block back weighs less than
# 1e-20, far below what a double can tell, and powers over a block stay in range.
EMA_BLOCK = 600


def _parsed(raw: DataFrame) -> DataFrame:
    cols = [F.col(c) for c in raw.columns]
    return raw.select(
        *cols,
        parse_price_date(F.col("date")).alias("_date"),
        *[parse_number(F.col(c)).alias(f"_{c}") for c in PRICE_COLUMNS],
        parse_volume(F.col("volume")).alias("_volume"),
    )


def _failure(c: str) -> Column:
    """(column, reason) of one cell, or NULL when the cell is valid."""
    raw = F.col(c)
    if c in ("ticker", "company_name"):
        bad = raw.isNull() | (F.trim(raw) == "")
        reason = F.when(raw.isNull(), "null").otherwise("unparsable")
    else:
        parsed = F.col(f"_{c}")
        bad = parsed.isNull()
        reason = F.when(raw.isNull(), "null")
        if c == "open":
            reason = (reason.when(F.lower(raw).contains("dividend"), "dividend")
                      .when(F.lower(raw).contains("split"), "split"))
        reason = reason.otherwise("unparsable")
    return F.when(bad, F.struct(F.lit(c).alias("column"), reason.alias("reason")))


def with_validation(raw: DataFrame) -> DataFrame:
    """Raw bars plus typed cells and ``_fail``: the first failing cell, if any."""
    parsed = _parsed(raw)
    return parsed.withColumn("_fail", F.coalesce(*[_failure(c) for c in CHECK_ORDER]))


def price_rejects(raw: DataFrame) -> DataFrame:
    """Quarantine report: one row per rejected raw row with column and reason."""
    v = with_validation(raw)
    return v.where(F.col("_fail").isNotNull()).select(
        "ticker", "date", "scraped_at",
        F.col("_fail.column").alias("column"), F.col("_fail.reason").alias("reason"))


def valid_bars(raw: DataFrame) -> DataFrame:
    """Typed rows that pass validation, with their scrape time."""
    v = with_validation(raw).where(F.col("_fail").isNull())
    return v.select(
        F.col("ticker"), F.col("_date").alias("date"), F.col("company_name"),
        *[F.col(f"_{c}").alias(c) for c in PRICE_COLUMNS],
        F.col("_volume").alias("volume"), F.col("scraped_at"))


def latest_bars(bars: DataFrame, key: tuple[str, ...] = ("ticker", "date")) -> DataFrame:
    """One bar per (ticker, date): the newest scrape wins.

    With ``scraped_at`` in the key, one bar per scrape and date.

    Ties on the scrape time take the greatest (close, adj_close, open, high,
    low, volume).  A max over a struct is a hash aggregate with map-side
    partial aggregation, so repeated scrapes of a hot ticker are combined
    before the shuffle.
    """
    best = F.max(F.struct("scraped_at", "close", "adj_close", "open", "high", "low",
                          "volume", "company_name")).alias("b")
    return (bars.groupBy(*key).agg(best)
            .select("ticker", "date", "b.company_name", "b.open", "b.high", "b.low",
                    "b.close", "b.adj_close", "b.volume", "b.scraped_at"))


def history_findings(bars: DataFrame) -> DataFrame:
    """What silently distorts indicators: ticker, date, issue, first_close and last_close.

    ``missing`` is a trading day (one on which any ticker has a bar) between a
    ticker's first and last bars on which it has none.  ``restated`` is a day
    whose close differs between its earliest and its latest scrape.
    """
    scrapes = latest_bars(bars, ("ticker", "date", "scraped_at"))
    days = scrapes.groupBy("ticker", "date").agg(F.min_by("close", "scraped_at").alias("first_close"), F.max_by("close", "scraped_at").alias("last_close"))
    restated = days.where("first_close <> last_close").select("ticker", "date", F.lit("restated").alias("issue"), "first_close", "last_close")
    # one date per trading day of the calendar, whatever the number of tickers
    calendar = bars.select("date").distinct().agg(F.collect_list("date").alias("calendar"))
    own = days.groupBy("ticker").agg(F.collect_list("date").alias("own"), F.min("date").alias("first"), F.max("date").alias("last"))
    gaps = own.join(F.broadcast(calendar)).select("ticker", F.explode(F.array_except(
        F.filter("calendar", lambda day: day.between(F.col("first"), F.col("last"))), "own")).alias("date"))
    nothing = F.lit(None).cast("double")
    return restated.unionByName(gaps.select("ticker", "date", F.lit("missing").alias("issue"), nothing.alias("first_close"), nothing.alias("last_close")))


def _spliced(scrapes: pd.DataFrame) -> pd.DataFrame:
    """One ticker's scrapes as one history, each brought to the level of the newer ones."""
    joined = None
    for scraped_at, own in sorted(scrapes.groupby("scraped_at"), key=lambda s: s[0], reverse=True):
        own = own.set_index("date")
        if joined is None:
            joined = own
            continue
        shared, older = own.index.intersection(joined.index), own.index.difference(joined.index)
        added = own.loc[older].copy()
        for column in ("close", "adj_close"):
            newer, ours = joined.loc[shared, column], own.loc[shared, column]
            ratios = (newer / ours)[(newer > 0) & (ours > 0)]
            added[column] *= ratios.median() if len(ratios) else np.nan
        joined = pd.concat([joined, added])
    return joined.reset_index()[["ticker", "date", "close", "adj_close", "scraped_at"]]


def spliced_history(bars: DataFrame) -> DataFrame:
    """Closes of overlapping scrapes as one history per ticker, on the newest scrape's basis.

    A split or dividend between two scrapes shifts all prices of the older one,
    which would look like a jump where the newer one begins.  From newest to
    oldest, each scrape adds the dates that are still missing, times the median
    ratio of the history so far to its own values on the dates they share.
    Without a shared date with values above 0 the added values are null.

    ``bars`` are valid rows; a ticker's rows, trading days times scrapes, go to
    one task.
    """
    scrapes = latest_bars(bars, ("ticker", "date", "scraped_at")).select("ticker", "date", "close", "adj_close", "scraped_at")
    return scrapes.groupBy("ticker").applyInPandas(_spliced, scrapes.schema)


def with_emas(rows: DataFrame, key: list[str], order: str, value: str, spans: dict[str, int]) -> DataFrame:
    """Add recursive averages (the first value, then (1 - a) of the last average plus a of the value).

    ``spans`` maps column names to spans; a is 2 / (span + 1).  The recursion is
    linear, so within a block of rows it is a running sum of values times powers
    of 1 - a, and the average at the end of the block before adds its share.
    """
    series, block = Window.partitionBy(*key).orderBy(order), Window.partitionBy(*key, "_block").orderBy(order)
    row = F.row_number().over(series) - 1
    out = rows.withColumn("_row", row).withColumns({"_block": F.floor(F.col("_row") / EMA_BLOCK), "_at": F.col("_row") % EMA_BLOCK})
    share = {name: 2.0 / (span + 1) for name, span in spans.items()}
    power = lambda name, n: F.pow(F.lit(1.0 - share[name]), n)
    sums = {f"_{name}": F.sum(F.when(F.col("_row") == 0, F.col(value)).otherwise(share[name] * F.col(value)) * power(name, -F.col("_at"))).over(block)
            * power(name, F.col("_at")) for name in spans}
    out = out.withColumns(sums)
    before = out.withColumns({f"_{name}_before": F.when(F.col("_at") == 0, F.lag(f"_{name}").over(series)) for name in spans})
    start = {f"_{name}_start": F.coalesce(F.first(f"_{name}_before").over(block), F.lit(0.0)) for name in spans}
    final = {name: F.col(f"_{name}") + power(name, F.col("_at") + 1) * F.col(f"_{name}_start") for name in spans}
    return before.withColumns(start).withColumns(final).select(*rows.columns, *spans)


def add_indicators(bars: DataFrame, key: str | list[str] = "ticker", order: str = "date",
                   value: str = "close") -> DataFrame:
    """Technical indicators per series in trading-row order.

    ma7 and ma20 are trailing means (fewer rows at the start), sd20 the
    sample deviation of the last 20 rows, the bands ma20 +- 2 sd20, ema the
    span-20 recursive average seeded with the first value, macd the span-12
    minus span-26 average, log_momentum the log of the ratio to the previous
    value.  All frames share one partitioning, so the plan has a single exchange.
    """
    keys = [key] if isinstance(key, str) else key
    w = Window.partitionBy(*keys).orderBy(order)
    x = F.col(value)
    trailing = lambda n: w.rowsBetween(-(n - 1), 0)
    staged = bars.select("*", F.avg(x).over(trailing(SHORT_MA)).alias("ma7"), F.avg(x).over(trailing(LONG_MA)).alias("ma20"),
                         F.stddev_samp(x).over(trailing(LONG_MA)).alias("sd20"), F.lag(x).over(w).alias("_prev"))
    smooth = with_emas(staged, keys, order, value, {"ema": EMA_SPAN, "_fast": MACD_FAST, "_slow": MACD_SLOW})
    return smooth.select(
        *bars.columns, "ma7", "ma20", (F.col("_fast") - F.col("_slow")).alias("macd"), "sd20",
        (F.col("ma20") + BAND_WIDTH * F.col("sd20")).alias("upper_band"),
        (F.col("ma20") - BAND_WIDTH * F.col("sd20")).alias("lower_band"),
        "ema", F.ln(F.try_divide(x, F.col("_prev"))).alias("log_momentum"))


def prepare_prices(raw: DataFrame) -> DataFrame:
    """Clean, typed, merged daily bars with indicators, one row per (ticker, date).

    Valid rows are hash-partitioned by ticker once; the merge on
    (ticker, date) and the per-ticker windows both reuse that partitioning,
    so the plan has a single exchange.  A ticker's rows are bounded by its
    trading days times its scrapes.
    """
    merged = latest_bars(valid_bars(raw).repartition("ticker")).drop("scraped_at")
    return add_indicators(merged).select(*PROCESSED_COLUMNS)

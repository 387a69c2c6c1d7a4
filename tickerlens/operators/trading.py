"""What trading on a daily signal would have gained."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARE = 5


def long_short_gains(table: DataFrame, signal: str = "sentiment", price: str = "adj_close") -> DataFrame:
    """Buy the fifth of the tickers with the highest signal each day and sell the lowest fifth short.

    ``table`` has one row per (ticker, date).  The signal is known after the
    close, so a trade opens at the ticker's next row and ends at the one after.
    A ticker counts on a date if both rows exist with prices above 0; dates
    with fewer than two such tickers have no row.  Signals are compared to 9
    decimals, ties go by ticker.  ``wealth`` is what 1 has become by the end of
    the date's trades, without costs.
    """
    rows, day = Window.partitionBy("ticker").orderBy("date"), Window.partitionBy("date")
    ahead = table.select("ticker", "date", F.round(signal, 9).alias("signal"), F.lead(price, 1).over(rows).alias("opened"), F.lead(price, 2).over(rows).alias("closed"))
    trades = ahead.where("opened > 0 and closed > 0").select(
        "date", (F.col("closed") / F.col("opened") - 1).alias("gain"), F.count("*").over(day).alias("tickers"),
        F.row_number().over(day.orderBy(F.col("signal").desc(), "ticker")).alias("place"))
    k = F.greatest(F.lit(1), F.floor(F.col("tickers") / SHARE))
    daily = trades.where("tickers >= 2").groupBy("date", "tickers").agg(
        F.avg(F.when(F.col("place") <= k, F.col("gain"))).alias("long_gain"),
        F.avg(F.when(F.col("place") > F.col("tickers") - k, F.col("gain"))).alias("short_gain"), F.avg("gain").alias("market_gain"))
    # one row per trading day is left here, whatever the number of tickers
    return daily.withColumn("wealth", F.product(1 + F.col("long_gain") - F.col("short_gain")).over(Window.orderBy("date"))).select(
        "date", "tickers", "long_gain", "short_gain", "market_gain", "wealth")

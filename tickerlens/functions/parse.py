"""Safe parsers for scraped text cells and epoch timestamps.

Every parser returns NULL instead of raising, so a bad cell never fails a job
on a cluster; validation decides afterwards what to do with the row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date formats a price history page uses: 'Jan 2, 2024' or ISO '2024-01-02'.
PRICE_DATE_FORMATS = ("MMM d, yyyy", "yyyy-MM-dd")

# A plain decimal number once thousands separators are removed.  Text such
# as 'inf', 'NaN' or '1d' that a cast would accept is rejected by shape.
NUMBER_SHAPE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_price_date(text: Column) -> Column:
    """'MMM d, yyyy' or 'yyyy-MM-dd' text as a date; anything else is NULL."""
    s = F.trim(text)
    return F.coalesce(*[F.try_to_date(s, fmt) for fmt in PRICE_DATE_FORMATS])


def number_text(text: Column) -> Column:
    """The cell with thousands separators and surrounding blanks removed."""
    return F.trim(F.regexp_replace(text, ",", ""))


def is_number(text: Column) -> Column:
    """True when the cell holds a finite decimal number."""
    return F.coalesce(number_text(text).rlike(NUMBER_SHAPE), F.lit(False))


def parse_number(text: Column) -> Column:
    """A price cell as DOUBLE; bad or non-finite text becomes NULL."""
    value = F.when(is_number(text), number_text(text).try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) < float("inf")), value)


def parse_volume(text: Column) -> Column:
    """A volume cell as BIGINT; bad text becomes NULL."""
    return F.when(is_number(text), number_text(text).try_cast("decimal(38,6)").try_cast("bigint"))


def epoch_date(seconds: Column) -> Column:
    """UTC calendar day of epoch seconds, independent of the session zone."""
    return F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))


def epoch_time(seconds: Column) -> Column:
    """UTC time of day of epoch seconds as 'HH:mm:ss'; the fraction is dropped."""
    sod = F.pmod(F.floor(seconds).cast("long"), F.lit(86400))
    return F.format_string("%02d:%02d:%02d", (sod / 3600).cast("int"),
                           ((sod % 3600) / 60).cast("int"), (sod % 60).cast("int"))


def day_start_epoch(day: str) -> Column:
    """Epoch seconds of 00:00:00 UTC on an ISO day."""
    return F.unix_date(F.to_date(F.lit(day))).cast("double") * 86400

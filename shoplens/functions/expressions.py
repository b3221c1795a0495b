"""Built-in column expressions for event tables.

Everything here is a plain ``pyspark.sql.functions`` expression, so it runs
inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Price band edges in USD: a band includes its lower edge; the last band has no upper limit.
PRICE_BAND_EDGES = [0, 50, 100, 200, 500, 1000, 2000]
# Labels of the six bands, lowest first.
PRICE_BAND_LABELS = ["$0-50", "$50-100", "$100-200", "$200-500", "$500-1000", "$1000-2000"]

WHITE_SPACE = " \t\n\r\f\v"
#: A whole date and time, with a space or T between them and optionally a fraction and a zone.
FULL_TIME = r"^\s*\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?\s*(UTC|Z|[+-]\d{2}:?\d{2})?\s*$"
PLAIN_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

_SECONDS_PER_DAY = 86400
_SECONDS_PER_HOUR = 3600


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_to_null(c: Column | str) -> Column:
    """Trim surrounding white space; an empty result becomes null.

    Most values have none at either end, which is far cheaper to see than to
    trim a set of characters: white space sorts before every visible character.
    """
    text = _col(c)
    spaced = text < "!"
    for character in WHITE_SPACE:
        spaced = spaced | text.endswith(character)
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(~spaced, text).when(trimmed != "", trimmed)


def is_missing(c: Column | str, data_type: T.DataType) -> Column:
    """Null, or for string columns also the empty string."""
    col = _col(c)
    if isinstance(data_type, T.StringType):
        return col.isNull() | (col == "")
    return col.isNull()


def parse_timestamp(c: Column | str) -> Column:
    """Text to timestamp, null when it does not parse.

    Accepts ``2021-10-06 15:15:24 UTC`` as well as ISO text such as
    ``2021-10-06T15:15:24.000Z``; an impossible date such as day 32 is null, and
    so is a part of a time, such as ``12:30`` or ``2021``.
    """
    text = _col(c).cast("string")
    # The export's own form is told by its length and separators, as bytes; everything else by the pattern.
    data, usual = text.cast("binary"), (F.octet_length(text) == 23) & text.endswith(" UTC")
    for place, mark in [(5, b"-"), (8, b"-"), (11, b" "), (14, b":"), (17, b":")]:
        usual = usual & (F.substring(data, place, 1) == F.lit(mark))
    return F.when(usual | text.rlike(FULL_TIME), _col(c).try_cast(T.TimestampType()))


def to_number(c: Column | str, data_type: T.DataType) -> Column:
    """Cast to a number type; null when the value does not parse or does not fit.

    Never fails and never wraps around. Text cast to an integer type must be a
    plain integer ('12.7' and '5.5e8' are null). A number too large for a
    floating-point type is null, not infinite.
    """
    number = _col(c).try_cast(data_type)
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        return F.when(~number.isin(float("inf"), float("-inf")), number)
    return number


def plain_number(c: Column | str) -> Column:
    """Text that is a decimal number, else null: not ``10d``, ``0x1p3``, ``NaN`` or ``Infinity``."""
    return F.when(_col(c).rlike(PLAIN_NUMBER), _col(c))


def event_hour(ts: Column | str) -> Column:
    """UTC hour of day, 0 to 23, of a timestamp; null for a null timestamp.

    Computed from epoch seconds, so it does not depend on the session time zone.
    """
    secs = F.unix_seconds(_col(ts))
    return (F.pmod(secs, F.lit(_SECONDS_PER_DAY)) / F.lit(_SECONDS_PER_HOUR)).cast("int")


def event_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    secs = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(secs / F.lit(_SECONDS_PER_DAY)).cast("int"))


def main_category(c: Column | str = "categoryCode") -> Column:
    """Text before the first dot of a category path, or all of it without a dot."""
    return F.substring_index(_col(c), ".", 1)


def price_band_index(price: Column | str = "price") -> Column:
    """Index 0 to 5 of the price band; null for a null price."""
    p = _col(price)
    expr = None
    # Walk the inner edges from the top, so each test only needs a lower bound.
    for i in range(len(PRICE_BAND_EDGES) - 2, 0, -1):
        cond = p >= F.lit(PRICE_BAND_EDGES[i])
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    expr = expr.when(p.isNotNull(), F.lit(0))
    return expr.cast("int")


def price_band_label(index: Column | str) -> Column:
    """Label of a band index, such as ``$200-500``; null for a null index."""
    idx = _col(index)
    expr = None
    for i, label in enumerate(PRICE_BAND_LABELS):
        expr = F.when(idx == i, F.lit(label)) if expr is None else expr.when(idx == i, F.lit(label))
    return expr


def price_band(price: Column | str = "price") -> Column:
    """Label of the price band, such as ``$200-500``."""
    return price_band_label(price_band_index(price))


def as_percent(ratio: Column, decimals: int | None = None, half_even: bool = False) -> Column:
    """100 times a ratio, optionally rounded."""
    pct = ratio * F.lit(100.0)
    if decimals is None:
        return pct
    return F.bround(pct, decimals) if half_even else F.round(pct, decimals)

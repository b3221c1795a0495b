"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_text(text_col: str) -> Column:
    """The text column as a string; a missing text counts as an empty one."""
    return F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores appended until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def unit_interval(*parts: Column) -> Column:
    """A reproducible number in [0, 1) from the hash of the given columns."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) * F.lit(2.0**-53)

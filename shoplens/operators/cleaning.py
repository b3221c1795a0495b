"""Cleaning: raw export to staged events, staged events to the clean table.

Staging (no shuffle, one pass):

1. ``drop_missing_keys``  drop rows lacking time, type, product or user
2. ``cast_columns``       typed columns; unparseable or overflowing values become null
3. ``rename_columns``     snake_case to camelCase
4. ``trim_strings``       trim text, empty text becomes null

Cleaning (one shuffle, for the deduplication):

5. ``drop_duplicate_rows``  rows equal in all nine columns count once (nulls equal)
6. ``fill_defaults``        impute brand, category code, price and user
7. ``filter_valid_events``  positive price, product, real user, brand, known type

Repeats are removed before filling, so two rows that only become equal through
filling both stay. The deduplication hashes whole rows, so a hot product or
user does not concentrate rows in one task: repeated rows are at most a few
copies of one event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions import parse_timestamp, plain_number, to_number, trim_to_null
from shoplens.schema import (
    EVENT_COLUMNS,
    FILL_DEFAULTS,
    RAW_TO_STAGED,
    REQUIRED_RAW_COLUMNS,
    STAGED_TYPES,
    VALID_EVENT_TYPES,
)

STRING_COLUMNS = [c for c, t in STAGED_TYPES.items() if isinstance(t, T.StringType)]


def drop_missing_keys(raw: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop rows with a null in any required field; empty strings and zeros stay."""
    return raw.na.drop(how="any", subset=subset or REQUIRED_RAW_COLUMNS)


def _typed(c: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, T.TimestampType):
        return parse_timestamp(c)
    if isinstance(data_type, T.StringType):
        return c
    return to_number(c, data_type)


def cast_columns(df: DataFrame, names: dict[str, str] | None = None) -> DataFrame:
    """Cast event columns to their typed form, never failing and never wrapping.

    ``names`` maps each column of ``df`` to its staged name, which selects the
    type; by default the raw snake_case names are used, and camelCase names are
    recognised as they are.
    """
    names = names or {c: RAW_TO_STAGED.get(c, c) for c in df.columns}
    casts = {}
    for c in df.columns:
        target = STAGED_TYPES.get(names.get(c, c))
        if target is None or isinstance(target, T.StringType):
            continue
        fraction = isinstance(target, (T.FloatType, T.DoubleType))
        value = plain_number(c) if fraction and isinstance(df.schema[c].dataType, T.StringType) else F.col(c)
        casts[c] = _typed(value, target).alias(c)
    return df.withColumns(casts)


def rename_columns(df: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Rename snake_case event columns to camelCase, keeping column order."""
    mapping = mapping or RAW_TO_STAGED
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns and k != v})


def trim_strings(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Trim surrounding spaces of text columns; an empty result becomes null. Case is kept."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: trim_to_null(F.col(c)) for c in columns})


def staged_columns(raw: DataFrame) -> list[Column]:
    """The staged columns as expressions over raw columns: cast, renamed, text trimmed."""
    out = []
    for raw_name, name in RAW_TO_STAGED.items():
        target = STAGED_TYPES[name]
        expr = trim_to_null(F.col(raw_name)) if isinstance(target, T.StringType) else _typed(F.col(raw_name), target)
        out.append(expr.alias(name))
    return out


def stage_events(raw: DataFrame) -> DataFrame:
    """Raw export to staged events: required fields present, typed, renamed, trimmed.

    Equivalent to ``drop_missing_keys``, ``cast_columns``, ``rename_columns`` and
    ``trim_strings`` in that order, planned as one filter and one projection.
    """
    return drop_missing_keys(raw).select(*staged_columns(raw))


def row_hash(df: DataFrame, columns: list[str] | None = None, *before: Column) -> Column:
    """A 64-bit hash of a row's values over ``columns`` (all by default); equal rows hash alike.

    ``before`` is hashed first. A null alone leaves a hash as it is, so each value is followed by its
    column's number: rows that hold the same values in other columns differ.

    Float values are normalised first (-0.0 as 0.0, NaN as null), as Spark
    does for grouping keys, so rows that grouping treats as equal share a hash.
    """
    types = dict(df.dtypes)
    values = []
    for number, c in enumerate(columns or df.columns):
        if types[c] in ("float", "double"):
            values.append(F.when(~F.isnan(F.col(c)), F.col(c) + F.lit(0.0)))
        else:
            values.append(F.col(c))
        values.append(F.lit(number))
    return F.xxhash64(*before, *values)


def drop_duplicate_rows(df: DataFrame, hash_col: str | None = None) -> DataFrame:
    """One row per distinct row over all columns; nulls compare equal.

    ``hash_col`` names a column of ``df`` that already holds a hash of the row.

    Rows are shuffled by a hash of the whole row and deduplicated after the
    shuffle. Repeats are a small share of an export, so combining them before
    the shuffle would save little data and cost a hash table over every row
    in the reading tasks; and hashing whole rows keeps a hot product or user
    from making a hot task.
    """
    if hash_col:
        return df.repartition(hash_col).distinct()
    return df.withColumn("_row_hash", row_hash(df)).repartition("_row_hash").distinct().drop("_row_hash")


def fill_defaults(df: DataFrame, defaults: dict | None = None) -> DataFrame:
    """Fill nulls of brand, category code, price and user with the job's defaults.

    On text columns the defaults are filled as text ('0' for price and user).
    Empty strings are not nulls and are not filled.
    """
    return df.withColumns(filled_columns(df, defaults))


def filled_columns(df: DataFrame, defaults: dict | None = None) -> dict[str, Column]:
    """The filled expression of each column that has a default, typed like the column."""
    defaults = FILL_DEFAULTS if defaults is None else defaults
    types = dict(df.dtypes)
    fills = {}
    for c, v in defaults.items():
        if c not in types:
            continue
        if types[c] == "string":
            value = F.lit(v if isinstance(v, str) else _text_number(v))
        else:
            value = F.lit(v).cast(types[c])
        fills[c] = F.coalesce(F.col(c), value)
    return fills


def _text_number(v) -> str:
    """Default number as text: whole numbers without a decimal point ('0')."""
    if isinstance(v, float) and v.is_integer():
        return str(int(v))
    return str(v)


def valid_event_condition(event_types: list[str] | None = None) -> Column:
    """The clean table's validity test on filled, typed events; null counts as failed."""
    return valid_event_condition_on({}, event_types)


def valid_event_condition_on(cols: dict[str, Column], event_types: list[str] | None = None) -> Column:
    """Validity test where ``cols`` may supply the (filled) expression of any column."""
    types = event_types or VALID_EVENT_TYPES

    def c(name: str) -> Column:
        return cols.get(name, F.col(name))

    price, user, brand = c("price"), c("userId"), c("brand")
    cond = (
        (price > 0)
        & ~F.isnan(price)
        & c("productId").isNotNull()
        & user.isNotNull()
        & (user != 0)
        & brand.isNotNull()
        & (brand != "")
        & c("eventType").isin(*types)
    )
    return F.coalesce(cond, F.lit(False))


def filter_valid_events(df: DataFrame, event_types: list[str] | None = None) -> DataFrame:
    """Keep events with a positive, non-NaN price, a product, a non-zero user, a brand and a known type."""
    return df.where(valid_event_condition(event_types))


def clean_events(staged: DataFrame, defaults: dict | None = None) -> DataFrame:
    """Staged events to the clean table: deduplicate, fill with ``defaults``, filter (one projection, one filter)."""
    deduplicated = drop_duplicate_rows(staged)
    filled = filled_columns(deduplicated, defaults)
    return deduplicated.select(
        *[filled.get(c, F.col(c)).alias(c) for c in deduplicated.columns]
    ).where(valid_event_condition())


def clean_raw(raw: DataFrame, defaults: dict | None = None) -> DataFrame:
    """Raw export straight to the clean table."""
    return clean_events(stage_events(raw), defaults)


def clean_columns(raw: DataFrame, columns: list[str | Column], defaults: dict | None = None) -> DataFrame:
    """The given columns of the clean table, still a row per clean event.

    Rows count as repeats if all nine staged values are equal, as for the whole
    table. Only a 64-bit hash of those values is shuffled beside the columns.
    """
    staged = stage_events(raw)
    marked = staged.withColumn("_row_hash", row_hash(staged))
    # Equal rows are all valid or all not, so the test can come first.
    valid = marked.transform(fill_defaults, defaults).transform(filter_valid_events)
    return valid.select("_row_hash", *columns).transform(drop_duplicate_rows, "_row_hash").drop("_row_hash")


def stage_text(text: DataFrame) -> DataFrame:
    """Text export to typed staged events, without repeats removed or filling: trims, then casts."""
    return text.select(*EVENT_COLUMNS).transform(trim_strings, EVENT_COLUMNS).transform(cast_columns)


def clean_staged_text(text: DataFrame) -> DataFrame:
    """Clean events that arrive as nine text columns.

    Trim every value (empty becomes null), remove repeats on the trimmed text,
    fill defaults as text, cast, then keep valid rows. A time that does not
    parse leaves the row in place with a null time.
    """
    trimmed = text.select(*EVENT_COLUMNS).transform(trim_strings, EVENT_COLUMNS)
    return (
        trimmed.transform(drop_duplicate_rows)
        .transform(fill_defaults)
        .transform(cast_columns)
        .transform(filter_valid_events)
    )


# Reasons a staged event is rejected, in the order the tests are applied.
REJECT_REASONS = ["missing_field", "bad_price", "bad_product", "bad_user", "bad_brand", "bad_type"]


def rejection_reason(cols: dict[str, Column] | None = None, event_types: list[str] | None = None) -> Column:
    """First failed validity test of a filled, typed event, or null when it is valid.

    ``cols`` can supply the (filled) expression to test for any column.
    """
    cols = cols or {}
    types = event_types or VALID_EVENT_TYPES

    def c(name: str) -> Column:
        return cols.get(name, F.col(name))

    price, user, brand = c("price"), c("userId"), c("brand")
    return (
        F.when(price.isNull() | F.isnan(price) | (price <= 0), F.lit("bad_price"))
        .when(c("productId").isNull(), F.lit("bad_product"))
        .when(user.isNull() | (user == 0), F.lit("bad_user"))
        .when(brand.isNull() | (brand == ""), F.lit("bad_brand"))
        .when(~F.coalesce(c("eventType").isin(*types), F.lit(False)), F.lit("bad_type"))
    )


def rejected_events(raw: DataFrame) -> DataFrame:
    """Raw events the cleaning rejects, with staged (unfilled) values and the first failed rule.

    Rows missing a required field are listed with every repeat and reason
    ``missing_field``. Rows left after removing staged repeats that fail the
    validity test once filled are listed once each, with the first failed rule.
    Together with the clean rows, the second kind accounts for every
    deduplicated staged row.
    """
    any_missing = None
    for name in REQUIRED_RAW_COLUMNS:
        cond = F.col(name).isNull()
        any_missing = cond if any_missing is None else any_missing | cond
    missing = (
        raw.where(any_missing)
        .transform(cast_columns)
        .transform(rename_columns)
        .transform(trim_strings, STRING_COLUMNS)
        .select(*EVENT_COLUMNS)
        .withColumn("reason", F.lit("missing_field"))
    )
    deduplicated = stage_events(raw).transform(drop_duplicate_rows)
    reason = rejection_reason(filled_columns(deduplicated))
    invalid = deduplicated.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return missing.unionByName(invalid)

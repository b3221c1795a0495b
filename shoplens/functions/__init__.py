"""Column expressions shared by the operators."""

from shoplens.functions.expressions import (
    PRICE_BAND_EDGES,
    PRICE_BAND_LABELS,
    as_percent,
    event_hour,
    event_day,
    is_missing,
    main_category,
    parse_timestamp,
    plain_number,
    price_band,
    price_band_index,
    price_band_label,
    to_number,
    trim_to_null,
)

__all__ = [
    "PRICE_BAND_EDGES",
    "PRICE_BAND_LABELS",
    "as_percent",
    "event_day",
    "event_hour",
    "is_missing",
    "main_category",
    "parse_timestamp",
    "plain_number",
    "price_band",
    "price_band_index",
    "price_band_label",
    "to_number",
    "trim_to_null",
]

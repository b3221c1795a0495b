"""Readers and writers for event tables: Parquet tables and CSV exports."""
from shoplens.sources.tables import (
    read_event_export,
    read_job_runs,
    read_late_events,
    read_products,
    read_shop_events,
    read_table,
)

__all__ = [
    "read_event_export",
    "read_job_runs",
    "read_late_events",
    "read_products",
    "read_shop_events",
    "read_table",
]

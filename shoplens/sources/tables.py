"""Parquet tables of a data folder.

A data folder holds one Parquet table per name: ``shop_events`` (the raw
monthly export), ``late_events`` (a later delivery of the same export),
``event_export`` (staged events read back from a text export, all strings) and
``job_runs`` (the audit log of analytics job runs), and the ``products`` catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import types as T

from shoplens.schema import RAW_SCHEMA, TEXT_SCHEMA
from shoplens.storage import table_path


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """A Parquet table; with ``schema`` declared, no footer-reading job runs to infer it."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(data_dir, name))


def read_shop_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw monthly event export (snake_case, as stored)."""
    return read_table(spark, data_dir, "shop_events", RAW_SCHEMA)


def read_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """A later delivery of raw events, to merge into the clean table."""
    return read_table(spark, data_dir, "late_events", RAW_SCHEMA)


def read_event_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged events read back from a text export: nine string columns."""
    return read_table(spark, data_dir, "event_export", TEXT_SCHEMA)


def read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product catalogue: one row per product with name, list price and category path."""
    return read_table(spark, data_dir, "products")


def read_job_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit log of analytics job runs."""
    return read_table(spark, data_dir, "job_runs")

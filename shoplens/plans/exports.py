"""Exports of event tables as one CSV file with a header.

The file is read back with the declared types to check the round trip; the
rows read back are the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.schema import STAGED_SCHEMA
from shoplens.sources.csv import read_csv_typed, write_csv_file


def export_staged_csv(spark: SparkSession, staged: DataFrame, folder: str) -> DataFrame:
    """Write staged events into ``folder`` as one CSV file, replacing its content.

    Rows are written as they are staged, without a shuffle, and keep their order.
    """
    write_csv_file(staged, folder, keep_spaces=True)
    return read_csv_typed(spark, folder, STAGED_SCHEMA)


def export_clean_csv(spark: SparkSession, clean: DataFrame, folder: str) -> DataFrame:
    """Write clean events into ``folder`` as one CSV file, replacing its content."""
    write_csv_file(clean, folder, keep_spaces=True)
    return read_csv_typed(spark, folder, STAGED_SCHEMA)

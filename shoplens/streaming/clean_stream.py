"""Clean raw events as they stream in, and keep counters up to date.

Two ways to remove repeats "however far apart they arrive":

* ``start_clean_stream`` appends each micro-batch to the stored clean table
  through the same anti-join as a batch merge (see
  ``shoplens.plans.clean_table``). The table itself is the memory of rows
  seen, so no streaming state grows with the data, and a replayed batch
  appends nothing twice.
* ``start_clean_stream`` can also keep counters: each micro-batch's new
  rows, found against the table, are counted before they are appended.
  These counters need no streaming state at all, which makes this the way
  to count a stream of any size.
* The stand-alone counters (``start_count_stream``)
  remove repeats with ``dropDuplicates`` over the nine staged columns.
  Without a watermark its state keeps every distinct row, partitioned across
  the shuffle partitions; use the RocksDB state store provider for large
  streams.
* The session funnel (``start_funnel_stream``) comes out the same with repeats
  as without, so it leaves them in and needs no memory of rows.

No row is dropped for lateness: late events count for the hour, day or
session they happened in.

Counters write, per micro-batch, the change of each count into an append-only
table tagged with the batch id. A batch replayed after a failure writes the
same rows with the same id, so reading the table keeps one copy per
(batch id, key) and sums: restarts never double count, and nothing is ever
deleted.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.operators.cleaning import fill_defaults, filter_valid_events, stage_events
from shoplens.operators.sessions import conversion_funnel
from shoplens.plans.clean_table import STORED_SCHEMA, append_clean_rows, new_clean_rows, not_yet_stored
from shoplens.schema import EVENT_COLUMNS, RAW_SCHEMA


def read_event_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Raw events arriving as Parquet files in ``folder``, oldest file first."""
    reader = spark.readStream.schema(RAW_SCHEMA).option("latestFirst", False)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def _writer(df: DataFrame, checkpoint: str, available_now: bool):
    w = df.writeStream.option("checkpointLocation", checkpoint)
    return w.trigger(availableNow=True) if available_now else w


def _path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def _files(spark: SparkSession, path: str):
    """The file system that holds ``path``."""
    return _path(spark, path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _complete_write(spark: SparkSession, folder: str) -> str | None:
    """A folder in ``folder`` to which Spark has written everything, if there is one."""
    marks = _files(spark, folder).globStatus(_path(spark, f"{folder}/*/_SUCCESS"))
    return marks[0].getPath().getParent().toString() if marks else None


def start_clean_stream(raw_stream: DataFrame, table_path: str, checkpoint: str,
                       available_now: bool = False, counters: dict | None = None) -> StreamingQuery:
    """Append each micro-batch's new clean rows to the stored clean table.

    ``counters`` maps a deltas folder to the keys to count there (output names
    to Column expressions over clean rows, as for ``start_count_stream``). A
    row counts once, in the batch that first stores it; ``read_counts`` reads
    the totals. A batch's new rows are first written beside the checkpoint, then
    counted, then appended. A batch replayed after a failure takes the same new
    rows again, even if some of them are stored by now: it writes the same
    counts under the same batch id and appends only what is missing.
    """
    counters = counters or {}

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if not counters:
            append_clean_rows(new_clean_rows(spark, stage_events(batch), table_path), table_path)
            return
        folder = os.path.join(checkpoint, "new_rows", str(batch_id))
        written = _complete_write(spark, folder)
        made_here = None
        if written is None:
            written = made_here = os.path.join(folder, uuid.uuid4().hex)
            new_clean_rows(spark, stage_events(batch), table_path).write.parquet(written)
        fresh = spark.read.schema(STORED_SCHEMA).parquet(written)
        for deltas_path, keys in counters.items():
            _write_deltas(fresh.select(*[expr.alias(name) for name, expr in keys.items()]), list(keys), batch_id, deltas_path)
        append_clean_rows(fresh if made_here else not_yet_stored(spark, fresh, table_path), table_path)
        if made_here:
            _files(spark, made_here).delete(_path(spark, made_here), True)

    return _writer(raw_stream, checkpoint, available_now).foreachBatch(merge_batch).start()


def _write_deltas(keyed: DataFrame, keys: list[str], batch_id: int, deltas_path: str) -> None:
    """Append one batch's count per key, tagged with the batch id."""
    counts = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))
    counts.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(deltas_path)


def clean_event_stream(raw_stream: DataFrame) -> DataFrame:
    """Streaming clean events: staged, repeats removed for good, filled and filtered."""
    staged = stage_events(raw_stream)
    return staged.dropDuplicates(EVENT_COLUMNS).transform(fill_defaults).transform(filter_valid_events)


def start_count_stream(raw_stream: DataFrame, keys: dict, deltas_path: str, checkpoint: str,
                       available_now: bool = False) -> StreamingQuery:
    """Keep event counts per key up to date; ``keys`` maps output names to Column expressions."""
    clean = clean_event_stream(raw_stream).select(*[expr.alias(name) for name, expr in keys.items()])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _write_deltas(batch, list(keys), batch_id, deltas_path)

    return _writer(clean, checkpoint, available_now).foreachBatch(write_batch).start()


def read_counts(spark: SparkSession, deltas_path: str, keys: list[str]) -> DataFrame:
    """Current counts per key: one copy per (batch, key) of the per-batch changes, summed."""
    deltas = spark.read.parquet(deltas_path)
    once = deltas.dropDuplicates(["batch_id", *keys])
    return once.groupBy(*keys).agg(F.sum("count").cast("bigint").alias("count"))


def start_funnel_stream(raw_stream: DataFrame, facts_path: str, checkpoint: str,
                        available_now: bool = False) -> StreamingQuery:
    """Keep the view / cart / purchase session funnel up to date, judged by event time.

    The funnel depends only on a session's first view, last purchase and cart
    times. Each micro-batch appends those of its own events. Repeated events and
    replayed batches change none of them, so the stream needs no state.
    """
    clean = stage_events(raw_stream).transform(fill_defaults).transform(filter_valid_events)
    kind, time = F.col("eventType"), F.col("eventTime")
    timed = clean.where(F.col("userSession").isNotNull() & time.isNotNull()).select("userSession", "eventType", "eventTime")

    def write_facts(batch: DataFrame, batch_id: int) -> None:
        per_step = batch.groupBy("userSession", "eventType", F.when(kind == "cart", time).alias("cart")).agg(
            F.when(kind == "purchase", F.max(time)).otherwise(F.min(time)).alias("eventTime")
        )
        per_step.drop("cart").write.mode("append").parquet(facts_path)

    return _writer(timed, checkpoint, available_now).foreachBatch(write_facts).start()


def read_funnel(spark: SparkSession, facts_path: str) -> DataFrame:
    """The current funnel rows from what the batches noted of each session."""
    return conversion_funnel(spark.read.parquet(facts_path))


def run_to_end(start: Callable[[], StreamingQuery]) -> None:
    """Start a query with an available-now trigger and wait until it has processed everything."""
    query = start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(str(error))


__all__ = [
    "clean_event_stream",
    "read_counts",
    "read_event_stream",
    "read_funnel",
    "run_to_end",
    "start_clean_stream",
    "start_count_stream",
    "start_funnel_stream",
]

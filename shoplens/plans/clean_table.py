"""The stored clean event table: build it, merge late deliveries into it, export it.

Layout: Parquet, partitioned by the UTC day of the event (``event_date``), with
a lineage flag per filled column, such as ``brand_imputed``. Rows carry no key,
so a row's identity is its staged (pre-fill) value in all nine columns, which
the flags recover from a stored row. The fill values that a table was written
with are noted beside its data, and every merge into it fills with them.

A merge stages the new rows, removes repeats among them, fills and filters
them, and appends only those whose staged identity is not already stored. Only
the day partitions the new rows fall in are read for that anti-join, so a late
delivery touching the last three days of a month reads three partitions, not
the month. Rerunning a merge appends nothing, which is also what makes a
retried or replayed merge safe.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from shoplens.functions import event_day
from shoplens.operators.cleaning import (
    drop_duplicate_rows,
    fill_defaults,
    filled_columns,
    filter_valid_events,
    row_hash,
    stage_events,
    valid_event_condition_on,
)
from shoplens.schema import CLEAN_SCHEMA, EVENT_COLUMNS, FILL_DEFAULTS
from shoplens.storage import shared_dir, written_once

PARTITION_COLUMN = "event_date"
#: Flags that tell whether a row's value in a column was filled.
LINEAGE = {"brand_imputed": "brand", "category_imputed": "categoryCode", "price_imputed": "price", "user_imputed": "userId"}
#: Folder in the table's own that notes its fill values; Spark skips it when it reads the table.
FILLS = "_fills"
STORED_SCHEMA = T.StructType(
    list(CLEAN_SCHEMA.fields)
    + [T.StructField(c, T.BooleanType(), True) for c in LINEAGE]
    + [T.StructField(PARTITION_COLUMN, T.DateType(), True)]
)


def clean_for_storage(staged_distinct: DataFrame, defaults: dict | None = None) -> DataFrame:
    """Distinct staged rows to clean rows, filled with ``defaults``, with lineage flags and the day partition."""
    flagged = staged_distinct.withColumns({flag: F.col(c).isNull() for flag, c in LINEAGE.items()})
    return (
        flagged.transform(fill_defaults, defaults)
        .transform(filter_valid_events)
        .withColumn(PARTITION_COLUMN, event_day("eventTime"))
        .select(*EVENT_COLUMNS, *LINEAGE, PARTITION_COLUMN)
    )


#: Rows per writing task, and so most rows per file: removing repeats among them takes some hundred megabytes of memory.
ROWS_PER_FILE = 250_000


def _clustered(staged: DataFrame, files_per_day: int | None, tasks: int) -> DataFrame:
    """Distinct staged rows, clustered by day for the partitioned write.

    The deduplication groups by the nine columns plus the day and a hash of the
    row, which are functions of them. Dealing rows out by ranges of (day, hash)
    satisfies that grouping, so one shuffle both removes repeats and clusters
    rows by day. The ranges hold about equally many rows, however busy a day is.
    With ``files_per_day`` each day is dealt to so many tasks instead.
    """
    keyed = staged.withColumns({PARTITION_COLUMN: event_day("eventTime"), "_hash": row_hash(staged, EVENT_COLUMNS)})
    if files_per_day:
        dealt = keyed.withColumn("_hash", F.pmod("_hash", F.lit(files_per_day))).repartition(PARTITION_COLUMN, "_hash")
    else:
        dealt = keyed.repartitionByRange(tasks, PARTITION_COLUMN, "_hash")
    return dealt.distinct().drop("_hash", PARTITION_COLUMN)


def _write(rows: DataFrame, path: str, mode: str) -> None:
    rows.write.mode(mode).option("partitionOverwriteMode", "static").partitionBy(PARTITION_COLUMN).parquet(path)


def append_clean_rows(rows: DataFrame, path: str) -> None:
    """Append rows in the stored layout (as ``new_clean_rows`` returns them) to the table."""
    _write(rows, path, "append")


def write_clean_table(raw: DataFrame, path: str, files_per_day: int | None = None,
                      rows_per_file: int = ROWS_PER_FILE, defaults: dict | None = None) -> None:
    """Clean raw events and store them at ``path``, replacing what was there.

    Missing values are filled with ``defaults`` (column to value), by default the job's own.

    Each day is written by ``files_per_day`` tasks, or by default by as many
    as its rows need at about ``rows_per_file`` per task, so busy days do not make
    large files or slow tasks. Overwriting makes a rerun after a stop leave
    neither partial nor doubled rows.
    """
    tasks = 1 if files_per_day else max(1, -(-raw.count() // rows_per_file))
    rows = clean_for_storage(_clustered(stage_events(raw), files_per_day, tasks), defaults)
    _write(rows, path, "overwrite")
    noted = raw.sparkSession.createDataFrame([(json.dumps(FILL_DEFAULTS if defaults is None else defaults),)], "fills string")
    noted.write.mode("overwrite").text(os.path.join(path, FILLS))


def table_fills(spark: SparkSession, path: str) -> dict:
    """The fill values that the table at ``path`` was written with; the job's own if it notes none."""
    noted = os.path.join(path, FILLS)
    return json.loads(spark.read.text(noted).first()[0]) if _exists(spark, noted) else FILL_DEFAULTS


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """The stored table with its lineage flags and day partition."""
    return spark.read.schema(STORED_SCHEMA).parquet(path)


def read_clean_table(spark: SparkSession, path: str, start=None, end=None) -> DataFrame:
    """The clean table's nine columns, optionally only events with start <= eventTime < end.

    A time range also filters the day partitions, so only the days it covers
    are listed and read. Bounds are timestamps (UTC) or text Spark casts to one.
    """
    stored = read_stored(spark, path)
    if start is not None:
        lo = F.lit(start).cast("timestamp")
        stored = stored.where((F.col(PARTITION_COLUMN) >= event_day(lo)) & (F.col("eventTime") >= lo))
    if end is not None:
        hi = F.lit(end).cast("timestamp")
        stored = stored.where((F.col(PARTITION_COLUMN) <= event_day(hi)) & (F.col("eventTime") < hi))
    return stored.select(*EVENT_COLUMNS)


def _staged_identity(stored: DataFrame) -> DataFrame:
    """Recover the staged (pre-fill) values of stored rows."""
    return stored.withColumns({c: F.when(~F.col(flag), F.col(c)) for flag, c in LINEAGE.items()})


def _with_mark(staged: DataFrame) -> DataFrame:
    """Two 64-bit hashes of each row's nine staged values in one column ``_mark``; they stand for the row in joins."""
    return staged.withColumn("_mark", F.struct(*[row_hash(staged, EVENT_COLUMNS, F.lit(i)) for i in (1, 2)]))


def _null_safe_match(left: str, right: str, columns: list[str]) -> Column:
    """Equality of two aliased sides on every column, nulls equal."""
    cond = None
    for c in columns:
        term = F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
        cond = term if cond is None else cond & term
    return cond


def new_clean_rows(spark: SparkSession, staged: DataFrame, path: str) -> DataFrame:
    """Clean rows of ``staged`` whose staged identity is not yet stored at ``path``, filled as that table is.

    Reads only the day partitions that ``staged`` falls in. The list of days
    is bounded by the calendar, not by the data. Rows are dealt out by their
    mark once, both to remove repeats and to find those already stored.
    """
    distinct = drop_duplicate_rows(_with_mark(staged), "_mark")
    return clean_for_storage(_not_stored(spark, distinct, staged, path), table_fills(spark, path))


def not_yet_stored(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Those of ``rows``, in the stored layout, that the table at ``path`` lacks."""
    staged = _staged_identity(rows).select(*EVENT_COLUMNS)
    return clean_for_storage(_not_stored(spark, _with_mark(staged), staged, path), table_fills(spark, path))


def _not_stored(spark: SparkSession, marked: DataFrame, staged: DataFrame, path: str) -> DataFrame:
    """The staged values of ``marked`` rows that the table lacks; ``staged`` holds the same events and tells their days."""
    if not _exists(spark, path):
        return marked.select(*EVENT_COLUMNS)
    days = [r[0] for r in staged.select(event_day("eventTime")).distinct().collect()]
    known = [d for d in days if d is not None]
    part = F.col(PARTITION_COLUMN)
    keep = part.isin(known) if known else F.lit(False)
    if None in days:
        keep = keep | part.isNull()
    # The stored rows are many, so only their marks are shuffled.
    existing = _with_mark(_staged_identity(read_stored(spark, path).where(keep))).select("_mark")
    return marked.join(existing, "_mark", "left_anti").select(*EVENT_COLUMNS)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def merge_events(spark: SparkSession, raw: DataFrame, path: str) -> int:
    """Merge a delivery of raw events into the stored clean table; returns rows appended.

    A row equal after staging to a stored row, or to an earlier row of the same
    delivery, adds nothing; any other valid row is added whatever its day.
    Repeating the merge is a no-op.
    """
    # Written once and counted there: a session that has observed a query can no longer apply MLlib's regressions.
    fresh = written_once(new_clean_rows(spark, stage_events(raw), path), "merge_new_rows")
    _write(fresh, path, "append")
    return fresh.count()


def late_delivery_profile(spark: SparkSession, main_raw: DataFrame, late_raw: DataFrame) -> DataFrame:
    """Per UTC event day of a late delivery: its distinct staged rows, how many
    repeat a row of the main export, how many are new, and how many of those
    pass the validity test (the rows a merge adds when the main export is stored).

    The delivery is deduplicated and materialised once, and compared with the
    main export's rows of the same days.
    """
    shared_dir(spark)
    late = (
        drop_duplicate_rows(stage_events(late_raw))
        .withColumn(PARTITION_COLUMN, event_day("eventTime"))
        .checkpoint(eager=True)
    )
    main = stage_events(main_raw).withColumn(PARTITION_COLUMN, event_day("eventTime"))
    keys = EVENT_COLUMNS + [PARTITION_COLUMN]
    # Only main rows of the delivery's days can be re-sent ones; the list of days is bounded by the calendar.
    days = [r[0] for r in late.select(PARTITION_COLUMN).distinct().collect()]
    known = [d for d in days if d is not None]
    keep = F.col(PARTITION_COLUMN).isin(known) if known else F.lit(False)
    if any(d is None for d in days):
        keep = keep | F.col(PARTITION_COLUMN).isNull()
    seen = drop_duplicate_rows(main.where(keep)).withColumn("_resent", F.lit(True)).alias("s")
    flagged = late.alias("l").join(seen, _null_safe_match("l", "s", keys), "left").select(
        *[F.col(f"l.{c}") for c in keys], F.coalesce(F.col("s._resent"), F.lit(False)).alias("resent")
    )
    valid = valid_event_condition_on(filled_columns(flagged))
    return flagged.groupBy(PARTITION_COLUMN).agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.count_if("resent").alias("resent_rows"),
        F.count_if(~F.col("resent")).alias("new_rows"),
        F.count_if(~F.col("resent") & valid).alias("new_valid_rows"),
    ).withColumnRenamed(PARTITION_COLUMN, "day")


def late_arrival_hours(main_raw: DataFrame, late_raw: DataFrame) -> DataFrame:
    """How far before the main export's last event the late delivery's events lie.

    Per whole hour back from that last event (``hours_before_end``, negative for
    events after it, null for events without a readable time): the distinct
    staged late rows, and the share of dated late rows at most that many hours
    back. A merge that must take in ``share_within`` of a delivery has to
    reach that many hours into the stored table.

    The end time is a scalar subquery. The grouped table has one row per hour
    the delivery spans, so the running share is a window over a small table.
    """
    end = stage_events(main_raw).agg(F.max("eventTime")).scalar()
    late = drop_duplicate_rows(stage_events(late_raw))
    hours = F.floor((F.unix_micros(end) - F.unix_micros("eventTime")) / F.lit(3_600_000_000)).cast("long")
    counts = late.groupBy(hours.alias("hours_before_end")).agg(F.count(F.lit(1)).alias("late_rows"))
    dated = F.col("hours_before_end").isNotNull()
    running = Window.partitionBy(dated).orderBy("hours_before_end").rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy(dated)
    share = F.sum("late_rows").over(running) / F.sum("late_rows").over(total)
    return counts.withColumn("share_within", F.when(dated, share))

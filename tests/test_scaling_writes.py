"""Work on large tables is spread over tasks: files written by several, read by several, and streams without state."""

import glob
import os

from pyspark.sql import functions as F

from shoplens.operators import cleaning, profile
from shoplens.plans import clean_table, exports, summaries
from shoplens.storage import shared_dir
from shoplens.streaming import clean_stream as cs
from tests.events import raw_frame


def _busy_day(spark, n=400):
    """Made-up distinct events, all on one day."""
    rows = [(f"2019-11-03 10:{i % 60:02d}:00 UTC", "view", 300 + i, 1, "a.b", "x", 5.0, 7, f"s{i % 50}") for i in range(n)]
    return raw_frame(spark, rows)


def _rows(df):
    return sorted(map(str, df.collect()))


def test_tasks_of_a_busy_day_get_equal_shares(spark):
    staged = cleaning.stage_events(_busy_day(spark))
    dealt = clean_table._clustered(staged, None, 8)
    sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 400 and max(sizes) <= 100


def test_sessions_of_a_busy_day_are_dealt_to_several_tasks(spark, scratch):
    path = os.path.join(scratch, "clean")
    clean_table.write_clean_table(_busy_day(spark), path)
    found = summaries.daily_sessions(clean_table.read_stored(spark, path), events_per_task=50)
    assert found.count() == 50 and found.select(F.spark_partition_id()).distinct().count() > 2


def test_an_empty_table_gives_a_csv_file_with_a_header(spark, scratch):
    staged = cleaning.stage_events(_busy_day(spark)).where("productId < 0")
    assert exports.export_staged_csv(spark, staged, os.path.join(scratch, "none")).count() == 0
    (name,) = [n for n in os.listdir(os.path.join(scratch, "none")) if n.endswith(".csv")]
    with open(os.path.join(scratch, "none", name)) as file:
        assert file.read().strip() == ",".join(staged.columns)


def test_stage_counts_compare_rows_in_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(profile, "ROWS_PER_TASK", 100)
    raw = _busy_day(spark)
    counts = profile.cleaning_stage_counts(raw.union(raw.limit(30)))
    assert [r["rows"] for r in counts.collect()] == [430, 430, 400, 400]
    assert "_hash" in counts._jdf.queryExecution().toString()


def test_the_funnel_stream_keeps_no_state(spark, scratch):
    source, facts, checkpoint = (os.path.join(scratch, n) for n in ("in", "facts", "checkpoint"))
    _busy_day(spark).write.parquet(source)
    cs.run_to_end(lambda: cs.start_funnel_stream(cs.read_event_stream(spark, source), facts, checkpoint, available_now=True))
    assert not os.path.exists(os.path.join(checkpoint, "state"))
    assert [r.sessions for r in cs.read_funnel(spark, facts).collect()] == [50, 0, 0]
    assert spark.read.parquet(facts).count() == 50


def test_a_cleaning_stream_writes_its_rows_only_to_the_table(spark, scratch):
    source, table, checkpoint = (os.path.join(scratch, n) for n in ("in", "table", "checkpoint"))
    _busy_day(spark).union(_busy_day(spark, 50)).coalesce(1).write.parquet(source)
    _busy_day(spark, 450).coalesce(1).write.mode("append").parquet(source)
    others = os.path.join(shared_dir(spark).removeprefix("file:"), "shoplens")
    before = sorted(glob.glob(f"{others}/merge_*/*"))
    stream = cs.read_event_stream(spark, source, files_per_trigger=1)
    cs.run_to_end(lambda: cs.start_clean_stream(stream, table, checkpoint, available_now=True))
    assert clean_table.read_clean_table(spark, table).count() == 450
    assert sorted(glob.glob(f"{others}/merge_*/*")) == before

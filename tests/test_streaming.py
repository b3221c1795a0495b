"""Streaming cleaning and counters: equal to the batch result, and restart-safe."""

import os

import pytest
from pyspark.sql import functions as F

from shoplens.operators import cleaning, profile, sessions
from shoplens.plans import clean_table
from shoplens.streaming import clean_stream as cs
from tests.events import HAND_ROWS, raw_frame


def _drop(spark, rows, folder):
    raw_frame(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_clean_stream_restarts_without_doubling(spark, scratch):
    source, table, ckpt = (os.path.join(scratch, n) for n in ("in", "table", "ckpt"))
    _drop(spark, HAND_ROWS[:10], source)

    def run():
        stream = cs.read_event_stream(spark, source, files_per_trigger=1)
        cs.run_to_end(lambda: cs.start_clean_stream(stream, table, ckpt, available_now=True))

    run()
    # The second delivery repeats a row of the first and adds the rest.
    _drop(spark, HAND_ROWS[1:], source)
    run()
    run()
    expected = cleaning.clean_raw(raw_frame(spark))
    assert _multiset(clean_table.read_clean_table(spark, table)) == _multiset(expected)


def test_counters_and_funnel_match_batch(spark, scratch):
    source = os.path.join(scratch, "in")
    # Made-up session whose cart arrives in a later file than the view it follows.
    rows = list(HAND_ROWS) + [("2019-11-02 10:00:00 UTC", "view", 120, 1, "a.b", "x", 9.0, 8, "s8")]
    late = [("2019-11-02 10:05:00 UTC", "cart", 120, 1, "a.b", "x", 9.0, 8, "s8"),
            ("2019-11-02 10:09:00 UTC", "purchase", 120, 1, "a.b", "x", 9.0, 8, "s8")]
    _drop(spark, rows[:8], source)
    _drop(spark, late, source)
    _drop(spark, rows[8:], source)
    everything = raw_frame(spark, rows + late)

    def counts(keys):
        deltas, ckpt = os.path.join(scratch, "d-" + "-".join(keys)), os.path.join(scratch, "c-" + "-".join(keys))
        for _ in range(2):
            stream = cs.read_event_stream(spark, source, files_per_trigger=1)
            cs.run_to_end(lambda: cs.start_count_stream(stream, keys, deltas, ckpt, available_now=True))
        return cs.read_counts(spark, deltas, list(keys))

    hourly = counts({"hour": F.hour("eventTime")})
    assert _multiset(hourly) == _multiset(profile.hourly_activity(cleaning.clean_raw(everything)))

    deltas, ckpt = os.path.join(scratch, "funnel"), os.path.join(scratch, "funnel-ckpt")
    stream = cs.read_event_stream(spark, source, files_per_trigger=1)
    cs.run_to_end(lambda: cs.start_funnel_stream(stream, deltas, ckpt, available_now=True))
    assert _multiset(cs.read_funnel(spark, deltas)) == _multiset(sessions.conversion_funnel(cleaning.clean_raw(everything)))


def test_clean_stream_counters_count_each_row_once_across_replays(spark, scratch):
    source, table, ckpt = (os.path.join(scratch, n) for n in ("in", "table", "ckpt"))
    hourly, types = os.path.join(scratch, "hourly"), os.path.join(scratch, "types")
    counters = {hourly: {"hour": F.hour("eventTime")}, types: {"eventType": F.col("eventType")}}

    def run():
        stream = cs.read_event_stream(spark, source, files_per_trigger=1)
        cs.run_to_end(lambda: cs.start_clean_stream(stream, table, ckpt, available_now=True, counters=counters))

    _drop(spark, HAND_ROWS[:10], source)
    run()
    # The second delivery repeats rows of the first and adds the rest.
    _drop(spark, HAND_ROWS[1:], source)
    run()
    # Forget that the last batch finished, as after a failure before its commit:
    # the restart replays it against a table that already holds its rows.
    commits = os.path.join(ckpt, "commits")
    last = max((n for n in os.listdir(commits) if n.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    if os.path.exists(os.path.join(commits, f".{last}.crc")):
        os.remove(os.path.join(commits, f".{last}.crc"))
    run()

    clean = cleaning.clean_raw(raw_frame(spark))
    assert _multiset(clean_table.read_clean_table(spark, table)) == _multiset(clean)
    assert _multiset(cs.read_counts(spark, hourly, ["hour"])) == _multiset(profile.hourly_activity(clean))
    expected_types = clean.groupBy("eventType").agg(F.count(F.lit(1)).alias("count"))
    assert _multiset(cs.read_counts(spark, types, ["eventType"])) == _multiset(expected_types)


def test_counters_survive_a_stop_after_part_of_an_append(spark, scratch, monkeypatch):
    source, table, ckpt, hourly = (os.path.join(scratch, n) for n in ("in", "table", "ckpt", "hourly"))
    counters = {hourly: {"hour": F.hour("eventTime")}}
    _drop(spark, HAND_ROWS, source)

    def run():
        stream = cs.read_event_stream(spark, source)
        cs.run_to_end(lambda: cs.start_clean_stream(stream, table, ckpt, available_now=True, counters=counters))

    def stop_halfway(rows, path):
        clean_table.append_clean_rows(rows.orderBy("eventTime").limit(2), path)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(cs, "append_clean_rows", stop_halfway)
        patched.setattr(cs, "run_to_end", lambda start: start().awaitTermination())
        with pytest.raises(Exception, match="stopped"):
            run()
    assert clean_table.read_clean_table(spark, table).count() == 2
    run()
    clean = cleaning.clean_raw(raw_frame(spark))
    assert _multiset(clean_table.read_clean_table(spark, table)) == _multiset(clean)
    assert _multiset(cs.read_counts(spark, hourly, ["hour"])) == _multiset(profile.hourly_activity(clean))

"""The stored clean table, merges, exports and the audit log."""

import os

from shoplens.operators import cleaning
from shoplens.plans import clean_table, exports
from shoplens.schema import RAW_SCHEMA
from shoplens.sources import read_late_events, read_shop_events
from tests.events import HAND_ROWS, raw_frame


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_merge_equals_cleaning_the_union_and_is_idempotent(spark, scratch):
    main = raw_frame(spark, HAND_ROWS[:6])
    # Made-up late delivery: a re-sent row, a row equal only after filling, a new old event.
    late_rows = [
        HAND_ROWS[0],
        ("2019-11-01 09:00:00 UTC", "view", 102, 12, None, "Realme", 200.0, 2, "s2"),
        ("2019-10-02 08:00:00 UTC", "cart", 109, 12, "kids.toys", "zed", 15.0, 9, "s9"),
        ("2019-10-02 08:00:00 UTC", "cart", 109, 12, "kids.toys", "zed", 15.0, 9, "s9"),
        (None, "view", 110, 12, "kids.toys", "zed", 15.0, 9, "s9"),
    ]
    late = raw_frame(spark, late_rows)
    path = os.path.join(scratch, "clean")
    clean_table.write_clean_table(main, path)
    added = clean_table.merge_events(spark, late, path)
    expected = cleaning.clean_raw(main.unionByName(late))
    assert _multiset(clean_table.read_clean_table(spark, path)) == _multiset(expected)
    assert added == 1
    assert clean_table.merge_events(spark, late, path) == 0
    assert _multiset(clean_table.read_clean_table(spark, path)) == _multiset(expected)


def test_merge_real_tables(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.001")
    path = os.path.join(scratch, "clean")
    shop, late = read_shop_events(spark, data_dir), read_late_events(spark, data_dir)
    clean_table.write_clean_table(shop, path)
    clean_table.merge_events(spark, late, path)
    expected = cleaning.clean_raw(shop.unionByName(late))
    assert _multiset(clean_table.read_clean_table(spark, path)) == _multiset(expected)


def test_clean_export_round_trip_writes_one_file(spark, scratch):
    clean = cleaning.clean_raw(raw_frame(spark))
    folder = os.path.join(scratch, "out")
    os.makedirs(folder)
    with open(os.path.join(folder, "old.csv"), "w") as f:
        f.write("stale\n")
    back = exports.export_clean_csv(spark, clean, folder)
    data_files = [n for n in os.listdir(folder) if n.endswith(".csv")]
    assert len(data_files) == 1 and data_files[0] != "old.csv"
    assert _multiset(back) == _multiset(clean)
    with open(os.path.join(folder, data_files[0])) as f:
        assert f.readline().strip() == ",".join(clean.columns)


def test_staged_export_keeps_rows(spark, scratch):
    staged = cleaning.stage_events(spark.createDataFrame(HAND_ROWS, RAW_SCHEMA))
    back = exports.export_staged_csv(spark, staged, os.path.join(scratch, "staged"))
    assert _multiset(back) == _multiset(staged)


def test_merge_equals_cleaning_everything_at_once(spark, scratch):
    main = raw_frame(spark, HAND_ROWS[:8])
    late = raw_frame(spark, HAND_ROWS[4:])
    path = os.path.join(scratch, "clean")
    clean_table.write_clean_table(main, path)
    clean_table.merge_events(spark, late, path)
    expected = cleaning.clean_raw(main.unionByName(late))
    assert _multiset(clean_table.read_clean_table(spark, path)) == _multiset(expected)
    assert clean_table.merge_events(spark, late, path) == 0


def test_time_range_reads_only_its_days(spark, scratch):
    import datetime as dt

    path = os.path.join(scratch, "clean")
    clean_table.write_clean_table(raw_frame(spark), path)
    part = clean_table.read_clean_table(spark, path, "2019-11-01 09:00:00", "2019-11-01 17:00:00")
    assert sorted(r.eventTime for r in part.collect()) == [
        dt.datetime(2019, 11, 1, 9), dt.datetime(2019, 11, 1, 9), dt.datetime(2019, 11, 1, 16), dt.datetime(2019, 11, 1, 16, 30)
    ]
    plan = part._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan


def _late_profile_case(spark):
    main = raw_frame(spark, HAND_ROWS[:6])
    # Made-up late delivery: two re-sent rows (one with a null category), a new
    # event of an earlier day sent twice, an invalid new row and a row without a
    # time, which staging drops as it lacks a required field.
    late_rows = [
        HAND_ROWS[0],
        HAND_ROWS[5],
        ("2019-10-02 08:00:00 UTC", "cart", 109, 12, "kids.toys", "zed", 15.0, 9, "s9"),
        ("2019-10-02 08:00:00 UTC", "cart", 109, 12, "kids.toys", "zed", 15.0, 9, "s9"),
        ("2019-10-02 09:00:00 UTC", "cart", 109, 12, "kids.toys", "zed", -1.0, 9, "s9"),
        (None, "view", 110, 12, "kids.toys", "zed", 15.0, 9, "s9"),
    ]
    return main, raw_frame(spark, late_rows)


def _profile_rows(spark, main, late):
    import datetime as dt

    rows = clean_table.late_delivery_profile(spark, main, late).collect()
    return sorted(((r.day or dt.date.min), r.late_rows, r.resent_rows, r.new_rows, r.new_valid_rows) for r in rows)


def test_late_delivery_profile_counts_resent_and_new_rows(spark):
    import datetime as dt

    main, late = _late_profile_case(spark)
    assert _profile_rows(spark, main, late) == [
        (dt.date(2019, 10, 2), 2, 0, 2, 1),
        (dt.date(2019, 11, 1), 2, 2, 0, 0),
    ]


def test_late_delivery_profile_new_valid_rows_are_what_a_merge_adds(spark, scratch):
    main, late = _late_profile_case(spark)
    path = os.path.join(scratch, "clean")
    clean_table.write_clean_table(main, path)
    added = clean_table.merge_events(spark, late, path)
    assert sum(r[4] for r in _profile_rows(spark, main, late)) == added


def _files_by_day(path):
    return {
        d.split("=", 1)[1]: len([f for f in os.listdir(os.path.join(path, d)) if f.endswith(".parquet")])
        for d in os.listdir(path)
        if d.startswith("event_date=")
    }


def test_busy_days_get_more_files(spark, scratch):
    # Made-up events: one busy day of 40 distinct events and a quiet day of two.
    busy = [(f"2019-11-03 10:{m:02d}:00 UTC", "view", 300 + m, 1, "a.b", "x", 5.0, 7, "s7") for m in range(40)]
    quiet = [("2019-11-04 10:00:00 UTC", "view", 400, 1, "a.b", "x", 5.0, 7, "s7"),
             ("2019-11-04 11:00:00 UTC", "view", 401, 1, "a.b", "x", 5.0, 7, "s7")]
    raw = raw_frame(spark, busy + busy[:5] + quiet)
    sized, single = os.path.join(scratch, "sized"), os.path.join(scratch, "single")
    # Keep the shuffle partitions apart, as they are when they hold real volumes.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        clean_table.write_clean_table(raw, sized, rows_per_file=10)
        clean_table.write_clean_table(raw, single, files_per_day=1)
    finally:
        spark.conf.set(key, before)
    files = _files_by_day(sized)
    assert 1 < files["2019-11-03"] <= 5 and files["2019-11-04"] == 1
    assert _files_by_day(single) == {"2019-11-03": 1, "2019-11-04": 1}
    expected = _multiset(cleaning.clean_raw(raw))
    assert _multiset(clean_table.read_clean_table(spark, sized)) == expected
    assert _multiset(clean_table.read_clean_table(spark, single)) == expected


def test_late_arrival_hours_counts_whole_hours_back(spark):
    main = raw_frame(spark, HAND_ROWS[:8])  # last event 2019-11-01 16:30
    # Made-up late rows: one sent twice, one just after the end, one an hour
    # and a half back, one with an unreadable time.
    late = raw_frame(spark, [
        ("2019-11-01 16:30:00 UTC", "view", 1, 1, "a.b", "x", 1.0, 1, "s"),
        ("2019-11-01 16:30:00 UTC", "view", 1, 1, "a.b", "x", 1.0, 1, "s"),
        ("2019-11-01 16:45:00 UTC", "view", 2, 1, "a.b", "x", 1.0, 1, "s"),
        ("2019-11-01 15:00:00 UTC", "view", 3, 1, "a.b", "x", 1.0, 1, "s"),
        ("not a time", "view", 4, 1, "a.b", "x", 1.0, 1, "s"),
    ])
    rows = clean_table.late_arrival_hours(main, late).collect()
    got = sorted(((r.hours_before_end, r.late_rows, r.share_within) for r in rows), key=repr)
    assert got == sorted([(-1, 1, 1 / 3), (0, 1, 2 / 3), (1, 1, 1.0), (None, 1, None)], key=repr)


def test_several_files_a_day_hold_the_clean_rows(spark, scratch):
    # Made-up events on two days.
    rows = [(f"2019-11-0{d} 10:{m:02d}:00 UTC", "view", 300 + m, 1, "a.b", "x", 5.0, 7, "s7") for d in (3, 4) for m in range(6)]
    raw = raw_frame(spark, rows)
    path = os.path.join(scratch, "clean")
    clean_table.write_clean_table(raw, path, rows_per_file=2)
    assert _multiset(clean_table.read_clean_table(spark, path)) == _multiset(cleaning.clean_raw(raw))


def test_merges_fill_as_the_table_was_filled(spark, data_root, scratch):
    # A user id too large for the type is missing, and so filled; -1 itself is a user of its own.
    fills = {"brand": "unknown", "categoryCode": "unknown", "price": 0.0, "userId": -1}
    main = [("2021-10-05 10:00:00 UTC", "view", 7, 7, None, None, 5.0, 2**40, "s"), ("2021-10-05 10:00:00 UTC", "view", 8, 7, "a.b", "x", 5.0, 1, "s")]
    late = [main[0], (*main[0][:7], -1, "s"), (*main[0][:5], "unknown", *main[0][6:]), ("2021-10-06 10:00:00 UTC", "view", 9, 7, None, None, 5.0, 3, "s")]
    first, second = (spark.createDataFrame(rows, RAW_SCHEMA) for rows in (main, late))
    path = f"{scratch}/clean"
    clean_table.write_clean_table(first, path, defaults=fills)
    assert clean_table.merge_events(spark, second, path) == 3
    assert clean_table.merge_events(spark, second, path) == 0
    both = cleaning.clean_raw(first.union(second), fills)
    stored = clean_table.read_clean_table(spark, path)
    assert sorted(map(str, stored.collect())) == sorted(map(str, both.collect()))
    assert {r.brand for r in stored.collect()} == {"unknown", "x"}

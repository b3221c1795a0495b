"""Daily summaries against the whole table, before and after deliveries (all events made up)."""

import datetime as dt
import random

import numpy as np

from shoplens.operators import sessions
from shoplens.plans import clean_table, summaries
from shoplens.schema import RAW_SCHEMA


def made_up(seed, n):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        when = dt.datetime(2021, 10, 1) + dt.timedelta(minutes=rng.randrange(4 * 24 * 60))
        kind = rng.choice(["view", "view", "cart", "purchase"])
        time = "n/a" if rng.random() < 0.02 else f"{when} UTC"
        rows.append((time, kind, rng.randrange(1, 9), 7, rng.choice(["a.x", "b"]), "z", round(rng.lognormvariate(4, 1), 2), 5, f"s{rng.randrange(n // 6)}"))
    return rows


def test_summaries_follow_each_delivery(spark, scratch):
    path, folder = f"{scratch}/clean", f"{scratch}/summaries"
    clean_table.write_clean_table(spark.createDataFrame(made_up(1, 3000), RAW_SCHEMA), path)
    summaries.refresh_summaries(spark, path, folder)
    for seed in (2, 3, 3):  # the last delivery comes twice
        late = [r for r in made_up(seed, 400) if r[0] < "2021-10-03" or r[0] == "n/a"]
        summaries.merge_delivery(spark, spark.createDataFrame(late, RAW_SCHEMA), path, folder)
        clean = clean_table.read_clean_table(spark, path)
        funnel = summaries.stored_funnel(spark, folder).collect()
        assert funnel == sessions.conversion_funnel(clean).collect() and funnel[2].sessions > 50
    rows = clean_table.read_stored(spark, path).collect()
    day = dt.date(2021, 10, 2)
    for found, counted in [
        (summaries.price_quartiles(spark, folder), rows),
        (summaries.price_quartiles(spark, folder, day, day), [r for r in rows if r.event_date == day]),
    ]:
        found = {r.main_category: r for r in found.collect()}
        assert set(found) == {"a", "b"}
        for name, r in found.items():
            prices = np.sort([x.price for x in counted if x.categoryCode.split(".")[0] == name])
            assert r.events == len(prices)
            for value, share in ((r.q1, 0.25), (r.median, 0.5), (r.q3, 0.75)):
                assert abs(np.searchsorted(prices, value) / len(prices) - share) < 0.01

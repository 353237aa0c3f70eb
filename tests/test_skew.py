"""A hot enrolment holding a third of the click log: exact results, and plans
that combine map-side before the shuffle."""

import random
from collections import defaultdict

from dropsignal.operators.aggregates import activity_features, daily_clicks
from dropsignal.sources.tables import SCHEMAS

HOT = (1, "AAA", "2013J")


def made_up_clicks(n=30_000, seed=9):
    """Click rows made up for the test: one enrolment has a third of them, with
    repeated rows, null clicks, negative days and days past the snapshot."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = HOT if i % 3 == 0 else (rng.randint(2, 400), "BBB", "2014J")
        clicks = None if i % 97 == 0 else rng.randint(1, 9)
        rows.append((*key, rng.randint(1, 60), rng.randint(-20, 120), clicks))
    rows += rows[:50]
    return rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_enrolment_aggregates_exactly(spark):
    rows = made_up_clicks()
    df = spark.createDataFrame(rows, SCHEMAS["student_vle"]).repartition(8)
    got = {tuple(r[:3]): tuple(r[3:]) for r in activity_features(df).collect()}
    sums, sites, days = defaultdict(int), defaultdict(set), defaultdict(set)
    for sid, m, p, site, day, clicks in rows:
        if day < 90:
            k = (sid, m, p)
            sums[k] += clicks or 0
            sites[k].add(site)
            days[k].add(day)
    assert got == {k: (sums[k], len(sites[k]), len(days[k])) for k in sums}

    daily = {(r.id_student, r.date): r.daily_clicks for r in daily_clicks(df).where("id_student = 1").collect()}
    want = defaultdict(int)
    for sid, _, _, _, day, clicks in rows:
        if (sid, "AAA", "2013J") == HOT and day <= 90:
            want[(sid, day)] += clicks or 0
    assert daily == dict(want)

    # Partial aggregation runs before every shuffle, so the hot key sends one
    # combined row per task instead of its raw rows.
    assert "partial_sum" in _plan(activity_features(df))
    assert "partial_sum" in _plan(daily_clicks(df))

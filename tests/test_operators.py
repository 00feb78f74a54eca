"""Operators checked against brute force on generated values."""

import math

import numpy as np
import pytest

from reelframe.operators.quantiles import exact_quantile
from reelframe.operators.sequence import with_next_time


@pytest.mark.parametrize("p", [0.01, 0.25, 0.5, 0.9, 1.0])
def test_exact_quantile_matches_sorting(spark, p):
    rng = np.random.default_rng(7)
    values = np.concatenate([rng.integers(0, 40, 15000).astype(float), rng.normal(size=5000)])
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "x double").repartition(6)
    row = exact_quantile(df, "x", p).collect()[0]
    ordered = np.sort(values)
    assert row.n == len(values)
    assert row.value == ordered[math.ceil(p * len(values)) - 1]


@pytest.mark.parametrize("p", [0.1, 0.5, 0.97])
def test_exact_quantile_with_few_parts(spark, p):
    rng = np.random.default_rng(11)
    values = np.concatenate([rng.integers(0, 5, 4000).astype(float), rng.exponential(size=3000) * 1e-3])
    df = spark.createDataFrame([(float(v),) for v in values], "x double").repartition(5)
    row = exact_quantile(df, "x", p, parts=3).collect()[0]
    assert row.value == np.sort(values)[math.ceil(p * len(values)) - 1]


def test_exact_quantile_empty_input(spark):
    df = spark.createDataFrame([(None,)], "x double")
    assert tuple(exact_quantile(df, "x", 0.5).collect()[0]) == (0, None)


@pytest.mark.parametrize("p,want", [(0.2, -math.inf), (0.4, 1.5), (0.6, math.inf), (0.8, math.nan), (1.0, math.nan)])
def test_exact_quantile_of_values_without_end(spark, p, want):
    df = spark.createDataFrame([(v,) for v in [math.nan, 1.5, math.inf, -math.inf, math.nan]], "x double")
    assert repr(exact_quantile(df, "x", p).collect()[0].value) == repr(want)


def test_next_time_crosses_bucket_borders(spark):
    import datetime as dt

    base = dt.datetime(2026, 1, 1)
    # Made-up change times: several per hour for a hot key, ties broken by id.
    times = [0, 5, 5, 59, 61, 200, 3000, 3001]
    rows = [("hot", base + dt.timedelta(minutes=m), i) for i, m in enumerate(times)] + [("cold", base, 99)]
    df = spark.createDataFrame(rows, "k string, ts timestamp, id int")
    got = {r.id: r.nxt for r in with_next_time(df, "k", "ts", "id", "nxt", bucket_seconds=3600).collect()}
    want = {i: (base + dt.timedelta(minutes=times[i + 1]) if i + 1 < len(times) else None) for i in range(len(times))}
    want[99] = None
    assert got == want


@pytest.mark.parametrize("seed,bucket_seconds", [(1, 60), (2, 600), (3, 7), (4, 3000)])
def test_inversion_counts_match_brute_force(spark, seed, bucket_seconds):
    import datetime as dt

    from reelframe.operators.inversions import newer_arrived_earlier

    rng = np.random.default_rng(seed)
    base = dt.datetime(2026, 1, 1)
    rows = []
    # Made-up change times: one hot key, ties in both times, some rows
    # arriving long after their change and some stamped after arrival.
    for rid in range(600):
        key = "hot" if rng.random() < 0.5 else f"k{rng.integers(0, 20)}"
        k = int(rng.integers(0, 3000))
        delay = int(rng.choice([0, 1, 2, 30, 900, 5000, -40]))
        rows.append((key, base + dt.timedelta(seconds=k), rid, base + dt.timedelta(seconds=k + delay)))
    df = spark.createDataFrame(rows, "key string, ts timestamp, rid long, arr timestamp")
    counts = newer_arrived_earlier(df, "key", "ts", "rid", "arr", bucket_seconds)
    got = {r.rid: r.n for r in counts.collect()}
    want = {}
    for key_c, ts_c, rid_c, arr_c in rows:
        want[rid_c] = sum(
            1 for key_d, ts_d, rid_d, arr_d in rows
            if key_d == key_c and (ts_d, rid_d) > (ts_c, rid_c) and arr_d < arr_c
        )
    assert got == want

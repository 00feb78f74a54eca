"""Bursts of changes are the same in any order of arrival and across restarts."""

from __future__ import annotations

import datetime as dt
import os
import random

from reelframe.sources.tables import CHANGES_SCHEMA
from reelframe.streaming.jobs import change_bursts_stream
from tests.test_refresh_and_master import change


def bursts(rows: list[tuple]) -> set[tuple]:
    found: dict[str, list] = {}
    for show, when in sorted((r[1], r[3]) for r in {r[0]: r for r in rows}.values()):
        mine = found.setdefault(show, [])
        if mine and when - mine[-1][1] <= dt.timedelta(hours=1):
            mine[-1] = (mine[-1][0], when, mine[-1][2] + 1)
        else:
            mine.append((when, when, 1))
    return {(show, *b) for show, mine in found.items() for b in mine}


def test_late_changes_join_bursts_in_any_order(spark, tmp_path):
    chance = random.Random(1)
    start = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = [change(i, chance.choice("aab"), start + dt.timedelta(minutes=20 * chance.randint(0, 300)), "x") for i in range(120)]
    rows += [change(500, "c", start, "x"), change(501, "c", start + dt.timedelta(hours=2), "x"), change(502, "c", start + dt.timedelta(hours=1), None)]
    rows += rows[:7]
    for order in (1, -1):
        data, out = str(tmp_path / f"data{order}"), str(tmp_path / f"out{order}")
        parts = [rows[::order][i::3] for i in range(3)]
        for part in parts:  # each call continues where the last one stopped
            spark.createDataFrame(part, CHANGES_SCHEMA).coalesce(1).write.mode("append").parquet(os.path.join(data, "title_changes.parquet"))
            found = change_bursts_stream(spark, data, out)
        assert {(r.show_id, *(t.astimezone(dt.timezone.utc) for t in (r.burst_start, r.burst_end)), r.n_changes) for r in found.collect()} == bursts(rows)

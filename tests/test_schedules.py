"""Schedule, demand and title analyses against plain Python, on made-up exports with ties, repeats and nulls."""

from __future__ import annotations

from collections import defaultdict
import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from marquee.operators.state import latest_state, version_history
from marquee.schemas import SESSION_EXPORTS
from marquee.streaming import alerts

START = dt.datetime(2025, 6, 1)


@pytest.fixture(scope="module")
def rows():
    random.seed(11)
    pick = random.choice
    found = []
    for session in range(260):
        start = START + dt.timedelta(days=random.randint(0, 9), minutes=10 * random.randint(50, 160))
        hall, seats = pick([("h1", 50), ("h2", 50), ("h3", 120), ("h4", 80), (None, 10)])
        base = [pick(["c1", "c1", "c2", None]), hall, pick(["Aa", "Aa（IMAX）", "B b", "C", "D", None])]
        for day in sorted(random.sample(range(11), random.randint(1, 5))):
            people = pick([None, 0, random.randint(0, 60), random.randint(0, 60)])
            show = pick([str(start)] * 30 + ["no time", None])
            row = (session, (START + dt.timedelta(days=day)).date(), *base, show, pick(["开启"] * 6 + ["关闭"]), "是", None if people is None else people * 3.5,
                   people, pick([seats] * 8 + [0]), None, START + dt.timedelta(days=day, hours=1))
            found += [row] * pick([1, 1, 1, 2])
            if random.random() < 0.1:
                found.append((*row[:7], "否", 1.0, 999, *row[10:]))
    return found


@pytest.fixture(scope="module")
def exports(spark, rows):
    return spark.createDataFrame(rows, SESSION_EXPORTS).checkpoint()


def show_time(row):
    try:
        return dt.datetime.strptime(row[5] or "", "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def business_day(row):
    return (show_time(row) - dt.timedelta(hours=6)).date() if show_time(row) else None


def film(row):
    return row[4] and row[4].replace("（IMAX）", "").replace(" ", "")


def states(rows):
    """(screening, export date) -> the row flagged as latest; the made-up rows never differ otherwise."""
    return {(r[0], r[1]): r for r in rows if r[7] == "是"}


def current(rows):
    last = {}
    for (session, _), r in sorted(states(rows).items(), key=lambda x: x[0]):
        last[session] = r
    return [r for r in last.values() if r[6] == "开启" and show_time(r)]


def test_versions_and_their_exports(exports, rows):
    want = set()
    by_session = defaultdict(list)
    for (session, day), r in sorted(states(rows).items(), key=lambda x: x[0]):
        by_session[session].append((day, (*r[2:7], *r[8:11])))
    for session, seen in by_session.items():
        versions = []
        for day, content in seen:
            if versions and versions[-1][2] == content:
                versions[-1][1] += 1
            else:
                versions.append([day, 1, content])
        for i, (day, n, content) in enumerate(versions):
            want.add((session, day, versions[i + 1][0] if i + 1 < len(versions) else None, n, *content))
    got = [tuple(r) for r in version_history(latest_state(exports, keys=["export_date", "session_id"])).collect()]
    assert len(got) == len(want) and set(got) == want


def test_alerts_don_t_depend_on_the_order_of_exports(exports, rows):
    want = {}
    for r in sorted(rows, key=lambda r: r[1]):
        if r[6] == "开启" and r[7] == "是" and show_time(r) and business_day(r) > r[1] and r[10] and (r[9] or 0) / r[10] >= 0.4:
            want.setdefault(r[0], (r[1], r[9], (business_day(r) - r[1]).days))
    even = F.dayofmonth("export_date") % 2 == 0
    parts = [alerts.earliest(alerts.filling(exports.where(side), 0.4)) for side in (even, ~even)]
    for one, two in (parts, parts[::-1]):
        assert {r.session_id: tuple(r[1:]) for r in alerts.earliest(one.unionByName(two)).collect()} == want
    assert len(want) > 10


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]

"""Analyses of the comparison over all run dates, on a few made-up rows worked out by hand or in plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from marquee.operators import history as hist
from marquee.schemas import REPORT

DAY = dt.date(2025, 6, 1)


def day(n):
    return DAY + dt.timedelta(days=n)


def comparison(spark, cells):
    """Rows from (run day, film day, cinema, rival, bo, people, session, cinema_session)."""
    filled = [(day(a), day(b), c, c, r, r, "f", bo, p, s, 0.0, 0.0, t, 0.0, 0.0) for a, b, c, r, bo, p, s, t in cells]
    return spark.createDataFrame(filled, REPORT)


@pytest.fixture(scope="module")
def cinemas(spark):
    return spark.createDataFrame([("1", "v1", "x"), ("2", "v2", "x"), ("3", None, None)], "cinema_code string, vista_cinema_name string, city string")


def test_report_outcomes(spark, cinemas):
    reported = comparison(spark, [(0, 1, "1", "", 50.0, 5, 1, 1), (0, 1, "1", "", 50.0, 5, 1, 1), (0, 1, "1", "a", 9.0, 9, 1, 1), (0, 2, "1", "", 50.0, 5, 1, 1), (0, 1, "3", "", 1.0, 1, 1, 1)])
    final = spark.createDataFrame([("v1", "f", day(1), 20, 200.0), ("v1", "f", day(2), 0, 0.0)], "pos_cinema_name string, film_name string, business_day date, people long, bo double")
    got = {(r.film_date, r.cinema_code): tuple(r[4:]) for r in hist.report_outcomes(reported, final, cinemas).collect()}
    assert got == {(day(1), "1"): (1, 5, 50.0, 20, 200.0, 0.25), (day(2), "1"): (2, 5, 50.0, 0, 0.0, None), (day(1), "3"): (1, 1, 1.0, None, None, None)}

"""Column functions against plain-Python statements of the same rules."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marquee.functions import (
    business_day,
    clean_title,
    format_tag,
    parse_sheet_date,
    parse_show_time,
    percent_4,
    round_half_even,
)
from tests import fixtures as fx

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

# Python's \s already covers U+001C-U+001F and every Unicode space.
PY_NOISE = re.compile(r"（.*?）|\(.*?\)|\s+")
PY_FIRST_GROUP = re.compile(r"（(.*?)）|\((.*?)\)")
TITLE_CHARS = list("星河彼岸AbC3D()（）[] \t　  \n\r\x1c·-")


def _py_clean(s):
    return None if s is None else PY_NOISE.sub("", s)


def _py_format(s):
    m = PY_FIRST_GROUP.search(s)
    inner = "" if not m else (m.group(1) if m.group(1) is not None else m.group(2))
    return re.sub(r"\s+", "", inner)


def _py_show_time(s):
    if s is None:
        return None
    m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})", s)
    if not m:
        return None
    try:
        return dt.datetime(*[int(g) for g in m.groups()])
    except ValueError:
        return None


def _py_sheet_date(s):
    if s is None:
        return None
    try:
        if re.fullmatch(r"[0-9]{5}", s):
            return dt.date(1899, 12, 30) + dt.timedelta(days=int(s))
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
            return dt.date(int(s[:4]), int(s[5:7]), int(s[8:10]))
        m = re.fullmatch(r"([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})", s)
        if m:
            return dt.date(*[int(g) for g in m.groups()])
        if re.fullmatch(r"[0-9]{8}", s):
            return dt.date(int(s[:4]), int(s[4:6]), int(s[6:8]))
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} 00:00:00", s):
            return dt.date(int(s[:4]), int(s[5:7]), int(s[8:10]))
    except ValueError:
        return None
    return None


def _column(spark, values, type_name="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_name}")


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet=TITLE_CHARS, max_size=14)), min_size=1, max_size=80))
def test_clean_title_and_format(spark, titles):
    rows = _column(spark, titles).select("v", clean_title("v").alias("c"), format_tag("v").alias("f")).collect()
    for r in rows:
        assert r.c == _py_clean(r.v), r.v
        if r.v is not None:
            assert r.f == _py_format(r.v), r.v


def test_clean_title_cases(spark):
    cases = {"A(1)B（2）C": "ABC", "A(b(c)d)": "Ad)", "A（b)": "A（b)", "(x)": "", "星河彼岸(IMAX": "星河彼岸(IMAX",
             "八　佰": "八佰", "星河\t彼岸": "星河彼岸"}
    got = dict(_column(spark, list(cases)).select("v", clean_title("v").alias("c")).collect())
    assert got == cases


_digits = st.integers(min_value=0, max_value=99).map(str)
_show_times = st.one_of(
    st.builds(lambda y, mo, d, h, mi, s, pad: (
        f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}" if pad else f"{y}-{mo}-{d} {h}:{mi}:{s}"),
        st.integers(2024, 2026), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25),
        st.integers(0, 61), st.integers(0, 61), st.booleans()),
    st.sampled_from(["", "N/A", "25:10", "待定", "2025-06-1x 10:00:00", " 2025-06-03 09:05:00", None]),
)


@SETTINGS
@given(st.lists(_show_times, min_size=1, max_size=120))
def test_show_time_parse_and_business_day(spark, texts):
    rows = _column(spark, texts).select(
        "v", parse_show_time("v").alias("ts"), business_day(parse_show_time("v")).alias("bd")
    ).collect()
    for r in rows:
        want = _py_show_time(r.v)
        assert r.ts == want, r.v
        assert r.bd == (None if want is None else (want - dt.timedelta(hours=6)).date()), r.v


def test_day_boundaries(spark):
    got = dict(_column(spark, ["2020-08-14 05:59:59", "2020-08-14 06:00:00", "2020-8-15 6:0:0"]).select(
        "v", business_day(parse_show_time("v")).alias("d")).collect())
    assert got == {"2020-08-14 05:59:59": dt.date(2020, 8, 13), "2020-08-14 06:00:00": dt.date(2020, 8, 14),
                   "2020-8-15 6:0:0": dt.date(2020, 8, 15)}


_sheet_dates = st.one_of(
    st.builds(lambda y, m, d: f"{y}/{m}/{d}", st.integers(2024, 2026), st.integers(0, 13), st.integers(0, 32)),
    st.builds(lambda y, m, d: f"{y:04d}{m:02d}{d:02d}", st.integers(2024, 2026), st.integers(0, 13), st.integers(0, 32)),
    st.builds(lambda y, m, d: f"{y:04d}-{m:02d}-{d:02d}", st.integers(2024, 2026), st.integers(0, 13), st.integers(0, 32)),
    st.builds(lambda y, m, d: f"{y:04d}-{m:02d}-{d:02d} 00:00:00", st.integers(2024, 2026), st.integers(1, 12), st.integers(1, 28)),
    st.integers(40000, 50000).map(str),
    st.sampled_from(["2025-6-3", "45816.0", "2025-06-03 10:00:00", "", "-", None]),
)


@SETTINGS
@given(st.lists(_sheet_dates, min_size=1, max_size=120))
def test_sheet_dates(spark, texts):
    rows = _column(spark, texts).select("v", parse_sheet_date("v").alias("d")).collect()
    for r in rows:
        assert r.d == _py_sheet_date(r.v), r.v


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 5000), st.integers(1, 500)), min_size=1, max_size=100))
def test_half_even_rounding(spark, pairs):
    df = spark.createDataFrame(pairs, "a long, b long").select(
        "a", "b", round_half_even(F.col("a") / F.col("b"), 2).alias("r"), percent_4(F.col("a") / F.col("b")).alias("p"))
    for r in df.collect():
        q = r.a / r.b
        assert r.r == round(q * 100) / 100
        assert r.p == round(q * 10000) / 100


def test_rounding_ties(spark):
    got = spark.createDataFrame([(0.125,), (1.015,), (0.545,), (0.03125,)], "x double").select(
        round_half_even("x", 2).alias("r"), percent_4("x").alias("p")).collect()
    assert [g.r for g in got[:3]] == [0.12, 1.01, 0.55]
    assert got[3].p == 3.12


def test_results_ignore_session_time_zone(spark):
    from marquee.operators import comparison as cmp

    def run():
        t = fx.tables(spark)
        return sorted(cmp.presale_comparison(
            t["session_exports"], t["date_rules"], t["cinemas"], t["rival_links"],
            t["rival_film_sheet"], t["rival_total_sheet"], t["baselines"], fx.AS_OF, [fx.FILM]).collect())

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = run()
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        ny = run()
        # A wall-clock time inside a daylight-saving gap still parses as written.
        gap = _column(spark, ["2025-03-09 02:30:00"]).select(parse_show_time("v").alias("t")).collect()[0].t
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == ny
    assert gap == dt.datetime(2025, 3, 9, 2, 30)


def test_results_ignore_partitioning(spark, sf001):
    from marquee.plans import presale, sessions

    before = spark.conf.get("spark.sql.shuffle.partitions")
    runs = []
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            runs.append((sorted(presale.presale_comparison(spark, sf001).collect()),
                         sorted(sessions.chain_film_day_totals(spark, sf001).collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert runs[0] == runs[1]


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    st.lists(st.tuples(st.sampled_from(["a", "b", "", "星"]), st.integers(0, 5)), min_size=0, max_size=150),
    st.integers(1, 9),
)
def test_positions_are_gapless_and_ordered(spark, rows, parts):
    from marquee.operators.report import with_position

    df = spark.createDataFrame(rows, "k string, n int")
    out = with_position(df, ["k", "n"], partitions=parts).collect()
    positions = sorted(r.position for r in out)
    assert positions == list(range(1, len(rows) + 1))
    ordered = [(r.k, r.n) for r in sorted(out, key=lambda r: r.position)]
    assert ordered == sorted(rows)

"""Small hand-made inputs with a hand-derived comparison result.

All rows are made up for the tests: cinema names, codes and figures are
invented. They cover both business-day boundaries, title merging, closed and
stale sessions, a null title, half-even ties (3.125 and 40.125), zero
denominators, a shared rival, an inactive cinema, an unknown cinema, an
untracked rival, an old snapshot and another film in the rival sheet.
"""

from __future__ import annotations

import datetime as dt

from marquee import schemas as S

AS_OF = "2020-08-11"
FILM = "八佰"

_EXPORT = [
    ("POS-A", "八佰", "2020-08-14 05:59:59", "开启", "是", 999.00, 9, 100, 0.09),
    ("POS-A", "八佰（IMAX）", "2020-08-14 06:00:00", "开启", "是", 200.00, 5, 100, 0.05),
    ("POS-A", "八佰 (2D)", "2020-08-15 05:59:59", "开启", "是", 121.00, 3, 156, None),
    ("POS-A", "Other", "2020-08-14 12:00:00", "开启", "是", 90.00, 3, 80, 0.04),
    ("POS-A", "八佰", "2020-08-14 13:00:00", "关闭", "是", 500.00, 10, 100, 0.10),
    ("POS-A", "八佰", "2020-08-14 14:00:00", "开启", "否", 500.00, 10, 100, 0.10),
    ("POS-A", "八　佰", "2020-08-15 06:00:00", "开启", "是", 70.00, 7, 100, 0.07),
    ("POS-B", "Other", "2020-08-14 10:00:00", "开启", "是", 50.00, 1, 50, 0.02),
    ("POS-B", None, "2020-08-14 11:00:00", "开启", "是", 0.00, 0, 50, 0.00),
    ("POS-B", "八佰", "2020-08-15 10:00:00", "开启", "是", 30.00, 1, 0, None),
    ("POS-C", "八佰", "2020-08-14 10:00:00", "开启", "是", 80.00, 2, 50, 0.04),
    ("POS-X", "八佰", "2020-08-14 10:00:00", "开启", "是", 80.00, 2, 50, 0.04),
]

_FILM_SHEET = [
    ("901", "North", "八佰", "0.57", "10", "150", "38.5", "0.125", "2020/8/14", "2020-08-11", "w1"),
    ("901", "North", "Other", "0.10", "4", "30", "33.3", "0.05", "2020-08-14", "2020-08-11", "w1"),
    ("902", "South", "八佰", "0", "3", "0", "-", "-", "2020-08-14", "2020-08-11", "w1"),
    ("901", "North", "八佰", "0.20", "8", "50", "40", "0.04", "2020-08-14", "2020-08-10", "w0"),
    ("901", "North", "八佰", "0.09", "6", "20", "45", "0.02", "2020-08-15", "2020-08-11", "w1"),
    ("903", "East", "八佰", "0.30", "5", "60", "50", "0.10", "2020-08-14", "2020-08-11", "w1"),
    ("999", "Untracked", "八佰", "1.00", "9", "200", "50", "0.20", "2020-08-14", "2020-08-11", "w1"),
]

_TOTAL_SHEET = [
    ("901", "North", "30", "2020-08-14", "2020-08-11", "w1"),
    ("902", "South", "12", "2020-08-14", "2020-08-11", "w1"),
    ("903", "East", "20", "2020-08-14", "2020-08-11", "w1"),
    ("999", "Untracked", "25", "2020-08-14", "2020-08-11", "w1"),
]

_CINEMAS = [
    ("001", "Alpha", "POS-A", 1, "CityA", 5, None),
    ("002", "Beta", "POS-B", 1, "CityB", 4, None),
    ("003", "Gamma", "POS-C", 0, "CityA", 3, None),
]

_LINKS = [
    ("001", "Alpha", "901", "North"),
    ("001", "Alpha", "902", "South"),
    ("002", "Beta", "901", "North"),
    ("003", "Gamma", "903", "East"),
]

_BASELINES = [("001", 40.0), ("901", 55.0)]

_RULES = [
    (dt.date(2020, 8, 11), dt.date(2020, 8, 14)),
    (dt.date(2020, 8, 11), dt.date(2020, 8, 15)),
    (dt.date(2020, 8, 10), dt.date(2020, 8, 13)),
]

# Expected comparison, in report order (hand-derived).
EXPECTED = [
    ("2020-08-14", "001", "Alpha", "", "", 321.0, 8, 2, 3.12, 40.12, 3, 66.67, 40.0),
    ("2020-08-14", "001", "Alpha", "901", "North", 5700.0, 150, 10, 12.5, 38.0, 30, 33.33, 55.0),
    ("2020-08-14", "001", "Alpha", "902", "South", 0.0, 0, 3, 0.0, 0.0, 12, 25.0, 0.0),
    ("2020-08-14", "002", "Beta", "", "", 0.0, 0, 0, 0.0, 0.0, 2, 0.0, 0.0),
    ("2020-08-14", "002", "Beta", "901", "North", 5700.0, 150, 10, 12.5, 38.0, 30, 33.33, 55.0),
    ("2020-08-15", "001", "Alpha", "", "", 70.0, 7, 1, 7.0, 10.0, 1, 100.0, 40.0),
    ("2020-08-15", "001", "Alpha", "901", "North", 900.0, 20, 6, 2.0, 45.0, 0, 0.0, 55.0),
    ("2020-08-15", "001", "Alpha", "902", "South", 0.0, 0, 0, 0.0, 0.0, 0, 0.0, 0.0),
    ("2020-08-15", "002", "Beta", "", "", 30.0, 1, 1, 0.0, 30.0, 1, 100.0, 0.0),
    ("2020-08-15", "002", "Beta", "901", "North", 900.0, 20, 6, 2.0, 45.0, 0, 0.0, 55.0),
]


def tables(spark):
    """The fixture as DataFrames keyed by input table name."""
    exports = [
        (i, dt.date(2020, 8, 11), r[0], "H1", r[1], r[2], r[3], r[4], r[5], r[6], r[7], r[8],
         dt.datetime(2020, 8, 10, 12, 0, 0))
        for i, r in enumerate(_EXPORT)
    ]
    return {
        "session_exports": spark.createDataFrame(exports, S.SESSION_EXPORTS),
        "rival_film_sheet": spark.createDataFrame(_FILM_SHEET, S.RIVAL_FILM_SHEET),
        "rival_total_sheet": spark.createDataFrame(_TOTAL_SHEET, S.RIVAL_TOTAL_SHEET),
        "cinemas": spark.createDataFrame(_CINEMAS, S.CINEMAS),
        "rival_links": spark.createDataFrame(_LINKS, S.RIVAL_LINKS),
        "baselines": spark.createDataFrame(_BASELINES, S.BASELINES),
        "date_rules": spark.createDataFrame(_RULES, S.DATE_RULES),
        "report_history": spark.createDataFrame([], S.REPORT),
        "recipients": spark.createDataFrame(
            [("a@example.com", True), (" A@example.com", True), ("b@example.com", False)],
            S.RECIPIENTS,
        ),
    }


def write_tables(spark, folder: str) -> str:
    """Write the fixture as <folder>/<name>.parquet and return the folder."""
    for name, df in tables(spark).items():
        df.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/{name}.parquet")
    return folder

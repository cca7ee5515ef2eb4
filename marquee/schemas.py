"""Declared schemas of every input and output table, and the report layout."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
D = T.DoubleType()
DT = T.DateType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(18, 2)


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SESSION_EXPORTS = struct(
    ("session_id", L), ("export_date", DT), ("pos_cinema_name", S), ("hall_name", S),
    ("film_name", S), ("show_time", S), ("status", S), ("is_latest", S), ("bo", D),
    ("people", L), ("seats", L), ("occupancy", D), ("updated_at", TS),
)

CINEMAS = struct(
    ("cinema_code", S), ("cinema_name", S), ("vista_cinema_name", S), ("op_status", I),
    ("city", S), ("hall_count", I), ("opened_on", DT),
)

RIVAL_LINKS = struct(
    ("own_cinema_code", S), ("own_cinema_name", S), ("compete_cinema_code", S),
    ("compete_cinema_name", S),
)

RIVAL_FILM_SHEET = struct(
    ("compete_cinema_code", S), ("compete_cinema_name", S), ("film_name", S), ("bo_wan", S),
    ("session", S), ("people", S), ("avg_price", S), ("occupancy", S), ("film_date", S),
    ("fetch_date", S), ("source_file", S),
)

RIVAL_TOTAL_SHEET = struct(
    ("compete_cinema_code", S), ("compete_cinema_name", S), ("session", S), ("film_date", S),
    ("fetch_date", S), ("source_file", S),
)

BASELINES = struct(("cinema_code", S), ("avg_session", D))

DATE_RULES = struct(("fetch_date", DT), ("film_date", DT))

REPORT = struct(
    ("fetch_date", DT), ("film_date", DT), ("cinema_code", S), ("cinema_name", S),
    ("compete_cinema_code", S), ("compete_cinema_name", S), ("film_name", S), ("bo", D),
    ("people", L), ("session", L), ("occupancy", D), ("avg_price", D), ("cinema_session", L),
    ("session_percent", D), ("avg_session", D),
)

RECIPIENTS = struct(("mail_addr", S), ("active", T.BooleanType()))

RIVAL_FILM = struct(
    ("compete_cinema_code", S), ("compete_cinema_name", S), ("film_name", S), ("bo", MONEY),
    ("session", L), ("people", L), ("avg_price", D), ("occupancy", D), ("film_date", DT),
    ("fetch_date", DT),
)

RIVAL_TOTAL = struct(
    ("compete_cinema_code", S), ("compete_cinema_name", S), ("session", L), ("film_date", DT),
    ("fetch_date", DT),
)

TYPED_EXPORTS = struct(
    ("session_id", L), ("export_date", DT), ("pos_cinema_name", S), ("hall_name", S),
    ("film_name", S), ("status", S), ("is_latest", S), ("show_ts", TS), ("business_day", DT),
    ("bo", MONEY), ("people", L), ("seats", L), ("occupancy", D), ("updated_at", TS),
    ("valid", T.BooleanType()),
)

# Input tables by name, as laid out in a data directory (<name>.parquet).
TABLES: dict[str, T.StructType] = {
    "session_exports": SESSION_EXPORTS,
    "cinemas": CINEMAS,
    "rival_links": RIVAL_LINKS,
    "rival_film_sheet": RIVAL_FILM_SHEET,
    "rival_total_sheet": RIVAL_TOTAL_SHEET,
    "baselines": BASELINES,
    "date_rules": DATE_RULES,
    "report_history": REPORT,
    "recipients": RECIPIENTS,
}

REPORT_COLUMNS = [f.name for f in REPORT.fields]

# Column labels of the exported report workbook, in report column order.
REPORT_LABELS = {
    "fetch_date": "数据获取日期",
    "film_date": "票房日期",
    "cinema_code": "影城编码",
    "cinema_name": "影城",
    "compete_cinema_code": "竞对影城编码",
    "compete_cinema_name": "竞对影城",
    "film_name": "影片",
    "bo": "票房/元",
    "people": "人数",
    "session": "场次",
    "occupancy": "上座率",
    "avg_price": "平均票价",
    "cinema_session": "影院总场次",
    "session_percent": "影片场次占比",
    "avg_session": "以往场次上限",
}

# Versions of a screening over all exports.
SESSION_VERSIONS = struct(
    ("session_id", L), ("valid_from", DT), ("valid_to", DT), ("exports", L),
    *((n, SESSION_EXPORTS[n].dataType) for n in ("pos_cinema_name", "hall_name", "film_name", "show_time", "status", "bo", "people", "seats")),
)

# Sheet headers of the competitor workbooks mapped to column names, in sheet order.
RIVAL_FILM_HEADERS = {
    "影院编码": "compete_cinema_code",
    "影院名称": "compete_cinema_name",
    "影片": "film_name",
    "票房(万)": "bo_wan",
    "总场次": "session",
    "总人次": "people",
    "平均票价": "avg_price",
    "上座率": "occupancy",
    "票房日期": "film_date",
    "获取日期": "fetch_date",
}
RIVAL_TOTAL_HEADERS = {
    "影院编码": "compete_cinema_code",
    "影院名称": "compete_cinema_name",
    "排场数": "session",
    "票房日期": "film_date",
    "获取日期": "fetch_date",
}
RIVAL_FILM_SHEET_NAME = "影院影片数据"
RIVAL_TOTAL_SHEET_NAME = "影院总场次"

# Headers of the point-of-sale CSV export mapped to column names.
SESSION_CSV_HEADERS = {
    "影院": "pos_cinema_name",
    "影片": "film_name",
    "场次时间": "show_time",
    "场次状态": "status",
    "是否最新": "is_latest",
    "票房": "bo",
    "人数": "people",
    "总座位数": "seats",
    "上座率": "occupancy",
}

# Flag values written by the point-of-sale system.
STATUS_OPEN = "开启"
STATUS_CLOSED = "关闭"
LATEST_YES = "是"
LATEST_NO = "否"

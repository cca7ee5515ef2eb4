"""Reference SQL for the jobs: independent statements of what each returns.

Each ``sql/<job>.sql`` file is plain DuckDB SQL over views named after the
input tables, with the job's default parameters written in. The tests run it
and compare the multiset of rows with the Spark job's output.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


def statement(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def statements() -> dict[str, str]:
    return {n: statement(n) for n in names()}

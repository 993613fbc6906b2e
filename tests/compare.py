"""Result comparison helpers: normalise rows from Spark and DuckDB alike."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parents[1] / "spillway" / "reports" / "sql"

TABLES = (
    "audit_log",
    "audit_export",
    "table_lineage",
    "lineage_arrivals",
    "notebook_sources",
    "outbound_network",
    "egress_rules",
    "scan_state",
    "pages",
)


def norm(value, json_cols=(), name=None):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if name in json_cols and isinstance(value, str):
        return tuple(json.loads(value).items())
    return value


def rows_of(records, columns, json_cols=()):
    return [tuple(norm(r[i], json_cols, c) for i, c in enumerate(columns)) for r in records]


def spark_rows(df, json_cols=()):
    cols = df.columns
    return cols, rows_of([tuple(r) for r in df.collect()], cols, json_cols)


def duck_rows(sql: str, data_dir: str, json_cols=()):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, rows_of(cur.fetchall(), cols, json_cols)


def sql_text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def same_multiset(a, b) -> tuple[bool, str]:
    ca, cb = Counter(a), Counter(b)
    if ca == cb:
        return True, ""
    only_a = list((ca - cb).elements())[:5]
    only_b = list((cb - ca).elements())[:5]
    return False, f"{len(a)} vs {len(b)} rows; only in first: {only_a}; only in second: {only_b}"

"""Running reference SQL with DuckDB over a data folder and comparing its rows
with a Spark result, as multisets. Both sides travel as Arrow tables, so null
and NaN stay distinct; timestamps and doubles are normalised before comparing."""

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pyarrow as pa

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def duckdb_rows(sql: str, data_dir: str) -> pa.Table:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in sorted(os.listdir(data_dir)):
        if name.endswith(".parquet"):
            path = os.path.join(data_dir, name)
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{path}')")
    out = con.sql(sql).to_arrow_table()
    con.close()
    return out


def spark_rows(df) -> pa.Table:
    return df.toArrow()


def _norm(value):
    if value is None:
        return ("null",)
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("num", float(f"{value:.10g}"))
    if isinstance(value, int):
        return ("num", float(value)) if abs(value) < 2 ** 53 else ("int", value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        delta = value - _EPOCH
        return ("ts", delta.days * 86400 * 10 ** 6 + delta.seconds * 10 ** 6 + delta.microseconds)
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    if isinstance(value, (bytes, bytearray, memoryview)):
        return ("bytes", bytes(value))
    if hasattr(value, "is_integer"):
        return _norm(float(value))
    return ("str", str(value))


def normalised(table: pa.Table) -> list:
    cols = [table.column(i).to_pylist() for i in range(table.num_columns)]
    rows = [tuple(_norm(c[r]) for c in cols) for r in range(table.num_rows)]
    return sorted(rows, key=repr)


def differences(spark_table: pa.Table, sql_table: pa.Table, limit: int = 5) -> list:
    """Rows in one result and not the other (up to ``limit`` of each), empty when equal."""
    a, b = normalised(spark_table), normalised(sql_table)
    if a == b:
        return []
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return [f"rows {len(a)} vs {len(b)}", "only in Spark:", *map(repr, only_a),
            "only in SQL:", *map(repr, only_b)]

"""Compare a Spark DataFrame with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from civicledger.schemas import TABLES


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    """In-process DuckDB with every stored table of ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def normalize(value, data_type: T.DataType):
    if value is None:
        return None
    if isinstance(data_type, T.StructType):
        if isinstance(value, dict):
            return tuple(normalize(value.get(f.name), f.dataType) for f in data_type.fields)
        return tuple(normalize(value[i], f.dataType) for i, f in enumerate(data_type.fields))
    if isinstance(data_type, T.ArrayType):
        return tuple(normalize(v, data_type.elementType) for v in value)
    if isinstance(data_type, T.MapType):
        items = value.items() if isinstance(value, dict) else zip(value["key"], value["value"])
        return tuple(sorted((k, normalize(v, data_type.valueType)) for k, v in items))
    if isinstance(data_type, T.DecimalType):
        return Decimal(value).quantize(Decimal(1).scaleb(-data_type.scale))
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        v = float(value)
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        if isinstance(value, dt.datetime) and value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(data_type, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return int(value)
    return value


def spark_rows(df: DataFrame) -> tuple[list[str], Counter]:
    fields = df.schema.fields
    rows = Counter(tuple(normalize(r[i], f.dataType) for i, f in enumerate(fields)) for r in df.collect())
    return [f.name for f in fields], rows


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str, df: DataFrame) -> tuple[list[str], Counter]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    data = cur.fetchall()
    fields = df.schema.fields
    index = {n: i for i, n in enumerate(names)}
    order = [index.get(f.name) for f in fields]
    rows = Counter(
        tuple(None if j is None else normalize(r[j], f.dataType) for j, f in zip(order, fields)) for r in data)
    return names, rows


def compare(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> str | None:
    """None when equal, else a short description of the difference."""
    s_names, s_rows = spark_rows(df)
    d_names, d_rows = duck_rows(con, sql, df)
    if set(s_names) != set(d_names):
        return f"columns differ: spark {s_names} vs reference {d_names}"
    if s_rows == d_rows:
        return None
    only_s = s_rows - d_rows
    only_d = d_rows - s_rows
    return (f"{sum(s_rows.values())} vs {sum(d_rows.values())} rows; "
            f"only in spark {sum(only_s.values())}: {list(only_s)[:3]}; "
            f"only in reference {sum(only_d.values())}: {list(only_d)[:3]}")

"""Result comparison between a Spark DataFrame and a DuckDB query."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("change_messages", "source_fields", "source_dictionary", "replication_settings", "meter_commands")


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return str(value.normalize()) if value == value.to_integral() else str(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def normalized(rows, columns: list[str]) -> list[tuple]:
    out = []
    for row in rows:
        values = [row[c] for c in columns] if hasattr(row, "asDict") else list(row)
        out.append(tuple(_norm(v) for v in values))
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same(df, sql: str, folder: str) -> None:
    """Spark result equals the DuckDB result as a multiset over the same columns."""
    columns, expected = duckdb_rows(sql, folder)
    assert [c.lower() for c in df.columns] == [c.lower() for c in columns], (df.columns, columns)
    got = normalized(df.collect(), df.columns)
    want = normalized(expected, columns)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"\n got  {a}\n want {b}"

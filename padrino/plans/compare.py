"""Compare a Spark result with a reference result as multisets of rows."""

from __future__ import annotations

import math
import os

import pandas as pd
from pyspark.sql import DataFrame

from padrino.sources.schemas import TABLES


def duckdb_views(base_dir: str):
    """A DuckDB connection with one view per table in ``base_dir``."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.isdir(path):
            path = os.path.join(path, "**", "*.parquet")
        if os.path.exists(path) or "*" in path:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def rows_of_pandas(pdf: pd.DataFrame) -> list[tuple]:
    pdf = pdf.astype(object).where(pd.notna(pdf), None)
    return [tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None)]


def rows_of_duckdb(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def rows_of_spark(df: DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def diff_multisets(a: list[tuple], b: list[tuple], limit: int = 5) -> str | None:
    """``None`` when equal as multisets, else a short description of the difference."""
    def key(r: tuple) -> tuple:
        return tuple((x is None, str(x)) for x in r)

    sa, sb = sorted(a, key=key), sorted(b, key=key)
    if sa == sb:
        return None
    from collections import Counter

    ca, cb = Counter(map(key, sa)), Counter(map(key, sb))
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"rows {len(a)} vs {len(b)}; only left: {only_a}; only right: {only_b}"

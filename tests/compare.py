"""Order-insensitive comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb

TABLES = ["city_dim", "presc_raw", "fact_csv_lines", "resent_csv_lines", "staged_files"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(r) for r in rel.fetchall()]


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, float(f"{v:.9g}"))
    if isinstance(v, bool):
        return (3, int(v))
    if isinstance(v, int):
        return (2, float(v))
    return (4, str(v))


def _close(a, b, rel_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel_tol, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same_rows(spark_df, data_dir: str, sql: str, rel_tol: float = 1e-9, text_numbers: set[str] | None = None):
    """Asserts the Spark DataFrame and the SQL return the same multiset of rows.

    Column names must match in order. Doubles compare with a relative
    tolerance; columns named in ``text_numbers`` compare as numbers when both
    values read as numbers, else as text.
    """
    cols, expected = duckdb_rows(data_dir, sql)
    assert spark_df.columns == cols, f"columns differ: {spark_df.columns} vs {cols}"
    actual = [tuple(r) for r in spark_df.collect()]
    assert len(actual) == len(expected), f"row counts differ: spark {len(actual)} vs sql {len(expected)}"
    text_idx = {cols.index(c) for c in (text_numbers or set())}

    def key(row):
        out = []
        for i, v in enumerate(row):
            if i in text_idx and v is not None:
                try:
                    v = float(v)
                except ValueError:
                    pass
            out.append(_norm(v))
        return out

    actual.sort(key=key)
    expected.sort(key=key)
    for a, e in zip(actual, expected):
        for i, (x, y) in enumerate(zip(a, e)):
            if i in text_idx and x is not None and y is not None and x != y:
                try:
                    x, y = float(x), float(y)
                except ValueError:
                    pass
            assert _close(x, y, rel_tol), f"column {cols[i]} differs: {x!r} vs {y!r}\nspark row {a}\nsql row   {e}"

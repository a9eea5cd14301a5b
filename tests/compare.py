"""Order-insensitive comparison of a Spark result with rows from DuckDB."""

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for x in row:
        if isinstance(x, float):
            x = "nan" if math.isnan(x) else f"{x:.4g}"
        out.append((x is None, str(x)))
    return tuple(out)


def _equal(a, b, rel):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def same_rows(spark_rows, duck_rows, rel=1e-9, ordered=False):
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in duck_rows]
    assert len(a) == len(b), f"{len(a)} rows from Spark, {len(b)} expected"
    if not ordered:
        a, b = sorted(a, key=_sort_key), sorted(b, key=_sort_key)
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb), (ra, rb)
        if not all(_equal(x, y, rel) for x, y in zip(ra, rb)):
            raise AssertionError(f"row differs: spark {ra} expected {rb}")
    return True

"""Comparison helpers: Spark results against DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb

from servicelens.operators.text import WordLists


def duck(table_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(table_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except Exception:
            return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, repr(x)) if not isinstance(x, (int, float)) else (1, f"{x:030.9f}") for x in row)


def spark_rows(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def same_value(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def compare(left, right, label: str = "", limit: int = 5) -> list[str]:
    """Multiset comparison with float tolerance; returns human-readable differences."""
    problems = []
    if len(left) != len(right):
        problems.append(f"{label}: row counts {len(left)} != {len(right)}")
    ls, rs = sorted(left, key=_key), sorted(right, key=_key)
    for a, b in zip(ls, rs):
        if len(a) != len(b) or not all(same_value(x, y) for x, y in zip(a, b)):
            problems.append(f"{label}: {a!r} != {b!r}")
            if len(problems) >= limit:
                break
    return problems


def word_lists(spark, general=(), bigram=(), lemmas=None) -> WordLists:
    stops = [(w, "general") for w in general] + [(w, "bigram") for w in bigram]
    return WordLists(
        spark.createDataFrame(stops, "word string, list_name string").coalesce(1),
        spark.createDataFrame(list((lemmas or {}).items()), "word string, lemma string").coalesce(1),
    )


def lexicon(spark, polarity, intensifiers=None, negations=()):
    """polarity maps a word to (polarity, subjectivity)."""
    rows = [(w, "polarity", *scores, None) for w, scores in polarity.items()]
    rows += [(w, "intensifier", None, None, m) for w, m in (intensifiers or {}).items()]
    rows += [(w, "negation", None, None, None) for w in negations]
    return spark.createDataFrame(rows, "word string, kind string, polarity int, subjectivity int, multiplier int").coalesce(1)

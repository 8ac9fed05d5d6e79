"""Small comparison helpers for tests."""

from __future__ import annotations

from collections import Counter


def rows(df, *columns: str) -> Counter:
    """Multiset of ``columns`` tuples of a DataFrame's rows."""
    cols = columns or tuple(df.columns)
    return Counter(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def from_dicts(dicts, *columns: str) -> Counter:
    return Counter(tuple(d[c] for c in columns) for d in dicts)

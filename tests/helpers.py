"""Comparing small DataFrames as multisets of plain values."""

from __future__ import annotations

from collections import Counter


def _plain(v):
    if isinstance(v, dict):
        return tuple(sorted((k, _plain(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def bag(df, cols=None) -> Counter:
    """Rows of ``df`` (``cols`` only) as a multiset of tuples."""
    cols = cols or df.columns
    return Counter(tuple(_plain(r[c]) for c in cols) for r in df.select(*cols).collect())
